"""Generic DataFrame operators used by the table builders."""

from starloom.operators.columns import (
    MissingColumnsError,
    derive,
    project,
    rename_columns,
    rename_key,
    require_columns,
    with_literal,
)
from starloom.operators.dedup import latest_per_key, one_row_per_key
from starloom.operators.filters import filter_between, filter_calendar_days, filter_equals
from starloom.operators.joins import flag_known_keys, join_existing, join_lookup, keys_present
from starloom.operators.sql import sql_over_tables
from starloom.operators.union import union_by_name

__all__ = [
    "MissingColumnsError",
    "derive",
    "filter_between",
    "filter_calendar_days",
    "filter_equals",
    "flag_known_keys",
    "join_existing",
    "join_lookup",
    "keys_present",
    "latest_per_key",
    "one_row_per_key",
    "project",
    "rename_columns",
    "rename_key",
    "require_columns",
    "sql_over_tables",
    "union_by_name",
    "with_literal",
]
