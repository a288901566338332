"""De-duplication of exported rows.

Source exports repeat rows in two ways: exact re-deliveries, and several
versions of one entity told apart by ``last_update``. Both reduce to one row
per key with a hash aggregate, which Spark combines map-side before the
shuffle, so a key repeated many times never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.columns import require_columns


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key, for rows that agree on every kept column.

    Use it after projecting to the columns on which repeated rows agree
    (for example the booking columns of a rental, which every version of the
    rental shares). The result is hash-partitioned on ``keys``, which a later
    join on the same key reuses without another shuffle.
    """
    require_columns(df, keys)
    return df.dropDuplicates(list(keys))


_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def _fixed_width(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED_WIDTH)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column,
    order_is_unique: bool = False,
) -> DataFrame:
    """The row with the greatest ``order_by`` for each key, all columns kept.

    ``order_by`` is a column name or an orderable expression, such as a
    struct that ranks rows with a known date above newer rows without one.

    Implemented as ``max_by`` over a struct of the row inside a grouped
    aggregate: partial aggregation keeps one candidate per key per task, so
    memory per key is constant however many versions a key has. Exact copies
    collapse to one row. Rows whose ``order_by`` is null lose to any
    non-null version.

    With ``order_is_unique`` (no two different rows of a key share its
    greatest ``order_by``) and only fixed-width columns, each column is
    taken with its own ``max_by``: Spark then runs a hash aggregate instead
    of sorting every row.
    """
    keys = list(keys)
    require_columns(df, keys)
    if isinstance(order_by, str):
        require_columns(df, [order_by])
        order_by = F.col(order_by)
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if order_is_unique and all(_fixed_width(types[c]) for c in rest):
        return df.groupBy(*keys).agg(*[F.max_by(c, order_by).alias(c) for c in rest]).select(*columns)
    latest = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), order_by).alias("_latest"))
        .select(*keys, "_latest.*")
    )
    return latest.select(*columns)
