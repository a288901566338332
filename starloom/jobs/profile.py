"""Profiling the exports before a load."""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.star import ALL_SOURCES, STATE
from starloom.plans.profile import PROFILE_SCHEMA, profile_table, schema_changes
from starloom.session import ensure_adaptive, new_work_folder
from starloom.sinks.parquet import write_parquet
from starloom.sources.parquet import read_table
from starloom.state import commit_run, last_committed_run, new_run_id

log = logging.getLogger("starloom.jobs")


def read_profile(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The profile that one run stored."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{root}/source_profile/run_id={run}")


def source_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, nulls and different values of every column of the exports.

    Every run's profile is kept. Columns that are new, gone or of another type
    since the last run are logged as a warning and recorded with the run.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "source_profile")
    run, last = new_run_id(), last_committed_run(spark, f"{root}/{STATE}", "source_profile")
    profiles = [profile_table(read_table(spark, source_dir, name), name) for name in ALL_SOURCES]
    rows = write_parquet(reduce(DataFrame.unionAll, profiles), f"{root}/source_profile/run_id={run}", single_file=True)
    profile = read_profile(spark, root, run)
    changes = []
    if last is not None:  # as many rows as there are columns, at most
        changes = [r.asDict() for r in schema_changes(read_profile(spark, root, last), profile).orderBy("table_name", "column_name").collect()]
    for c in changes:
        log.warning("source_profile: %(table_name)s.%(column_name)s: %(change)s (%(old_type)s, now %(new_type)s)", c)
    commit_run(spark, f"{root}/{STATE}", "source_profile", run, rows, json.dumps(changes))
    return profile
