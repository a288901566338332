"""Run state kept beside the data: committed runs and high-water marks.

State is a pair of small append-only Parquet tables under a state folder.
Each record is written only after the data it describes has been written,
so a run that fails between its write and its state update leaves the old
state in place and a retry redoes the same work. Readers take the record
with the greatest sequence number, so appends never need a rewrite.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starloom.session import path_exists

MARKS = "marks"
RUNS = "runs"

_MARK_SCHEMA = "source string, mark string, seq bigint, run_id string, committed_at timestamp_ntz"
_RUN_SCHEMA = "job string, run_id string, rows bigint, detail string, seq bigint, committed_at timestamp_ntz"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    return uuid.uuid4().hex


def _append(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def read_mark(spark: SparkSession, state_dir: str, source: str) -> str | None:
    """The last committed high-water mark of ``source`` as text (cast it back
    to the key's type with ``F.lit(mark).cast(...)``), or None before the
    first committed run."""
    path = f"{state_dir}/{MARKS}"
    if not path_exists(spark, path):
        return None
    row = (
        spark.read.schema(_MARK_SCHEMA)
        .parquet(path)
        .where(F.col("source") == source)
        .agg(F.max_by("mark", "seq").alias("mark"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    return None if row is None or row["n"] == 0 else row["mark"]


def store_mark(spark: SparkSession, state_dir: str, source: str, mark: object, run_id: str) -> None:
    """Record ``mark`` as the committed high-water mark of ``source``.

    Call only after the write that consumed the rows up to ``mark`` has
    succeeded.
    """
    text = None if mark is None else (mark.isoformat(sep=" ") if isinstance(mark, dt.datetime) else str(mark))
    _append(spark, f"{state_dir}/{MARKS}", (source, text, time.time_ns(), run_id, _now()), _MARK_SCHEMA)


def read_marks(spark: SparkSession, state_dir: str) -> dict[str, str | None]:
    """Every source's last committed mark, read in one pass."""
    path = f"{state_dir}/{MARKS}"
    if not path_exists(spark, path):
        return {}
    rows = (
        spark.read.schema(_MARK_SCHEMA)
        .parquet(path)
        .groupBy("source")
        .agg(F.max_by("mark", "seq").alias("mark"))
        .collect()
    )
    return {r["source"]: r["mark"] for r in rows}


def store_marks(spark: SparkSession, state_dir: str, marks: dict[str, object], run_id: str) -> None:
    """Record several sources' marks in one append (after the write they describe)."""
    seq = time.time_ns()
    rows = [
        (source, None if m is None else (m.isoformat(sep=" ") if isinstance(m, dt.datetime) else str(m)),
         seq, run_id, _now())
        for source, m in marks.items()
    ]
    spark.createDataFrame(rows, _MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/{MARKS}")


def commit_run(spark: SparkSession, state_dir: str, job: str, run_id: str, rows: int, detail: str = "") -> None:
    """Record that ``job`` finished run ``run_id`` having written ``rows`` rows."""
    _append(spark, f"{state_dir}/{RUNS}", (job, run_id, int(rows), detail, time.time_ns(), _now()), _RUN_SCHEMA)


def committed_runs(spark: SparkSession, state_dir: str, job: str | None = None):
    """The run log as a DataFrame, oldest first."""
    path = f"{state_dir}/{RUNS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _RUN_SCHEMA)
    runs = spark.read.schema(_RUN_SCHEMA).parquet(path)
    if job is not None:
        runs = runs.where(F.col("job") == job)
    return runs.orderBy("seq")


def last_committed_run(spark: SparkSession, state_dir: str, job: str) -> str | None:
    """Id of the newest committed run of ``job``, or None."""
    row = committed_runs(spark, state_dir, job).agg(F.max_by("run_id", "seq").alias("run_id")).first()
    return None if row is None else row["run_id"]
