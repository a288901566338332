"""Parquet sinks that report how many rows they wrote.

The count is taken with ``DataFrame.observe`` during the write itself, so a
job that logs its row count computes its result once, not once for the count
and again for the write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

APPEND, REPLACE = "append", "overwrite"


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = APPEND,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    replace_partitions: bool = False,
    single_file: bool = False,
    rebalance: bool = False,
) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    ``mode`` is ``"append"`` (add files beside the existing ones) or
    ``"overwrite"`` (replace the folder's contents). With
    ``replace_partitions`` an overwrite replaces only the partition folders
    the data holds and leaves the others, which makes a rerun of one batch or
    one month idempotent. ``single_file`` writes one file; use it only for
    tables whose size is bounded, such as a calendar.

    ``rebalance`` groups rows by the partition columns before writing, so a
    partition gets a few files of the advisory size instead of one file per
    task; adaptive execution splits a hot partition (a busy month) across
    several tasks and merges small ones. It costs one shuffle, worth paying
    when the partition columns have many values.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    # Counted above any exchange, so the count survives adaptive execution
    # replacing an empty input with an empty relation.
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.repartition(1)  # reduced in parallel before
    writer = counted.write.mode(mode).option("compression", compression)
    if replace_partitions:
        if not partition_by:
            raise ValueError("replace_partitions needs partition_by")
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get.get("rows", 0))


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append as Snappy Parquet; running it twice stores every row twice."""
    return write_parquet(df, path, mode=APPEND, partition_by=partition_by)


def replace_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), single_file: bool = False) -> int:
    """Replace the folder's contents; running it twice leaves one copy."""
    return write_parquet(df, path, mode=REPLACE, partition_by=partition_by, single_file=single_file)
