"""Profiles of raw exports: how many rows, nulls and different values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

PROFILE_SCHEMA = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint, distinct_count double"


def _fingerprint(name: str, data_type: DataType) -> Column:
    """One number for each value of a column, whatever its type."""
    value = F.col(f"`{name}`")
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        # Nested values are told apart with their nulls, borders and order.
        return F.when(value.isNotNull(), F.xxhash64(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})))
    return F.when(value.isNotNull(), F.xxhash64(value))


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, from a single pass over it.

    Rows and nulls are counted exactly. Different values are estimated with
    sketches of 16 KB, whose error stays below 5 %; few values are counted
    exactly. An empty table has a row of zeros for each column.
    """
    fields = table.schema.fields
    counts = [F.count(F.lit(1)).alias("rows")]
    for n, f in enumerate(fields):
        counts.append(F.count(F.col(f"`{f.name}`")).alias(f"filled_{n}"))
        counts.append(F.hll_sketch_estimate(F.hll_sketch_agg(_fingerprint(f.name, f.dataType), 14)).alias(f"distinct_{n}"))
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled_{n}")).alias("null_count"),
            F.when(F.col(f"filled_{n}") > 0, F.col(f"distinct_{n}")).otherwise(0).cast("double").alias("distinct_count"),
        )
        for n, f in enumerate(fields)
    ]
    return table.agg(*counts).select(F.inline(F.array(*rows)))


def schema_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Columns that are ``new``, ``gone`` or of another ``type`` in the second
    of two profiles."""
    old = before.select("table_name", "column_name", F.col("data_type").alias("old_type"))
    new = after.select("table_name", "column_name", F.col("data_type").alias("new_type"))
    change = F.when(F.col("old_type").isNull(), "new").when(F.col("new_type").isNull(), "gone").when(F.col("old_type") != F.col("new_type"), "type")
    return old.join(new, ["table_name", "column_name"], "full").withColumn("change", change).where("change is not null")
