"""Profiles of the exports against exact counts."""

import json

import pytest

from starloom.jobs.profile import source_profile
from starloom.plans.profile import PROFILE_SCHEMA, profile_table, schema_changes
from starloom.state import committed_runs
from tests.conftest import TABLES, duckdb_rows


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = source_profile(spark, folder).collect()
    assert len(rows) == sum(len(spark.read.parquet(f"{folder}/{t}.parquet").columns) for t in TABLES)
    for r in rows:
        exact = duckdb_rows(folder, f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}")[0]
        assert (r.row_count, r.null_count) == exact[:2]
        assert r.distinct_count == pytest.approx(exact[2], rel=0.05)


def test_values_are_told_apart(spark):
    schema = "`a b` array<string>, t string, n long"
    rows = [(["x", None], "a", None), ([None, "x"], "A", None), (["x"], "a ", None), (["x,"], "", None), ([], "", None), (None, None, None), (["x"], "a", None)]
    got = {r.column_name: (r.data_type, r.row_count, r.null_count, round(r.distinct_count, 3)) for r in profile_table(spark.createDataFrame(rows, schema), "t").collect()}
    assert got == {"a b": ("array<string>", 7, 1, 5), "t": ("string", 7, 1, 4), "n": ("bigint", 7, 7, 0)}
    assert [tuple(r)[3:] for r in profile_table(spark.createDataFrame([], schema), "t").collect()] == [(0, 0, 0.0)] * 3


def test_runs_are_kept_and_changes_reported(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    source_profile(spark, odd, out)
    changed = tmp_path / "changed"
    for t in TABLES:
        table = spark.read.parquet(f"{odd}/{t}.parquet")
        if t == "store":
            table = table.drop("phone").selectExpr("cast(store_id as int) store_id", "* except (store_id)", "1 opened")
        table.write.parquet(f"{changed}/{t}.parquet")
    source_profile(spark, str(changed), out)
    runs = committed_runs(spark, f"{out}/_state").collect()
    assert [[(c["column_name"], c["change"]) for c in json.loads(r["detail"])] for r in runs] == [[], [("opened", "new"), ("phone", "gone"), ("store_id", "type")]]
    assert spark.read.parquet(f"{out}/source_profile").select("run_id").distinct().count() == 2
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    assert schema_changes(empty, empty).collect() == []
