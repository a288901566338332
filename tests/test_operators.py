import pytest

from starloom.operators import (
    MissingColumnsError,
    filter_equals,
    latest_per_key,
    rename_key,
    require_columns,
    sql_over_tables,
    union_by_name,
)


def test_rename_key_keeps_position(spark):
    df = spark.createDataFrame([(10, "Matrix", "Sci-Fi")], "film_id bigint, title string, category string")
    assert rename_key(df, "film_id", "film_key").columns == ["film_key", "title", "category"]
    assert rename_key(df, "title", "title").columns == df.columns


def test_rename_refuses_missing_source_and_existing_target(spark):
    df = spark.createDataFrame([(1, 2)], "film_id bigint, film_key bigint")
    with pytest.raises(MissingColumnsError):
        rename_key(df, "store_id", "store_key")
    with pytest.raises(ValueError):
        rename_key(df, "film_id", "film_key")


def test_require_columns_names_what_is_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError, match="b"):
        require_columns(df, ["a", "b"])


def test_filter_equals_is_exact(spark):
    df = spark.createDataFrame([("Sci-Fi",), ("sci-fi",), (" Sci-Fi",), (None,)], "category string")
    assert filter_equals(df, "category", "Sci-Fi").count() == 1


def test_latest_per_key_prefers_newest_and_collapses_copies(spark):
    df = spark.createDataFrame(
        [(1, "old", 1), (1, "new", 2), (1, "new", 2), (2, "only", 5), (3, "x", None), (3, "y", 1)],
        "k int, v string, ts int",
    )
    got = dict((r["k"], r["v"]) for r in latest_per_key(df, ["k"], "ts").collect())
    assert got == {1: "new", 2: "only", 3: "y"}


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 7)], "name string, extra int")
    out = union_by_name(a, b)
    assert out.columns == ["id", "name", "extra"]
    assert sorted(out.collect(), key=repr) == sorted(
        [(1, "x", None), (1, "x", None), (None, "y", 7)], key=repr
    )


def test_sql_over_tables_requires_every_name_bound(spark):
    t = spark.createDataFrame([(1,)], "id int")
    assert sql_over_tables(spark, "SELECT count(*) AS n FROM {items}", {"items": t}).first()["n"] == 1
    with pytest.raises(ValueError, match="other"):
        sql_over_tables(spark, "SELECT * FROM {items} i JOIN {other} o ON i.id = o.id", {"items": t})


def test_sql_over_tables_does_not_register_views(spark):
    t = spark.createDataFrame([(1,)], "id int")
    sql_over_tables(spark, "SELECT * FROM {only_here}", {"only_here": t}).collect()
    assert "only_here" not in [x.name for x in spark.catalog.listTables()]


def test_flag_known_keys(spark):
    from starloom.operators import flag_known_keys

    # Made-up rows: key 1 is hot, 5 and null are unknown.
    rows = [(1, i) for i in range(20)] + [(2, 1), (5, 2), (None, 3)]
    df = spark.createDataFrame(rows, "k bigint, v int")
    lookup = spark.createDataFrame([(1,), (2,), (2,), (9,)], "k bigint")
    flagged = flag_known_keys(df, lookup, "k", "known").select("k", "v", "known")
    assert sorted(map(tuple, flagged.collect()), key=repr) == sorted(((k, v, k in (1, 2)) for k, v in rows), key=repr)


def test_a_hot_key_is_split_in_existence_joins(spark):
    from starloom.operators import join_existing

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 2 = 0, 1, id) AS k", "uuid() AS v")
    lookup = spark.range(60_000).selectExpr("id AS k").union(spark.range(60_000).selectExpr("id AS k"))
    found = join_existing(df, lookup, "k")
    assert len(found.collect()) == 60_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    for k, v in old.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
