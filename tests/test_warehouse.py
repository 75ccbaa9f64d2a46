"""The managed-table writer: range replacement, partition replacement, versions, promotion."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.sources.warehouse import Warehouse, date_batches

D = dt.date
SCHEMA = "id int, v string, d date"


def rows(df):
    return Counter(tuple(r) for r in df.select("id", "v", "d").collect())


@pytest.fixture()
def wh(spark):
    return Warehouse.scratch(spark, prefix="tidemark_test")


def test_replace_range_drops_partitions_the_batch_empties(spark, wh):
    first = spark.createDataFrame([(1, "a", D(2024, 1, 1)), (2, "b", D(2024, 1, 2)), (3, "c", D(2024, 1, 3)), (4, "n", None)], SCHEMA)
    wh.create_table("t", first.schema, ["d"])
    wh.append("t", first)
    batch = spark.createDataFrame([(5, "x", D(2024, 1, 2)), (6, "y", D(2024, 1, 9)), (7, "z", None)], SCHEMA)
    wh.replace_range("t", batch, "d", D(2024, 1, 1), D(2024, 1, 2))
    assert rows(wh.read("t")) == Counter([(5, "x", D(2024, 1, 2)), (3, "c", D(2024, 1, 3)), (4, "n", None)])
    # reloading the same batch changes nothing
    wh.replace_range("t", batch, "d", D(2024, 1, 1), D(2024, 1, 2))
    assert rows(wh.read("t")) == Counter([(5, "x", D(2024, 1, 2)), (3, "c", D(2024, 1, 3)), (4, "n", None)])


def test_replace_range_blocked_by_audit_leaves_table(spark, wh):
    first = spark.createDataFrame([(1, "a", D(2024, 1, 1))], SCHEMA)
    wh.create_table("t", first.schema, ["d"])
    wh.append("t", first)

    def refuse(staged):
        raise RuntimeError("blocked")

    with pytest.raises(RuntimeError):
        wh.replace_range("t", spark.createDataFrame([(9, "z", D(2024, 1, 1))], SCHEMA), "d", D(2024, 1, 1), D(2024, 1, 1), audit=refuse)
    assert rows(wh.read("t")) == Counter([(1, "a", D(2024, 1, 1))])


def test_replace_partitions_keeps_others(spark, wh):
    first = spark.createDataFrame([(1, "a", D(2024, 1, 1)), (2, "b", D(2024, 1, 2))], SCHEMA)
    wh.create_table("t", first.schema, ["d"])
    wh.append("t", first)
    wh.replace_partitions("t", spark.createDataFrame([(3, "c", D(2024, 1, 2))], SCHEMA), ["d"])
    assert rows(wh.read("t")) == Counter([(1, "a", D(2024, 1, 1)), (3, "c", D(2024, 1, 2))])


def test_upsert_partitions_moves_rows_between_days(spark, wh):
    first = spark.createDataFrame([(1, "a", D(2024, 1, 1)), (2, "b", D(2024, 1, 2))], SCHEMA)
    wh.upsert_partitions("t", first, ["id"], "d")
    wh.upsert_partitions("t", spark.createDataFrame([(1, "a2", D(2024, 1, 3)), (3, "c", D(2024, 1, 2))], SCHEMA), ["id"], "d")
    assert rows(wh.read("t")) == Counter([(1, "a2", D(2024, 1, 3)), (2, "b", D(2024, 1, 2)), (3, "c", D(2024, 1, 2))])
    assert {p["d"] for p in wh.partitions("t")} == {"2024-01-02", "2024-01-03"}


def test_versions_views_and_dml(spark, wh):
    df = spark.createDataFrame([(1, "a", D(2024, 1, 1)), (2, None, D(2024, 1, 2))], SCHEMA)
    wh.replace_versioned("t", df)
    wh.delete_where("t", F.col("v") == "a")
    assert rows(wh.read("t")) == Counter([(2, None, D(2024, 1, 2))])
    wh.update_where("t", {"v": F.lit("z")}, F.col("id") == 2)
    assert rows(wh.read("t")) == Counter([(2, "z", D(2024, 1, 2))])
    wh.clone("t_copy", "t")
    wh.delete_where("t", F.lit(True))
    assert wh.read("t").count() == 0 and wh.read("t_copy").count() == 1
    env = f"{wh.database}__env"
    wh.replace_versioned("u", df)
    assert spark.table(wh.promote("u", env)).count() == 2
    wh.demote("u", env)
    assert not spark.catalog.tableExists(f"{env}.u")


def test_ledger_and_batches(spark, wh):
    wh.record_interval("m", 0, 10)
    wh.record_interval("m", 5, 20, removed=True)
    rows_ = wh.ledger().orderBy("created_ts").collect()
    assert [(r["start_ts"], r["end_ts"], r["is_removed"]) for r in rows_] == [(0, 10, False), (5, 20, True)]
    assert rows_[0]["created_ts"] < rows_[1]["created_ts"]
    assert date_batches(D(2024, 1, 1), D(2024, 1, 25), 10) == [
        (D(2024, 1, 1), D(2024, 1, 10)), (D(2024, 1, 11), D(2024, 1, 20)), (D(2024, 1, 21), D(2024, 1, 25))
    ]


def test_upsert_with_null_partition_values(spark, wh):
    first = spark.createDataFrame([(1, "a", None), (2, "b", D(2024, 1, 2))], SCHEMA)
    wh.upsert_partitions("t", first, ["id"], "d")
    wh.upsert_partitions("t", spark.createDataFrame([(1, "a2", D(2024, 1, 3)), (3, "c", None)], SCHEMA), ["id"], "d")
    assert rows(wh.read("t")) == Counter([(1, "a2", D(2024, 1, 3)), (2, "b", D(2024, 1, 2)), (3, "c", None)])
    wh.upsert_partitions("t", spark.createDataFrame([(3, "c2", D(2024, 1, 2))], SCHEMA), ["id"], "d")
    assert rows(wh.read("t")) == Counter([(1, "a2", D(2024, 1, 3)), (2, "b", D(2024, 1, 2)), (3, "c2", D(2024, 1, 2))])


@pytest.mark.parametrize("kind", ["string", "timestamp_ntz"])
def test_partitions_of_any_value_read_back_whole(spark, kind):
    wh = Warehouse.scratch(spark)
    values = ["a:b", "x y", "50%", "a/b", "it's", "k=v", "plain", None]
    if kind != "string":
        values = ["2024-01-01 10:30:00", "2024-01-02 00:00:00", None]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, part string").withColumn("part", F.col("part").cast(kind))
    text = lambda: {(r.id, r.part) for r in wh.read("t").select("id", F.col("part").cast("string").alias("part")).collect()}
    wh.overwrite_from("t", df.where("part is not null"), ["part"])
    assert text() == {r for r in rows if r[1] is not None}
    wh.overwrite_from("t", df)
    assert text() == set(rows)
    wh.replace_partitions("t", df.where("id = 0").withColumn("id", F.lit(99)), ["part"])
    assert text() == {(99, values[0]), *rows[1:]}


def test_range_of_timestamps_is_replaced(spark):
    wh = Warehouse.scratch(spark)
    rows = [(i, dt.datetime(2024, 1, i + 1, 12, 30)) for i in range(4)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    wh.overwrite_from("t", df, ["ts"])
    wh.replace_range("t", df.where("id = 1"), "ts", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, 23))
    assert sorted(r.id for r in wh.read("t").collect()) == [0, 1, 3]


def test_bucketed_table_stays_readable(spark):
    wh = Warehouse.scratch(spark)
    wh.create_table("t", "id int, day date", ["day"], clustered_by=["id"], buckets=4)
    df = spark.range(100).selectExpr("cast(id as int) id", "date_add(date'2024-01-01', cast(id % 3 as int)) day")
    wh.overwrite_from("t", df)
    wh.overwrite_from("t", df.where("id < 50"))
    assert wh.read("t").groupBy("id").count().count() == 50


def test_stop_while_publishing_loses_no_rows(spark, monkeypatch):
    wh = Warehouse.scratch(spark)
    df = spark.range(30).selectExpr("id", "cast(id % 3 as int) part")
    wh.overwrite_from("t", df, ["part"])
    steps = {"n": 0}
    real = spark.sql

    def failing(statement, *args, **kwargs):
        steps["n"] += statement.startswith("ALTER TABLE")
        if steps["n"] == 2:
            raise RuntimeError("stopped")
        return real(statement, *args, **kwargs)

    monkeypatch.setattr(wh, "spark", type("Stopping", (), {"sql": staticmethod(failing), "__getattr__": lambda _, k: getattr(spark, k)})())
    with pytest.raises(RuntimeError):
        wh.overwrite_from("t", df.withColumn("id", F.col("id") + 100))
    assert spark.table(wh.name("t")).count() == 30
    monkeypatch.undo()
    wh.overwrite_from("t", df.withColumn("id", F.col("id") + 100))
    assert wh.read("t").agg(F.min("id"), F.count("*")).first() == (100, 30)
