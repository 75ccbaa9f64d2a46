"""Stored results that follow their sources, and changed models that keep the history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans.change_jobs import change_from
from tidemark.sources.materialized import MaterializedView, files_state
from tidemark.sources.warehouse import Warehouse


def test_a_stored_result_is_built_again_only_when_its_source_changed(spark):
    wh = Warehouse.scratch(spark)
    wh.append("sales", spark.range(3))
    total, built = MaterializedView(wh, "total"), []

    def build():
        built.append(1)
        return wh.read("sales").agg(F.sum("id").alias("total"))

    def read():
        total.refresh(files_state(wh.read("sales")), build)
        return total.read().first()["total"], len(built)

    assert [read(), read()] == [(3, 1), (3, 1)]
    wh.append("sales", spark.range(10, 11))
    total = MaterializedView(wh, "total")  # another process finds the stored state
    assert [read(), read()] == [(13, 2), (13, 2)]


def test_a_failed_refresh_keeps_the_old_result_and_is_tried_again(spark):
    view = MaterializedView(Warehouse.scratch(spark), "numbers")
    assert view.refresh("first", lambda: spark.range(1))
    with pytest.raises(Exception, match="no such day"):
        view.refresh("it's new", lambda: spark.range(2).select(F.raise_error(F.lit("no such day")).cast("bigint").alias("id")))
    assert view.read().count() == 1
    assert view.refresh("it's new", lambda: spark.range(2)) and view.read().count() == 2
    assert not view.refresh("it's new", lambda: spark.range(3))


def test_a_changed_model_leaves_days_before_its_date_alone(spark):
    wh = Warehouse.scratch(spark)
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    wh.overwrite_from("daily", spark.createDataFrame([(1, d) for d in days], "n int, event_date date"), ["event_date"])

    def changed(start, end):
        made = [(2, "x", d) for d in days if start <= d <= end and d != days[4]]
        return spark.createDataFrame(made, "n int, note string, event_date date")

    before = set(wh.read("daily").where(F.col("event_date") < days[3]).inputFiles())
    expected = [(1, None, d) for d in days[:3]] + [(2, "x", days[3]), (2, "x", days[5])]
    for _ in range(2):
        change_from(wh, "daily", changed, days[3], days[5], batch_days=2)
        assert sorted(map(tuple, wh.read("daily").select("n", "note", "event_date").collect()), key=lambda r: r[2]) == expected
        assert before <= set(wh.read("daily").inputFiles())
