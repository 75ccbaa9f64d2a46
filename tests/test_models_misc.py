"""Python models, column projections, interval alignment and watermark windows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.functions.macros import optional_clause, star
from tidemark.operators.intervals import DAY_MS, HOUR_MS, align_interval
from tidemark.plans.python_models import run_python_model
from tidemark.streaming.maintain import windowed_counts


def test_python_model_yields_frames_per_day(spark):
    def daily_counts(spark, start_ds, end_ds):
        for ds in (start_ds, end_ds):
            yield spark.range(3).select(F.lit(ds).alias("ds"), F.col("id"))

    out = run_python_model(spark, daily_counts, dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert sorted({r["ds"] for r in out.collect()}) == ["2024-01-01", "2024-01-02"] and out.count() == 6


def test_star_excludes_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert df.select(*star(df, exclude=["b"], prefix="x_")).columns == ["x_a", "x_c"]


def test_align_interval():
    assert align_interval(dt.date(2024, 1, 1), dt.date(2024, 1, 1), "day") == (1_704_067_200_000, 1_704_067_200_000 + DAY_MS)
    s, e = align_interval(dt.datetime(2024, 1, 1, 1, 30), dt.datetime(2024, 1, 1, 3, 20), "hour")
    assert (e - s) == 2 * HOUR_MS
    s2, e2 = align_interval(dt.datetime(2024, 1, 1, 1, 30), dt.datetime(2024, 1, 1, 3, 20), "hour", allow_partial=True)
    assert e2 - s2 == 2 * HOUR_MS + 20 * 60_000


def test_watermark_windows_count_each_window_once(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-wm-")
    rows = [(dt.datetime(2024, 1, 1, h, m), 200 if m else 500) for h in range(3) for m in (0, 10, 20)]
    spark.createDataFrame(rows, "ts timestamp, status_code int").write.parquet(os.path.join(folder, "part"))
    stream = spark.readStream.schema("ts timestamp, status_code int").parquet(os.path.join(folder, "part"))
    agg = windowed_counts(stream, "ts", "1 hour", "1 hour", [F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") >= 500).alias("errors")])
    out = os.path.join(folder, "out")
    q = agg.writeStream.outputMode("complete").format("memory").queryName("wm_counts").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r["n"], r["errors"]) for r in spark.table("wm_counts").collect())
    assert got == [(3, 1), (3, 1), (3, 1)]
    assert not os.path.exists(out)


def test_optional_clause_applies_only_when_asked(spark):
    limited = [optional_clause(spark.range(5), flag, lambda df: df.where("id < 2")).count() for flag in (True, False)]
    assert limited == [2, 5]
