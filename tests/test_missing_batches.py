"""Missing batches of a scheduled run are loaded side by side, and only once."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import functions as F

from tidemark.plans.run_jobs import DailyModel, run_daily_model
from tidemark.sources.warehouse import Warehouse


def test_missing_batches_load_side_by_side(spark):
    wh = Warehouse.scratch(spark)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
    both = threading.Barrier(2, timeout=60)

    def build(start, end):
        return spark.range(3).select("id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))

    # each batch's audit waits for the other's
    model = DailyModel("visits", build, 2, audit=lambda staged: both.wait())
    assert run_daily_model(wh, model, first, last) == 2
    assert wh.read("visits").count() == 12
    assert run_daily_model(wh, model, first, last) == 0
