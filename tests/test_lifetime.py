"""Lifetime revenue: running totals for every day, and the totals before a restatement."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.restatement_jobs import with_earlier_totals
from tidemark.plans.restaurant import order_day_totals, running_totals

SCHEMA = "customer_id long, event_date date, revenue double"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_running_totals_shuffle_only_days_with_orders(spark):
    daily = spark.createDataFrame([(1, day(2), 5.0), (1, day(4), 1.5), (2, day(5), None)], SCHEMA)
    totals = running_totals(daily, day(5))
    assert rows(totals) == [(1, day(2), 5.0), (1, day(3), 5.0), (1, day(4), 6.5), (1, day(5), 6.5), (2, day(5), 0.0)]
    plan = totals._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan


def test_earlier_totals_hold_until_the_next_order(spark):
    before = order_day_totals(spark.createDataFrame([(1, day(2), 5.0), (1, day(4), 1.0)], SCHEMA))
    now = running_totals(spark.createDataFrame([(1, day(1), 2.0), (1, day(2), 5.0), (3, day(5), 4.0)], SCHEMA), day(5))
    assert [r[3] for r in rows(with_earlier_totals(now, before))] == [None, 5.0, 5.0, 6.0, 6.0, None]
