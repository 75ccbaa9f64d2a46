"""The first loads of jobs that load day by day, or extract by extract, against plain models of them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import reference_models as ref
from tidemark.plans import history_jobs, model_jobs, table_jobs
from tidemark.plans import restaurant as R
from tidemark.sources.tables import Sources

LOADS = 10


def rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "job, model",
    [
        (history_jobs.marketing_scd2_by_time, ref.scd2_by_time),
        (history_jobs.scd2_hard_deletes, lambda feed: ref.scd2_by_time(feed, hard_deletes=True)),
        (history_jobs.marketing_scd2_by_column, ref.scd2_by_column),
    ],
)
def test_history_by_extract(spark, small, job, model):
    feed = [r.asDict() for r in Sources(spark, small).marketing_feed.collect()]
    loaded = sorted({r["extracted_at"] for r in feed})[:LOADS]
    assert rows(job(spark, small, loads=LOADS)) == Counter(model([r for r in feed if r["extracted_at"] in loaded]))


def test_requests_appended_by_day(spark, small):
    log = Sources(spark, small).request_log
    days = sorted({r[0] for r in log.select(F.to_date("received_at")).collect()})[:LOADS]
    assert rows(table_jobs.append_requests(spark, small, loads=LOADS)) == rows(log.where(F.to_date("received_at").isin(days)))


def test_lifetime_revenue_by_day(spark, small):
    end = R.CALENDAR_START + dt.timedelta(days=LOADS - 1)
    src = Sources(spark, small)
    staged = R.orders_latest(src.dine_orders), R.lines_distinct(src.order_lines), R.prices_daily(src.menu_prices)
    total, expected = {}, Counter()
    daily = {}
    for r in R.customer_revenue_by_day(*staged, R.CALENDAR_START, end).where("customer_id is not null").collect():
        daily.setdefault(r["event_date"], []).append(r)
    for i in range(LOADS):
        day = R.CALENDAR_START + dt.timedelta(days=i)
        for r in daily.get(day, []):
            total[r["customer_id"]] = total.get(r["customer_id"], 0.0) + (r["revenue"] or 0.0)
        expected.update((customer, round(revenue, 6), day) for customer, revenue in total.items())
    assert rows(model_jobs.customer_revenue_lifetime(spark, small, end=end)) == expected
