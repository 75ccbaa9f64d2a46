"""Jobs whose result leaves a choice open (ties, samples): checked by their properties."""

from __future__ import annotations

import os
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans import diff_jobs, model_jobs, restaurant as R, table_jobs
from tidemark.sources.tables import Sources


def test_top_waiters_are_the_best_of_the_latest_day(spark, small):
    def norm(r):
        return (r[0], None if r[1] is None else round(r[1], 6))

    top = [norm(r) for r in model_jobs.top_waiters(spark, small).collect()]
    src = Sources(spark, small)
    orders = R.orders_latest(src.dine_orders)
    daily = R.waiter_revenue_by_day(orders, R.lines_distinct(src.order_lines), R.prices_daily(src.menu_prices))
    last = daily.agg(F.max("event_date")).first()[0]
    day = [norm(r) for r in daily.filter(F.col("event_date") == last).select("waiter_id", "revenue").collect()]
    assert len(top) == min(10, len(day))
    assert Counter(top) <= Counter(day)
    def rank(r):
        return (r[1] is not None, r[1] or 0.0)

    rest = Counter(day) - Counter(top)
    if top and rest:
        assert min(rank(r) for r in top) >= max(rank(r) for r in rest.elements())


def test_latest_order_has_the_latest_business_day(spark, small):
    got = model_jobs.latest_order(spark, small).collect()
    orders = R.orders_latest(Sources(spark, small).dine_orders)
    last = orders.agg(F.max("event_date")).first()[0]
    assert len(got) == 1 and got[0]["event_date"] == last
    assert orders.filter((F.col("id") == got[0]["id"]) & (F.col("event_date") == last)).count() == 1


def test_replace_by_key_keeps_one_batch_row_per_key(spark, small):
    feed = Sources(spark, small).marketing_feed
    lo, hi = feed.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    first = [tuple(r) for r in feed.filter(F.col("extracted_at") == lo).collect()]
    last = [tuple(r) for r in feed.filter(F.col("extracted_at") == hi).collect()]
    got = [tuple(r) for r in table_jobs.replace_by_key(spark, small).collect()]
    batch_keys = {r[0] for r in last}
    kept = Counter(r for r in first if r[0] not in batch_keys)
    inserted = Counter(r for r in got if r[0] in batch_keys)
    assert Counter(r for r in got if r[0] not in batch_keys) == kept
    assert sorted(Counter(r[0] for r in inserted.elements()).values()) == [1] * len(batch_keys)
    assert inserted <= Counter(last)


def test_diff_samples_take_the_lowest_keys_per_class(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [r.asDict() for r in diff_jobs.row_diff(spark, folder).collect()]
    classes = {
        "source_only": [r for r in rows if r["row_class"] == "source_only"],
        "target_only": [r for r in rows if r["row_class"] == "target_only"],
        "changed": [r for r in rows if r["row_class"] == "both" and not (r["status_match"] and r["updated_at_match"])],
    }
    samples = [r.asDict() for r in diff_jobs.diff_samples(spark, folder).collect()]
    for name, members in classes.items():
        got = sorted(r["customer_id"] for r in samples if r["sample_class"] == name)
        assert got == sorted(r["customer_id"] for r in members)[:20]


def test_seed_fingerprints_are_crc32_sums(spark, small):
    seed = Sources(spark, small).waiter_names.collect()
    want = {
        c: sum(zlib.crc32(str(r[c]).encode()) for r in seed if r[c] is not None) for c in ("id", "name")
    }
    got = {r["column_name"]: r["fingerprint"] for r in table_jobs.seed_column_hashes_job(spark, small).collect()}
    assert got == want


def test_external_schema_capture(spark, small):
    got = [tuple(r) for r in table_jobs.external_schema_capture(spark, small).collect()]
    assert [g[:3] for g in got] == [
        (1, "id", "bigint"), (2, "customer_id", "bigint"), (3, "waiter_id", "bigint"), (4, "start_ts", "bigint"),
        (5, "end_ts", "bigint"), (6, "event_date", "date"), (7, "loaded_at", "timestamp_ntz"),
    ]
