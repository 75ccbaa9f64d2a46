"""Type-2 history: golden rows, one-pass backfill against per-load merges, and invariants."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import reference_models as ref
from tidemark.operators import history as H
from tidemark.plans import history_jobs as HJ
from tidemark.sources.tables import Sources

T = dt.datetime
HIST = "id int, name string, updated_at timestamp_ntz"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_by_time_golden_with_hard_deletes(spark):
    first = spark.createDataFrame(
        [(1, "a", T(2022, 1, 1)), (2, "b", T(2022, 1, 2)), (3, "c", T(2022, 1, 3))], HIST
    )
    second = spark.createDataFrame(
        [(1, "x", T(2022, 1, 4)), (3, "c", T(2022, 1, 3)), (4, "d", T(2022, 1, 4))], HIST
    )
    h1 = H.scd2_by_time(None, first, ["id"], "updated_at", T(2023, 1, 1), invalidate_hard_deletes=True)
    h2 = H.scd2_by_time(h1, second, ["id"], "updated_at", T(2023, 1, 5), invalidate_hard_deletes=True)
    assert rows(h2) == Counter(
        [
            (1, "a", T(2022, 1, 1), T(1970, 1, 1), T(2022, 1, 4)),
            (1, "x", T(2022, 1, 4), T(2022, 1, 4), None),
            (2, "b", T(2022, 1, 2), T(1970, 1, 1), T(2023, 1, 5)),
            (3, "c", T(2022, 1, 3), T(1970, 1, 1), None),
            (4, "d", T(2022, 1, 4), T(1970, 1, 1), None),
        ]
    )


def test_returning_key_reopens_after_last_close(spark):
    schema = HIST
    loads = [
        [(1, "a", T(2022, 1, 1))],
        [],
        [(1, "b", None)],
    ]
    h = None
    for i, batch in enumerate(loads):
        h = H.scd2_by_time(
            h, spark.createDataFrame(batch, schema), ["id"], "updated_at", T(2023, 1, 1 + i), invalidate_hard_deletes=True
        )
    assert rows(h) == Counter(
        [
            (1, "a", T(2022, 1, 1), T(1970, 1, 1), T(2023, 1, 2)),
            (1, "b", None, T(2023, 1, 2), None),
        ]
    )


def test_replaying_a_load_changes_nothing(spark):
    batch = spark.createDataFrame([(1, "a", T(2022, 1, 1)), (2, "b", None)], HIST)
    h1 = H.scd2_by_time(None, batch, ["id"], "updated_at", T(2023, 1, 1))
    h2 = H.scd2_by_time(h1, batch, ["id"], "updated_at", T(2023, 1, 2))
    assert rows(h1) == rows(h2)


def _feed_rows(df):
    return [r.asDict() for r in df.select("customer_id", "status", "updated_at", "extracted_at").collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_backfill_histories_match_literal_replay(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("odd tables not available")
    feed = Sources(spark, path).marketing_feed
    fr = _feed_rows(feed)
    assert rows(HJ.by_time_history(feed)) == Counter(ref.scd2_by_time(fr))
    assert rows(HJ.hard_delete_history(feed)) == Counter(ref.scd2_by_time(fr, hard_deletes=True))
    assert rows(HJ.by_column_history(feed)) == Counter(ref.scd2_by_column(fr))


SLOW = pytest.mark.skipif(not os.environ.get("TIDEMARK_SLOW_TESTS"), reason="loads every weekly extract; set TIDEMARK_SLOW_TESTS=1")


@SLOW
def test_per_extract_loads_match_backfill(spark, small):
    feed = Sources(spark, small).marketing_feed
    loaded = HJ.marketing_scd2_by_time(spark, small)
    assert rows(loaded) == rows(HJ.by_time_history(feed))
    open_per_key = loaded.filter(F.col("valid_to").isNull()).groupBy("customer_id").count()
    assert open_per_key.filter("count > 1").count() == 0


@SLOW
def test_per_extract_hard_delete_loads_match_backfill(spark, small):
    feed = Sources(spark, small).marketing_feed
    assert rows(HJ.scd2_hard_deletes(spark, small)) == rows(HJ.hard_delete_history(feed))


@SLOW
def test_per_extract_column_loads_match_backfill(spark, small):
    feed = Sources(spark, small).marketing_feed
    assert rows(HJ.marketing_scd2_by_column(spark, small)) == rows(HJ.by_column_history(feed))


def test_views_over_history(spark):
    h = spark.createDataFrame(
        [(1, "a", T(2022, 1, 1), T(1970, 1, 1), T(2022, 2, 1)), (1, "b", T(2022, 2, 1), T(2022, 2, 1), None),
         (2, "c", None, T(1970, 1, 1), T(2022, 3, 1))],
        "customer_id int, status string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    assert rows(H.scd2_deleted(h, ["customer_id"])) == Counter([(2, T(2022, 3, 1))])
    inc = H.scd2_inclusive_view(h).filter("customer_id = 1").orderBy("valid_from").collect()
    assert inc[0]["valid_to"] == T(2022, 1, 31, 23, 59, 59) and inc[1]["valid_to"] == T(2199, 12, 31, 23, 59, 59)
    assert [r["is_current"] for r in inc] == [False, True]
    facts = spark.createDataFrame([(10, 1, T(2022, 1, 15)), (11, 1, T(2022, 2, 1)), (12, 3, T(2022, 1, 1))], "order_id int, customer_id int, at timestamp_ntz")
    joined = H.scd2_as_of(facts, h, "customer_id", "customer_id", F.col("at"), ["status"])
    assert rows(joined.select("order_id", "status")) == Counter([(10, "a"), (11, "b"), (12, None)])
