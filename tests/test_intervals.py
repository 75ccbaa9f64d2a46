"""Interval coverage operators against a literal scan of time points."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tidemark.operators import intervals as V

DAY = V.DAY_MS


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merge_coalesces_overlapping_and_touching(spark):
    df = spark.createDataFrame(
        [("m", 0, 10), ("m", 10, 20), ("m", 5, 8), ("m", 30, 40), ("m", 30, 40), ("n", 0, 5), ("m", 39, 45)],
        "name string, start_ts bigint, end_ts bigint",
    )
    assert rows(V.merge_intervals(df, ["name"], bucket_width=7)) == Counter(
        [("m", 0, 20), ("m", 30, 45), ("n", 0, 5)]
    )


def test_merge_carries_long_ranges_across_buckets(spark):
    df = spark.createDataFrame(
        [("m", 0, 1000), ("m", 100, 110), ("m", 500, 600), ("m", 1000, 1001), ("m", 2000, 2001)],
        "name string, start_ts bigint, end_ts bigint",
    )
    assert rows(V.merge_intervals(df, ["name"], bucket_width=10)) == Counter([("m", 0, 1001), ("m", 2000, 2001)])


def test_expand_and_remove(spark):
    df = spark.createDataFrame([("a", 0, 25), ("b", 5, 5), ("c", 10, 0)], "id string, start_ts bigint, end_ts bigint")
    assert rows(V.expand_range(df, 10, carry=["id"])) == Counter([("a", 0, 10), ("a", 10, 20), ("a", 20, 25)])
    cov = spark.createDataFrame([("m", 0, 100), ("m", 40, 60), ("m", 45, 50), ("m", 55, 70)], "name string, start_ts bigint, end_ts bigint")
    assert rows(V.remove_interval(cov, 45, 60)) == Counter([("m", 0, 45), ("m", 60, 100), ("m", 40, 45), ("m", 60, 70)])


def test_lookback_golden(spark):
    """Daily unit, lookback 2, days 1-4 covered: through day 4 nothing is missing;
    through day 5 days 3, 4 and 5 are returned."""
    cov = spark.createDataFrame([("m", 0, 4 * DAY)], "name string, start_ts bigint, end_ts bigint")
    keys = spark.createDataFrame([("m",)], "name string")
    assert V.missing_intervals(cov, keys, ["name"], 0, 4 * DAY, "day", lookback=2).count() == 0
    got = V.missing_intervals(cov, keys, ["name"], 0, 5 * DAY, "day", lookback=2)
    assert sorted(r["bucket_start"] // DAY for r in got.collect()) == [2, 3, 4]


def test_batches_cut_runs(spark):
    miss = spark.createDataFrame(
        [("m", d * DAY, (d + 1) * DAY) for d in [0, 1, 2, 3, 4, 7, 8, 20]], "name string, bucket_start bigint, bucket_end bigint"
    )
    got = rows(V.batch_intervals(miss, ["name"], "day", 2).select("batch_start", "batch_end", "n_units"))
    assert got == Counter([(0, 2 * DAY, 2), (2 * DAY, 4 * DAY, 2), (4 * DAY, 5 * DAY, 1), (7 * DAY, 9 * DAY, 2), (20 * DAY, 21 * DAY, 1)])


def test_interval_diff_touching_is_not_overlap(spark):
    a = spark.createDataFrame([("1", "m", 0, 10), ("2", "m", 10, 20), ("2", "m", 10, 20), ("3", "n", 0, 10)], "id string, name string, start_ts bigint, end_ts bigint")
    b = spark.createDataFrame([("m", 20, 30), ("m", 5, 6)], "name string, start_ts bigint, end_ts bigint")
    assert rows(V.interval_diff(a, b, ["name"], bucket_width=4)) == Counter([("2", "m", 10, 20), ("2", "m", 10, 20), ("3", "n", 0, 10)])


def test_interval_diff_of_many_crowded_ranges(spark):
    ranges = [(str(i), "mn"[i % 2], (i * 37) % 90, (i * 37) % 90 + i % 7) for i in range(60)]
    others = [("mno"[i % 3], (i * 53) % 80 + 5, (i * 53) % 80 + 5 + i % 4) for i in range(25)]
    a = spark.createDataFrame(ranges, "id string, name string, start_ts bigint, end_ts bigint")
    b = spark.createDataFrame(others * 3, "name string, start_ts bigint, end_ts bigint")
    apart = [r for r in ranges if not any(n == r[1] and s < r[3] and r[2] < e for n, s, e in others)]
    assert 0 < len(apart) < len(ranges)
    assert rows(V.interval_diff(a, b, ["name"], bucket_width=10)) == Counter(apart)
