"""Diffs between two versions of a table: weekly marketing extracts, and key checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import diff as D
from tidemark.sources.tables import Sources

# The two weekly marketing extracts compared by the diff jobs.
SOURCE_EXTRACT = dt.datetime(2024, 6, 3, 2, 0)
TARGET_EXTRACT = dt.datetime(2024, 6, 10, 2, 0)


def _extract(feed: DataFrame, at: dt.datetime) -> DataFrame:
    return feed.filter(F.col("extracted_at") == F.lit(at).cast("timestamp_ntz"))


def marketing_extract_diff(spark: SparkSession, sf_dir: str) -> D.RowDiff:
    """Row diff of two weekly extracts on customer_id, skipping the extract time."""
    feed = Sources(spark, sf_dir).marketing_feed
    return D.row_diff(
        _extract(feed, SOURCE_EXTRACT), _extract(feed, TARGET_EXTRACT), ["customer_id"], skip_columns=["extracted_at"]
    )


def row_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Joined rows of the two extracts with a match flag per compared column."""
    return marketing_extract_diff(spark, sf_dir).rows.select(
        "customer_id", "s_status", "t_status", "s_updated_at", "t_updated_at",
        "status_match", "updated_at_match", "row_class",
    )


def diff_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and match percentages of the extract diff."""
    return D.diff_summary(marketing_extract_diff(spark, sf_dir))


def diff_column_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match percentage per compared column over joined rows."""
    return D.diff_column_stats(marketing_extract_diff(spark, sf_dir))


def diff_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to twenty rows per diff class, lowest customer ids first."""
    return D.diff_samples(marketing_extract_diff(spark, sf_dir), 20)


def grain_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key grain of both sides: registrations by id against an extract by customer_id."""
    src = Sources(spark, sf_dir)
    return D.grain_check(src.diners, "id", "source").unionByName(
        D.grain_check(_extract(src.marketing_feed, TARGET_EXTRACT), "customer_id", "target")
    )


def normalized_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Canonical text key of (id, event_date, price) for each price row."""
    prices = Sources(spark, sf_dir).menu_prices
    return prices.select(
        "id", "event_date", "price", D.normalized_key(prices, ["id", "event_date", "price"], decimals=3).alias("normalized_key")
    )
