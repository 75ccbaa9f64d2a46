"""Type-2 history of the marketing status source, and the jobs reading it.

The source sends a weekly full extract. ``load_extracts`` merges them one at a time in
extract order - the incremental path a scheduled job takes every week - writing a new
table version per load and recording each loaded extract in the interval ledger, so
a stopped run resumes after the last recorded extract.

Consumers that need the history as of all extracts use the one-pass backfill forms
(``*_history``), which give the same rows without one load per extract.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.macros import deduplicate
from tidemark.functions.timevars import epoch_seconds_to_ntz
from tidemark.operators import history as H
from tidemark.plans import restaurant as R
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse

HISTORY_COLUMNS = ["customer_id", "status", "updated_at", "valid_from", "valid_to"]
# Partition column of stored histories: current versions vs. versions closed by a load.
SEGMENT = "_segment"
OPEN = "open"
# Within one extract a customer keeps its row with the latest updated_at, then the
# greatest status (NULL lowest in both).
EXTRACT_ORDER = ["updated_at", "status"]


def extract_times(feed: DataFrame) -> list:
    """Distinct extract times in order (one per weekly load; a short list)."""
    return [r[0] for r in feed.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def load_extracts(
    wh: Warehouse,
    feed: DataFrame,
    table: str,
    merge: Callable[[DataFrame | None, DataFrame, object], DataFrame],
    loads: int | None = None,
) -> DataFrame:
    """Merge every extract into ``table`` in extract order, one load per extract.

    The history table is partitioned by segment: ``open`` holds the current versions,
    and each load adds a ``closed_<load>`` partition with the versions it closed.
    A load reads only the open partition, writes its replacement plus the newly
    closed rows, and repoints partitions; closed versions are never rewritten, so a
    load costs the size of the current versions, not of the whole history.
    Extracts already recorded in the ledger are skipped, so the job can be rerun after
    a stop without applying an extract twice. ``loads`` stops after that many extracts.
    """
    done = {
        r[0]
        for r in wh.ledger().filter(F.col("name") == table).select("start_ts").collect()
    }
    for ts in extract_times(feed)[:loads]:
        key = _epoch_ms(ts)
        if key in done:
            continue
        stored = wh.read(table).drop(SEGMENT) if wh.exists(table) else None
        changes = merge(stored, R.marketing_batch(feed, ts), ts)
        segment = F.when(F.col("valid_to").isNull(), F.lit(OPEN)).otherwise(F.lit(f"closed_{key}"))
        rows = changes.select(*HISTORY_COLUMNS, segment.alias(SEGMENT))
        if not wh.exists(table):
            wh.create_table(table, rows.schema, [SEGMENT])
        wh.overwrite_from(table, rows, scope=lambda spec: spec[SEGMENT] == OPEN)
        wh.record_interval(table, key, key + 1)
    return wh.read(table).select(*HISTORY_COLUMNS)


def _epoch_ms(ts) -> int:
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def _by_time(prev, batch, ts, hard_deletes=False):
    return H.scd2_by_time(
        prev, batch, ["customer_id"], "updated_at", ts,
        invalidate_hard_deletes=hard_deletes, batch_order=EXTRACT_ORDER, changes_only=True,
    )


def marketing_scd2_by_time(spark: SparkSession, sf_dir: str, loads: int | None = None) -> DataFrame:
    """Marketing status history versioned by the source's updated_at, one load per extract."""
    wh = Warehouse.scratch(spark)
    return load_extracts(wh, Sources(spark, sf_dir).marketing_feed, "marketing_history", _by_time, loads)


def scd2_hard_deletes(spark: SparkSession, sf_dir: str, loads: int | None = None) -> DataFrame:
    """History by updated_at that also closes customers missing from an extract and
    reopens them when they return."""
    wh = Warehouse.scratch(spark)
    return load_extracts(
        wh, Sources(spark, sf_dir).marketing_feed, "marketing_history",
        lambda p, b, ts: _by_time(p, b, ts, hard_deletes=True), loads,
    )


def marketing_scd2_by_column(spark: SparkSession, sf_dir: str, loads: int | None = None) -> DataFrame:
    """History versioned when the status value changes, stamped with the extract time."""
    wh = Warehouse.scratch(spark)

    def merge(prev, batch, ts):
        return H.scd2_by_column(
            prev, batch, ["customer_id"], ["status"], ts, batch_order=EXTRACT_ORDER, changes_only=True
        )

    return load_extracts(wh, Sources(spark, sf_dir).marketing_feed, "marketing_history", merge, loads)


# ---------------------------------------------------------------- one-pass histories
def _snapshots(feed: DataFrame) -> DataFrame:
    return feed.select("customer_id", "status", "updated_at", "extracted_at")


def by_time_history(feed: DataFrame) -> DataFrame:
    """The by-updated_at history after every extract, computed in one pass."""
    return H.scd2_by_time_from_snapshots(
        _snapshots(feed), ["customer_id"], "updated_at", "extracted_at", batch_order=EXTRACT_ORDER
    ).select(*HISTORY_COLUMNS)


def hard_delete_history(feed: DataFrame) -> DataFrame:
    """The hard-delete history after every extract, computed in one pass."""
    return H.scd2_by_time_from_snapshots(
        _snapshots(feed), ["customer_id"], "updated_at", "extracted_at",
        invalidate_hard_deletes=True, batch_order=EXTRACT_ORDER,
    ).select(*HISTORY_COLUMNS)


def by_column_history(feed: DataFrame) -> DataFrame:
    """The by-status history after every extract, computed in one pass."""
    return H.scd2_by_column_from_snapshots(
        _snapshots(feed), ["customer_id"], ["status"], "extracted_at", batch_order=EXTRACT_ORDER
    ).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- consumers
def scd2_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current version per customer of the hard-delete history (deleted customers absent)."""
    h = hard_delete_history(Sources(spark, sf_dir).marketing_feed)
    return H.scd2_current(h).select("customer_id", "status", "updated_at", "valid_from")


def scd2_deleted_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers deleted in the source: no open version; deleted_at = latest valid_to."""
    return H.scd2_deleted(hard_delete_history(Sources(spark, sf_dir).marketing_feed), ["customer_id"])


def scd2_inclusive_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """History with an inclusive, never-NULL valid_to for BETWEEN lookups."""
    return H.scd2_inclusive_view(by_time_history(Sources(spark, sf_dir).marketing_feed))


def scd2_as_of_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each order with the customer's marketing status valid at its seat time."""
    src = Sources(spark, sf_dir)
    orders = R.orders_latest(src.dine_orders).select(
        F.col("id").alias("order_id"), "customer_id", epoch_seconds_to_ntz("start_ts").alias("seat_time")
    )
    h = by_time_history(src.marketing_feed)
    return H.scd2_as_of(orders, h, "customer_id", "customer_id", F.col("seat_time"), ["status"]).select(
        "order_id", "customer_id", "seat_time", "status"
    )


def deduplicate_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest marketing row per customer: extract time desc, updated_at desc, status asc."""
    feed = Sources(spark, sf_dir).marketing_feed
    return deduplicate(
        feed,
        ["customer_id"],
        [
            F.col("extracted_at").desc(),
            F.col("updated_at").desc_nulls_last(),
            F.col("status").asc_nulls_last(),
        ],
    ).select("customer_id", "status", "updated_at", "extracted_at")


def marketing_history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The by-updated_at marketing history from all weekly extracts in one pass.

    Used for initial loads and rebuilds; equal to loading the extracts one by one.
    """
    return by_time_history(Sources(spark, sf_dir).marketing_feed)
