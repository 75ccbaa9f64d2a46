"""Stored dashboards, rebuilt only when their source has changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.macros import latest_by
from tidemark.plans import restaurant as R
from tidemark.plans.history_jobs import EXTRACT_ORDER, extract_times
from tidemark.sources.materialized import MaterializedView
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse

DASHBOARD = "status_dashboard"


def status_counts(extract: DataFrame, built_at: dt.datetime) -> DataFrame:
    """Customers per marketing status in one extract; customers without a status are a group too."""
    customers = latest_by(extract.select("customer_id", "updated_at", "status"), ["customer_id"], EXTRACT_ORDER)
    counts = customers.groupBy(F.lower(F.trim("status")).alias("status")).agg(F.count("*").alias("n_customers"))
    return counts.withColumn("built_at", F.lit(built_at).cast("timestamp_ntz"))


def status_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What readers of the marketing dashboard saw at each midnight of the calendar.

    A read shows the newest extract that had arrived by then. The dashboard is stored
    with the time of the extract it was built from, so only the first read after a new
    extract computes anything; ``built_at`` tells when that was.
    """
    feed = Sources(spark, sf_dir).marketing_feed
    wh = Warehouse.scratch(spark)
    dashboard = MaterializedView(wh, DASHBOARD)
    extracts = extract_times(feed)
    seen: dict[str, list[dt.datetime]] = {}
    for day in range(1, (R.CALENDAR_END - R.CALENDAR_START).days + 2):
        read_at = dt.datetime.combine(R.CALENDAR_START, dt.time()) + dt.timedelta(days=day)
        arrived = [extract for extract in extracts if extract < read_at]
        if not arrived:
            continue
        extract = feed.where(F.col("extracted_at") == F.lit(arrived[-1]).cast("timestamp_ntz"))
        if dashboard.refresh(arrived[-1].isoformat(), lambda: status_counts(extract, read_at)):
            version = wh.current_version(DASHBOARD)
        seen.setdefault(version, []).append(read_at)
    shown = [wh.read(version).withColumn("read_at", _each(reads)) for version, reads in seen.items()]
    shown = shown or [status_counts(feed, dt.datetime.min).withColumn("read_at", F.col("built_at"))]
    return reduce(DataFrame.unionByName, shown).select("read_at", "status", "n_customers", "built_at")


def _each(moments: list[dt.datetime]) -> F.Column:
    return F.explode(F.array(*[F.lit(moment).cast("timestamp_ntz") for moment in moments]))
