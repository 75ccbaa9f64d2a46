"""Jobs on the ordering app's requests: the archive of the request log, and app usage before orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timevars import EPOCH_NTZ
from tidemark.operators import audits as A
from tidemark.operators.recent import recent_events
from tidemark.plans import restaurant as R
from tidemark.plans.model_jobs import load_in_batches
from tidemark.sources.derived import DerivedPartitions
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse

USAGE_DAYS = 30


def with_origin(requests: DataFrame) -> DataFrame:
    """Requests with the ``origin`` of their url (scheme and host, as sent) and the ``month`` they were made in."""
    return requests.withColumns({"origin": F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1), "month": F.date_trunc("month", "ts").cast("timestamp_ntz")})


def archive_table(wh: Warehouse, requests: DataFrame) -> DerivedPartitions:
    return DerivedPartitions(wh, "request_archive", requests.schema, {"by_origin": F.col("origin"), "by_month": F.col("month")})


def request_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The request log by web origin and month, loaded as requests arrive, one month at a time.

    A month's arrivals, late and repeated ones among them, rewrite only the partitions
    that they fall in.
    """
    requests = with_origin(Sources(spark, sf_dir).request_log)
    archive = archive_table(Warehouse.scratch(spark), requests)
    first, last = requests.agg(F.min("received_at"), F.max("received_at")).first()
    at = first and first.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while at and at <= last:
        following = (at + dt.timedelta(days=32)).replace(day=1)
        archive.merge(requests.where((F.col("received_at") >= F.lit(at)) & (F.col("received_at") < F.lit(following))), ["request_id"])
        at = following
    return archive.read()


def order_usage(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Each order with its customer's app usage in the USAGE_DAYS days up to it."""
    placed = orders.select(
        F.col("id").alias("order_id"), "customer_id", "event_date", F.timestamp_add("SECOND", "start_ts", F.expr(EPOCH_NTZ)).alias("seat_time"),
        (F.col("start_ts") * 1_000_000).alias("at"),
    )
    since_1970 = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("ts"))
    made = requests.dropDuplicates(["request_id"]).select("customer_id", since_1970.alias("at"))
    used = recent_events(placed.select(F.col("order_id").alias("id"), "customer_id", "at"), made, "customer_id", USAGE_DAYS * 86_400_000_000)
    latest = F.timestamp_add("MICROSECOND", "latest", F.expr(EPOCH_NTZ))
    joined = placed.join(used.select(F.col("id").alias("order_id"), F.col("n").alias("usage_count"), latest.alias("last_usage")), "order_id", "left")
    kind = F.when(F.col("usage_count").isNull(), "New User").when(F.col("usage_count") > 100, "Power User")
    return joined.select(
        "order_id", "customer_id", "event_date", "seat_time", "usage_count", "last_usage",
        F.date_diff(F.to_date("seat_time"), F.to_date("last_usage")).alias("days_since_last_usage"),
        kind.when(F.col("usage_count") > 50, "Regular User").otherwise("Light User").alias("user_type"),
    )


def check_order_ids(rows: DataFrame) -> None:
    """Blocking audit: order ids are unique and never NULL."""
    A.enforce(A.audit_report(rows, [A.row_audit("order_id_not_null", F.col("order_id").isNull()), A.duplicate_rows_audit("order_id_unique", "order_id")]))


def order_app_usage(spark: SparkSession, sf_dir: str, batch_days: int = 92) -> DataFrame:
    """Orders by day, each with its customer's app usage in the 30 days before it, loaded by ranges of days."""
    src, wh = Sources(spark, sf_dir), Warehouse.scratch(spark)
    wh.replace_versioned("orders", R.orders_latest(src.dine_orders).where("event_date is not null"))
    orders = wh.read("orders")

    def build(start: dt.date, end: dt.date) -> DataFrame:
        return order_usage(orders.where(F.col("event_date").between(F.lit(start), F.lit(end))), src.request_log)

    days = orders.agg(F.min("event_date"), F.max("event_date")).first()
    if days[0] is None:
        return order_usage(orders, src.request_log)
    load_in_batches(wh, "order_app_usage", build, *days, batch_days, audit=check_order_ids)
    return wh.read("order_app_usage").select(*order_usage(orders, src.request_log).columns)
