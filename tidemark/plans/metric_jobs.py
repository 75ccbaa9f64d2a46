"""Semantic metrics of the warehouse: ordered items, orders, requests, by day or status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.macros import safe_div
from tidemark.operators.join_paths import Relation, with_dimensions
from tidemark.operators.metrics import Derived, Metric, Source, metric_query
from tidemark.plans import restaurant as R
from tidemark.plans.history_jobs import by_time_history
from tidemark.sources.tables import Sources


def total_ordered_items() -> Metric:
    return Metric("total_ordered_items", "order_lines", F.sum("quantity"))


def total_orders() -> Metric:
    return Metric("total_orders", "orders", F.count("id"))


def metric_total_ordered_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total quantity ordered per business day."""
    src = Sources(spark, sf_dir)
    return metric_query({"order_lines": Source(src.order_lines)}, [total_ordered_items()], ["event_date"])


def metric_items_per_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered quantity per order and day, each measure aggregated on its own table first."""
    src = Sources(spark, sf_dir)
    return metric_query(
        {"order_lines": Source(src.order_lines), "orders": Source(src.dine_orders)},
        [
            total_ordered_items(),
            total_orders(),
            Derived("items_per_order", safe_div(F.col("total_ordered_items"), F.col("total_orders"))),
        ],
        ["event_date"],
    )


def _orders_with_status(src: Sources) -> DataFrame:
    current = R.customers_current(src.dine_orders, by_time_history(src.marketing_feed), src.diners)
    return src.dine_orders.join(current.select("customer_id", "status"), "customer_id", "left")


def metric_orders_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order count per customer marketing status (a dimension joined along the customer)."""
    src = Sources(spark, sf_dir)
    return metric_query({"orders": Source(_orders_with_status(src))}, [total_orders()], ["status"])


def metric_orders_from_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders per day placed by customers whose current status is active (any case, trimmed)."""
    src = Sources(spark, sf_dir)
    active = F.upper(F.trim(F.col("status"))) == F.lit("ACTIVE")
    m = Metric("total_orders_from_active_customers", "orders", F.count(F.when(active, F.col("id"))))
    return metric_query({"orders": Source(_orders_with_status(src))}, [m], ["event_date"])


def metric_multi_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items, orders and requests per day from three fact tables, joined after aggregation."""
    src = Sources(spark, sf_dir)
    return metric_query(
        {
            "order_lines": Source(src.order_lines, {"day": F.col("event_date")}),
            "orders": Source(src.dine_orders, {"day": F.col("event_date")}),
            "requests": Source(src.request_log, {"day": F.to_date("ts")}),
        },
        [total_ordered_items(), total_orders(), Metric("total_requests", "requests", F.count(F.lit(1)))],
        ["day"],
    )


def metric_join_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered items and orders by the customer's segment and nation, which neither table holds.

    Line items reach the customer through their order, orders directly; the ways follow
    from the declared keys. Lines and orders without a known customer form a group.
    """
    src = Sources(spark, sf_dir)
    relations = {
        "lineitem": Relation(src.lineitem, references={"order": "l_orderkey"}),
        "orders": Relation(src.orders, keys={"order": "o_orderkey"}, references={"customer": "o_custkey"}),
        "customer": Relation(src.customer, keys={"customer": "c_custkey"}),
    }
    dimensions = ["c_mktsegment", "c_nationkey"]
    return metric_query(
        {name: Source(with_dimensions(relations, name, dimensions)) for name in ("lineitem", "orders")},
        [
            Metric("total_ordered_items", "lineitem", F.sum("l_quantity")),
            Metric("total_orders", "orders", F.count(F.lit(1))),
            Derived("items_per_order", safe_div(F.col("total_ordered_items"), F.col("total_orders"))),
        ],
        dimensions,
    )
