"""A changed model that takes over its stored table from a date on; the history before it stays."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import restaurant as R
from tidemark.plans.model_jobs import load_in_batches, stage_sources
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse

TABLE = "customer_revenue_by_day"
EFFECTIVE = dt.date(2024, 10, 1)


def revenue_and_orders(orders: DataFrame, lines: DataFrame, prices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue and number of orders per customer and day; only lines with a quantity above 0 have a value.

    Lines are summed per order first, so each order is one row when orders are counted.
    """
    values = R.line_values(lines.where("quantity > 0"), prices, start, end)
    per_order = values.groupBy(F.col("order_id").alias("id"), "event_date").agg(F.sum("value").alias("value"))
    placed = orders.where(F.col("event_date").between(F.lit(start), F.lit(end))).select("id", "customer_id", "event_date")
    return placed.join(per_order, ["id", "event_date"], "left").groupBy("customer_id", "event_date").agg(
        F.sum("value").alias("revenue"), F.count("*").alias("n_orders")
    )


def change_from(
    wh: Warehouse, table: str, build: Callable[[dt.date, dt.date], DataFrame], effective: dt.date, end: dt.date, batch_days: int = 92
) -> None:
    """Let ``build`` take over ``table``, partitioned by event_date, from ``effective`` through ``end``.

    Columns that only the changed model has are added to the table's schema; days before
    ``effective`` aren't read or written and have NULL there. Doing it again replaces the
    same days with the same rows.
    """
    wh.add_columns(table, build(effective, end).schema)
    load_in_batches(wh, table, build, effective, end, batch_days)


def forward_only_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily revenue per customer, by the changed model from EFFECTIVE on and as stored before."""
    wh = Warehouse.scratch(spark)
    staged = stage_sources(wh, Sources(spark, sf_dir))

    def stored(start: dt.date, end: dt.date) -> DataFrame:
        return R.customer_revenue_by_day(staged.orders, staged.lines, staged.prices, start, end)

    def changed(start: dt.date, end: dt.date) -> DataFrame:
        return revenue_and_orders(staged.orders, staged.lines, staged.prices, start, end)

    load_in_batches(wh, TABLE, stored, R.CALENDAR_START, R.CALENDAR_END, batch_days=92)
    change_from(wh, TABLE, changed, EFFECTIVE, R.CALENDAR_END)
    return wh.read(TABLE).select("customer_id", "event_date", "revenue", "n_orders")
