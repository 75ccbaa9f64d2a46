"""Models of the restaurant chain's warehouse, as DataFrame builders.

Raw tables arrive dirty (re-deliveries, corrections, late rows, repeats). The staging
models clean them once; the marts read the staged tables with partition filters, so a
batch for a date range reads only that range.

* ``orders_latest``   - one row per order id: its latest delivery
* ``lines_distinct``  - order lines with exact repeats removed
* ``prices_daily``    - one price row per dish and day
* ``line_values``     - each line valued at its dish's price on its day
* revenue marts per customer / waiter and day, lifetime totals, dimensions
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.macros import latest_by

# Business calendar of the warehouse: the range the marts are maintained over.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


# ---------------------------------------------------------------- staging
def orders_latest(dine_orders: DataFrame) -> DataFrame:
    """One row per order id: the delivery with the latest ``loaded_at``.

    Rows equal in (id, loaded_at) are copies, so ties are harmless. ``max_by`` runs as a
    partially aggregated group-by; a hot id never gathers in one task.
    """
    return latest_by(dine_orders, ["id"], ["loaded_at"])


def lines_distinct(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once (rows equal in id are copies)."""
    return order_lines.dropDuplicates(["id"])


def prices_daily(menu_prices: DataFrame) -> DataFrame:
    """One price row per (dish id, event_date); rows equal on that key are copies."""
    return menu_prices.dropDuplicates(["id", "event_date"])


def _in(col: str, start, end):
    return F.col(col).between(F.lit(start), F.lit(end))


def line_values(lines: DataFrame, prices: DataFrame, start=None, end=None) -> DataFrame:
    """Each line with ``value`` = quantity x price of its dish on its event_date.

    A line without a price row (or with a NULL price or quantity) has a NULL value.
    The price table is small (dishes x days); adaptive execution broadcasts it, so the
    hot dish does not skew a shuffle.
    """
    lv = lines
    p = prices
    if start is not None:
        lv = lv.filter(_in("event_date", start, end))
        p = p.filter(_in("event_date", start, end))
    p = p.select(F.col("id").alias("item_id"), "event_date", "price")
    return lv.join(p, ["item_id", "event_date"], "left").select(
        F.col("id").alias("line_id"),
        "order_id",
        "item_id",
        "quantity",
        "event_date",
        "price",
        (F.col("quantity") * F.col("price")).alias("value"),
    )


def revenue_by_day(
    orders: DataFrame, lines: DataFrame, prices: DataFrame, group_col: str, start, end
) -> DataFrame:
    """Revenue per (``group_col``, event_date) for orders dated in ``[start, end]``.

    A line belongs to an order when order_id = id and both event_dates are equal.
    Every order forms or joins a group even without lines; revenue is the sum of line
    values (NULL ignored) and NULL when no line has a value. NULL group values form
    their own group.
    """
    o = orders.filter(_in("event_date", start, end)).select(
        "id", F.col(group_col).alias("__g"), F.col("event_date").alias("__d")
    )
    lv = line_values(lines, prices, start, end).select("order_id", "event_date", "value")
    j = o.join(lv, (o["id"] == lv["order_id"]) & (o["__d"] == lv["event_date"]), "left")
    return j.groupBy("__g", "__d").agg(F.sum("value").alias("revenue")).select(
        F.col("__g").alias(group_col), "revenue", F.col("__d").alias("event_date")
    )


def customer_revenue_by_day(orders, lines, prices, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return revenue_by_day(orders, lines, prices, "customer_id", start, end)


def waiter_revenue_by_day(orders, lines, prices, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return revenue_by_day(orders, lines, prices, "waiter_id", start, end)


def lifetime_revenue_backfill(orders, lines, prices, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Lifetime revenue per customer and day in one pass (the result of the daily loads).

    One row per customer and day from its first order day through ``end``.
    """
    daily = revenue_by_day(orders.filter(F.col("customer_id").isNotNull()), lines, prices, "customer_id", start, end)
    totals = running_totals(daily.select("customer_id", "event_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")), end)
    return totals.select("customer_id", "revenue", "event_date")


def running_totals(daily: DataFrame, end) -> DataFrame:
    """``daily`` revenue per customer summed up to each day from the customer's first through ``end``.

    The sums are taken over the days with revenue, and each is then repeated until the
    next one, so only ``daily`` is shuffled and not the many more days of the result.
    """
    next_day = F.lead("event_date").over(Window.partitionBy("customer_id").orderBy("event_date"))
    until = F.coalesce(F.date_sub(next_day, 1), F.lit(end))
    days = F.explode(F.sequence("event_date", "until")).alias("event_date")
    return order_day_totals(daily).withColumn("until", until).select("customer_id", days, "revenue")


def order_day_totals(daily: DataFrame) -> DataFrame:
    """``daily`` revenue per customer summed up to each of its days."""
    w = Window.partitionBy("customer_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("customer_id", "event_date", F.sum(F.coalesce("revenue", F.lit(0.0))).over(w).alias("revenue"))


# ---------------------------------------------------------------- dimensions
def marketing_batch(marketing_feed: DataFrame, extracted_at) -> DataFrame:
    """One weekly extract of the marketing source, as history input columns."""
    return marketing_feed.filter(F.col("extracted_at") == F.lit(extracted_at).cast("timestamp_ntz")).select(
        "customer_id", "status", "updated_at"
    )


def latest_registration(diners: DataFrame) -> DataFrame:
    """Per customer id, the diners row with the greatest register_ds text (ties: greatest zip)."""
    return latest_by(diners.select("id", "register_ds", "zip"), ["id"], ["register_ds", "zip"])


def customers_current(dine_orders: DataFrame, history: DataFrame, diners: DataFrame) -> DataFrame:
    """Every ordering customer (id > 0) with its current marketing status and zip."""
    ids = dine_orders.filter(F.col("customer_id") > 0).select("customer_id").distinct()
    status = history.filter(F.col("valid_to").isNull()).select("customer_id", "status")
    reg = latest_registration(diners).select(F.col("id").alias("customer_id"), "zip")
    return ids.join(status, "customer_id", "left").join(reg, "customer_id", "left").select(
        "customer_id", "status", "zip"
    )
