"""Jobs built from the relational helpers: keys, null-safe arithmetic, pivots, spines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import macros as M
from tidemark.plans import restaurant as R
from tidemark.sources.tables import Sources

# Location of the flagship restaurant (degrees).
FLAGSHIP_LAT = 40.6
FLAGSHIP_LON = -73.95
# Dishes shown as columns in the daily pivot.
PIVOT_DISHES = (1, 2, 3, 4, 5)


def surrogate_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministic hashed key per order row from customer, waiter and business day."""
    orders = Sources(spark, sf_dir).dine_orders
    key = M.surrogate_key("customer_id", "waiter_id", F.date_format("event_date", "yyyy-MM-dd"))
    return orders.select("id", "loaded_at", key.alias("surrogate_key"))


def safe_arithmetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sums and differences of nullable columns, NULL counted as zero."""
    orders = Sources(spark, sf_dir).dine_orders
    return orders.select(
        "id",
        "loaded_at",
        M.safe_add("customer_id", "waiter_id").alias("id_sum"),
        M.safe_sub("end_ts", "start_ts").alias("span"),
    )


def safe_divide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average line value per unit sold for each dish; NULL where nothing was sold."""
    src = Sources(spark, sf_dir)
    lines = src.order_lines.select("item_id", "event_date", "quantity")
    prices = R.prices_daily(src.menu_prices).select(F.col("id").alias("item_id"), "event_date", "price")
    valued = lines.join(prices, ["item_id", "event_date"], "left")
    per_item = valued.groupBy("item_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("value"),
    )
    return per_item.select("item_id", "units", "value", M.safe_div("value", "units").alias("value_per_unit"))


def union_common(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and order lines stacked on the columns they share by name and type."""
    src = Sources(spark, sf_dir)
    return M.union_common(src.dine_orders, src.order_lines)


def diner_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Great-circle distance of each registration from the flagship restaurant, in km."""
    diners = Sources(spark, sf_dir).diners
    return diners.select(
        "id", M.haversine_distance(FLAGSHIP_LAT, FLAGSHIP_LON, "lat", "lon", unit="km").alias("distance_km")
    )


def item_pivot_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per business day, the line count of each of the first five dishes as columns."""
    lines = Sources(spark, sf_dir).order_lines
    cols = M.pivot_columns("item_id", PIVOT_DISHES, agg="sum", prefix="item_")
    return lines.groupBy("event_date").agg(*cols)


def orders_per_day_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct orders per calendar day of the year, zero on days without orders."""
    orders = Sources(spark, sf_dir).dine_orders.filter(F.col("event_date").isNotNull())
    spine = M.date_spine(spark, "day", R.CALENDAR_START, R.CALENDAR_END)
    counts = orders.groupBy(F.col("event_date").alias("date_day")).agg(F.count_distinct("id").alias("n_orders"))
    return spine.join(counts, "date_day", "left").select(
        "date_day", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")
    )
