"""Jobs on guests' behaviour: who comes back, what they order together, and which dishes lose them in the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.sessions import with_session_start
from tidemark.plans import restaurant as R
from tidemark.plans.model_jobs import stage_sources
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse


def retention(daily: DataFrame) -> DataFrame:
    """Per month of first orders and later month: customers who order again, and their revenue.

    ``daily`` is revenue per customer and day. A customer has at most a row a month when
    the months of first orders are found, and there is a row for each month through the
    end of the calendar, whether or not anyone came.
    """
    month = F.trunc("event_date", "month")
    monthly = daily.where("customer_id is not null").groupBy("customer_id", month.alias("month_start")).agg(F.sum("revenue").alias("revenue"))
    cohort = F.min("month_start").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month_start").agg(
        F.count("*").alias("n_active"), F.sum("revenue").alias("revenue")
    )
    sizes = active.where("cohort_month = month_start").select("cohort_month", F.col("n_active").alias("n_customers"))
    following = F.sequence("cohort_month", F.lit(R.CALENDAR_END), F.expr("INTERVAL 1 MONTH"))
    months = sizes.withColumn("month_start", F.explode(following))
    n_active = F.coalesce("n_active", F.lit(0))
    return months.join(active, ["cohort_month", "month_start"], "left").select(
        "cohort_month", "month_start", "n_customers", n_active.alias("n_active"), (n_active / F.col("n_customers")).alias("retention"), "revenue"
    )


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly retention and revenue of customers by the month of their first order."""
    staged = stage_sources(Warehouse.scratch(spark), Sources(spark, sf_dir))
    return retention(R.customer_revenue_by_day(staged.orders, staged.lines, staged.prices))


def funnel(taps: DataFrame) -> DataFrame:
    """Sessions per month and dish that view the dish, then put it in the cart, then pay.

    ``taps`` have their ``session_start``. Each step keeps one moment per session and
    dish: the first view, the first cart tap after it, and the session's last payment.
    """
    session, dish = ["device_id", "session_start"], ["device_id", "session_start", "item_id"]
    steps = taps.select(*dish, F.lower(F.trim("screen")).alias("screen"), F.struct("tapped_at", "tap_id").alias("moment"))
    viewed = steps.where("screen = 'dish' and item_id is not null").groupBy(*dish).agg(F.min("moment").alias("viewed"))
    carts = steps.where("screen = 'cart'").join(viewed, dish).where("moment > viewed").groupBy(*dish).agg(F.min("moment").alias("carted"))
    paid = steps.where("screen = 'paid'").groupBy(*session).agg(F.max("moment").alias("paid"))
    reached = viewed.join(carts, dish, "left").join(paid, session, "left")
    counts = reached.groupBy(F.trunc("session_start", "month").alias("month_start"), "item_id").agg(
        F.count("*").alias("n_viewed"), F.count("carted").alias("n_carted"), F.count_if(F.col("paid") > F.col("carted")).alias("n_paid")
    )
    return counts.select("*", (F.col("n_carted") / F.col("n_viewed")).alias("cart_rate"), (F.col("n_paid") / F.col("n_viewed")).alias("paid_rate"))


def dish_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many app sessions view, cart and buy each dish, by month."""
    wh = Warehouse.scratch(spark)
    taps = Sources(spark, sf_dir).app_taps.dropDuplicates(["tap_id"])
    wh.replace_versioned("session_taps", with_session_start(taps, "device_id", "tapped_at", "tap_id"))
    return funnel(wh.read("session_taps"))


def pairs_in_baskets(lines: DataFrame) -> DataFrame:
    """Each pair of dishes that are ordered together, with how often and how much more than by chance.

    ``lines`` have an ``order_id`` and an ``item_id``. An order's dishes are one set, at most
    the menu long, from which its pairs are made without another shuffle.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("item_id").alias("items"))
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    each = baskets.select("items", F.explode("items").alias("item_a"))
    later = F.filter("items", lambda item: item > F.col("item_a"))
    pairs = each.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b").agg(F.count("*").alias("n_together"))
    counted = pairs.join(singles.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a").join(
        singles.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b"
    )
    together, n_baskets = F.col("n_together"), baskets.agg(F.count("*")).scalar()
    lift = together.cast("double") * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select(
        "item_a", "item_b", "n_together", (together / F.col("n_a")).alias("confidence_ab"), (together / F.col("n_b")).alias("confidence_ba"), lift.alias("lift")
    )


def dish_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dishes that are ordered together, for menu design and suggestions in the app."""
    wh = Warehouse.scratch(spark)
    lines = R.lines_distinct(Sources(spark, sf_dir).order_lines).where("quantity > 0")
    wh.replace_versioned("basket_lines", lines.select("order_id", "item_id"))
    return pairs_in_baskets(wh.read("basket_lines"))
