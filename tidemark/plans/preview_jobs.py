"""A changed version of daily revenue, built beside production and compared before it is promoted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import audits as A
from tidemark.plans import restaurant as R
from tidemark.plans.model_jobs import cluster_by_day, stage_sources
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse

TABLE = "customer_revenue_by_day"
CHANGED = f"{TABLE}__changed"


def carried_prices(prices: DataFrame) -> DataFrame:
    """One price per dish and day from the dish's first known price to the end of the calendar.

    A day without a price, or with a NULL one, has the latest earlier price. The table is
    bounded by dishes and days.
    """
    known = prices.where("price is not null")
    following = F.lead("event_date").over(Window.partitionBy("id").orderBy("event_date"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest("event_date", F.lit(R.CALENDAR_END)))
    return known.withColumn("until", until).select("id", "price", F.explode(F.sequence("event_date", "until")).alias("event_date"))


def build_versions(wh: Warehouse, src: Sources) -> None:
    """Write production and the changed version, each to a table of its own."""
    staged = stage_sources(wh, src)
    wh.replace_versioned(TABLE, cluster_by_day(R.customer_revenue_by_day(staged.orders, staged.lines, staged.prices)))
    changed = R.customer_revenue_by_day(staged.orders, staged.lines, carried_prices(staged.prices))
    wh.replace_versioned(CHANGED, cluster_by_day(changed))
    for table in (TABLE, CHANGED):
        unique = A.unique_combination_of_columns(wh.read(table), ["customer_id", "event_date"])
        A.enforce(A.audit_report(unique, [A.Audit(f"{table}_unique", F.count(F.lit(1)))]))


def compare_by_day(production: DataFrame, changed: DataFrame) -> DataFrame:
    """Per day, the customers compared, those whose revenue differs, and both revenues.

    The rows of both versions are grouped by customer and day rather than joined, so
    customers without an id need no rule of their own.
    """
    rows = production.select("customer_id", "event_date", F.col("revenue").alias("prod"), F.lit(None).cast("double").alias("dev")).unionAll(
        changed.select("customer_id", "event_date", F.lit(None).cast("double"), "revenue")
    )
    pairs = rows.groupBy("customer_id", "event_date").agg(F.max("prod").alias("prod"), F.max("dev").alias("dev"))
    differs = ~F.round("prod", 3).eqNullSafe(F.round("dev", 3))
    return pairs.groupBy("event_date").agg(
        F.count("*").alias("n_rows"), F.count_if(differs).alias("n_changed"), F.sum("prod").alias("revenue_prod"), F.sum("dev").alias("revenue_dev")
    )


def promote_changed(wh: Warehouse) -> None:
    """Let readers of the revenue table see the changed version; nothing is computed again."""
    wh.publish(TABLE, wh.current_version(CHANGED))


def revenue_change_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What carrying prices forward over days without one would do to daily revenue."""
    wh = Warehouse.scratch(spark)
    build_versions(wh, Sources(spark, sf_dir))
    return compare_by_day(wh.read(TABLE), wh.read(CHANGED))
