"""Jobs about late and corrected rows: what they change, and tables restated for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dependencies import restated_ranges
from tidemark.operators.intervals import DAY_MS, align_interval
from tidemark.plans import restaurant as R
from tidemark.plans.model_jobs import load_order_item_fact, order_versions, stage_sources, visible_orders_latest
from tidemark.sources.materialized import MaterializedView, files_state
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse, date_to_epoch_ms


def late_order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per business day, orders that arrived after the day's run and the lookback they need.

    An order arrives with its first delivery. The run for a day happens at the next
    midnight; with a lookback of L days, runs up to L days later compute the day again.
    """
    first = Sources(spark, sf_dir).dine_orders.groupBy("id").agg(
        F.min_by("event_date", "loaded_at").alias("event_date"), F.min("loaded_at").alias("loaded_at")
    )
    late = F.greatest(F.date_diff(F.to_date("loaded_at"), "event_date"), F.lit(0))
    return (
        first.filter(F.col("event_date").isNotNull())
        .select("event_date", late.alias("days"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("days") > 0).alias("n_late"),
            F.max("days").alias("lookback_needed"),
            F.count_if(F.col("days") > 2).alias("n_missed_by_two"),
        )
    )


def _without_nulls(revenue: DataFrame) -> DataFrame:
    known = revenue.filter(F.col("customer_id").isNotNull())
    return known.select("customer_id", "event_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def restate_downstream_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate March of the daily revenue, then all lifetime revenue that builds on it.

    The daily table is first loaded from what each day's run could see. Lifetime revenue
    depends on its own past, so it is computed anew from March to the end of the year:
    from the stored totals of the day before and the restated daily rows. Both ranges
    follow from the request and from how the tables depend on each other. Earlier days
    stay as they are. Restated ranges leave the recorded coverage and come back to it.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    start, end, first, last = R.CALENDAR_START, R.CALENDAR_END, dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    staged = stage_sources(wh, src)
    seen = visible_orders_latest(order_versions(src.dine_orders), start, end, lookback_days=0)
    daily, lifetime = "customer_revenue_by_day", "customer_revenue_lifetime"

    def record(table: str, since: dt.date, until: dt.date, removed: bool = False) -> None:
        wh.record_interval(table, date_to_epoch_ms(since), date_to_epoch_ms(until) + DAY_MS, removed=removed)

    wh.overwrite_from(daily, R.customer_revenue_by_day(seen, staged.lines, staged.prices), ["event_date"])
    record(daily, start, end)
    wh.replace_versioned("lifetime_before", R.order_day_totals(_without_nulls(wh.read(daily))))
    wh.overwrite_from(lifetime, R.running_totals(_without_nulls(wh.read(daily)), end), ["event_date"])
    record(lifetime, start, end)

    tables = spark.createDataFrame([(daily, daily, "day", False), (lifetime, lifetime, "day", True)], "name string, model string, unit string, cumulative boolean")
    request = spark.createDataFrame([(daily, *align_interval(first, last, "day"))], "name string, start_ts long, end_ts long")
    edges = spark.createDataFrame([(daily, lifetime)], "parent string, child string")
    ranges = restated_ranges(tables, request, edges, now=date_to_epoch_ms(end) + DAY_MS).collect()
    days = {r.name: [dt.date(1970, 1, 1) + dt.timedelta(milliseconds=ms) for ms in (r.restate_start, r.restate_end - DAY_MS)] for r in ranges}
    for table, (since, until) in days.items():
        record(table, since, until, removed=True)
    first, last = days[daily]
    march = R.customer_revenue_by_day(staged.orders, staged.lines, staged.prices, first, last)
    wh.replace_range(daily, march, "event_date", first, last)
    record(daily, first, last)
    first, end = days[lifetime]
    carried = wh.read(lifetime).filter(F.col("event_date") == F.lit(first - dt.timedelta(days=1)))
    since = _without_nulls(wh.read(daily)).filter(F.col("event_date") >= F.lit(first))
    wh.replace_range(lifetime, R.running_totals(carried.unionByName(since), end), "event_date", first, end)
    record(lifetime, first, end)

    return with_earlier_totals(wh.read(lifetime), wh.read("lifetime_before"))


def with_earlier_totals(lifetime: DataFrame, before: DataFrame) -> DataFrame:
    """``lifetime`` revenue per customer and day with ``revenue_before``, as it was by ``before``.

    ``before`` has totals only for days with an order; each holds until the customer's next.
    It is null before the first.
    """
    none = F.lit(None).cast("double")
    stored = lifetime.select("customer_id", "event_date", "revenue", none.alias("revenue_before"), F.lit(True).alias("asked"))
    totals = before.select("customer_id", "event_date", none.alias("revenue"), F.col("revenue").alias("revenue_before"), F.lit(False).alias("asked"))
    so_far = Window.partitionBy("customer_id").orderBy("event_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = stored.unionAll(totals).withColumn("revenue_before", F.last("revenue_before", ignorenulls=True).over(so_far))
    return known.where("asked").drop("asked")


def dish_sales_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly sales per dish, loaded by whole months, with a restatement in spring.

    A month is computed once it is over, from the orders known by then. The range to
    restate, 20 March to 5 April, widens to the months that it touches.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    staged = stage_sources(wh, src)
    month = F.trunc("event_date", "month")

    def sales(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        values = R.line_values(staged.lines, staged.prices, start, end)
        known = orders.select(F.col("id").alias("order_id"), "event_date")
        counted = values.join(known, ["order_id", "event_date"], "left_semi")
        return counted.groupBy("item_id", month.alias("month_start")).agg(
            F.sum("quantity").alias("quantity"), F.sum("value").alias("revenue")
        )

    def record(start: dt.date, end: dt.date, removed: bool = False) -> None:
        firsts = [dt.date(2024, m, 1) for m in range(start.month, end.month + 1)] + [end + dt.timedelta(days=1)]
        stamps = [date_to_epoch_ms(day) for day in firsts]
        wh.record_intervals("dish_sales_by_month", list(zip(stamps, stamps[1:], strict=False)), removed=removed)

    over = F.add_months(month, 1).cast("timestamp_ntz")
    next_one = F.col("next_loaded_at")
    seen = order_versions(src.dine_orders).filter((F.col("loaded_at") < over) & (next_one.isNull() | (next_one >= over)))
    table = "dish_sales_by_month"
    wh.overwrite_from(table, sales(seen, R.CALENDAR_START, R.CALENDAR_END), ["month_start"])
    record(R.CALENDAR_START, R.CALENDAR_END)

    months = align_interval(dt.date(2024, 3, 20), dt.date(2024, 4, 5), "month", expand=True)
    start, end = (dt.date(1970, 1, 1) + dt.timedelta(milliseconds=ms) for ms in (months[0], months[1] - DAY_MS))
    record(start, end, removed=True)
    wh.replace_range(table, sales(staged.orders, start, end), "month_start", start, end)
    record(start, end)
    return wh.read(table).select("month_start", "item_id", "quantity", "revenue")


def dish_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dishes of each month by units sold: a stored result of the order item fact.

    It is refreshed after each load that changed the fact or the menu; readers see the old
    ranking until the new one is written.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)

    def ranking() -> DataFrame:
        month = F.trunc(F.to_date("order_ds"), "month")
        sold = wh.read("order_item_fact").groupBy(month.alias("month_start"), "item_id").agg(
            F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")
        )
        names = src.menu_prices.groupBy(F.trunc("event_date", "month").alias("month_start"), F.col("id").alias("item_id")).agg(
            F.trim(F.max_by("name", "event_date")).alias("name")
        )
        place = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("quantity")))
        ranked = sold.join(names, ["month_start", "item_id"], "left").withColumn("sales_rank", place)
        return ranked.select("month_start", "item_id", "name", "quantity", "sales_rank")

    load_order_item_fact(wh, src)
    stored = MaterializedView(wh, "dish_ranking")
    stored.refresh(files_state(wh.read("order_item_fact"), src.menu_prices), ranking)
    return stored.read()
