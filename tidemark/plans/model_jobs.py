"""Runnable jobs of the restaurant warehouse: each takes (spark, folder of raw tables).

A job builds its models into a fresh warehouse database in the cluster's shared
folder, loads them the way the model's kind prescribes (whole, by date range in
batches, day by day), audits them, and returns the resulting table as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.macros import latest_by, mask
from tidemark.operators import audits as A
from tidemark.operators.incremental import self_referencing_totals
from tidemark.operators.intervals import DAY_MS
from tidemark.plans import restaurant as R
from tidemark.plans.history_jobs import by_time_history
from tidemark.sources.merged import MergedTable
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse, date_batches, date_to_epoch_ms


@dataclass
class Staged:
    """Cleaned source tables, materialised once per run and partitioned by event_date."""

    orders: DataFrame
    lines: DataFrame
    prices: DataFrame


def stage_sources(wh: Warehouse, src: Sources, orders: DataFrame | None = None) -> Staged:
    """Write the staging models (latest order per id, distinct lines, daily prices).

    Later batches read them with partition filters on event_date, so a ten-day batch
    reads ten days of each instead of the raw tables.
    """
    o = R.orders_latest(orders if orders is not None else src.dine_orders)
    wh.replace_versioned("stg_orders", cluster_by_day(o))
    wh.replace_versioned("stg_lines", cluster_by_day(R.lines_distinct(src.order_lines)))
    wh.replace_versioned("stg_prices", cluster_by_day(R.prices_daily(src.menu_prices)))
    return Staged(wh.read("stg_orders"), wh.read("stg_lines"), wh.read("stg_prices"))


def cluster_by_day(df: DataFrame, column: str = "event_date") -> DataFrame:
    """Lay rows out by day: range-partitioned and sorted, so each file covers a span of
    days and a date-range filter skips the other files' row groups by their statistics.

    The other columns' hash is part of the range, so a day with very many rows, or the
    rows without a day, are spread over several tasks.
    """
    spread = F.xxhash64(*df.columns)
    return df.repartitionByRange(F.col(column), spread).sortWithinPartitions(column)


def load_in_batches(
    wh: Warehouse,
    table: str,
    build: Callable[[dt.date, dt.date], DataFrame],
    start: dt.date,
    end: dt.date,
    batch_days: int,
    time_column: str = "event_date",
    audit: Callable[[DataFrame], None] | None = None,
    bound: Callable[[dt.date], object] = lambda d: d,
    parallelism: int = 8,
) -> None:
    """Incremental-by-time-range load: replace each batch's range, then record it.

    Each batch is built for its own range, staged, optionally audited, and published
    by replacing exactly the partitions of the range. The range is recorded in the
    interval ledger only after it is published, so a stopped run resumes by reloading
    the batches that are not recorded; reloading a recorded batch changes nothing.
    Batches touch disjoint partitions, so up to ``parallelism`` of them run at once
    as concurrent Spark jobs.
    """
    load_batches(wh, table, build, date_batches(start, end, batch_days), time_column, audit, bound, parallelism)


def load_batches(
    wh: Warehouse,
    table: str,
    build: Callable[[dt.date, dt.date], DataFrame],
    batches: list[tuple[dt.date, dt.date]],
    time_column: str = "event_date",
    audit: Callable[[DataFrame], None] | None = None,
    bound: Callable[[dt.date], object] = lambda d: d,
    parallelism: int = 8,
) -> None:
    """Load the given ``batches``, ranges that don't overlap, as ``load_in_batches`` does."""
    if not wh.exists(table) and batches:
        # create the table from the first batch's schema before running batches side by side
        first = build(*batches[0])
        wh.create_table(table, first.schema, [time_column])

    def run(batch: tuple[dt.date, dt.date]) -> None:
        s, e = batch
        wh.replace_range(table, build(s, e), time_column, bound(s), bound(e), audit=audit)
        wh.record_interval(table, date_to_epoch_ms(s), date_to_epoch_ms(e) + DAY_MS)

    if parallelism <= 1:
        for b in batches:
            run(b)
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for future in [pool.submit(run, b) for b in batches]:
            future.result()


def _revenue_columns(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, "revenue", "event_date")


def customer_revenue_by_day(spark: SparkSession, sf_dir: str, batch_days: int = 10) -> DataFrame:
    """Revenue per customer per business day, maintained in ten-day batches.

    Orders are their latest delivery per id, lines count once, prices one per dish
    and day; a line belongs to the order with its id on the same day. NULL customers
    form their own group; revenue is NULL when no line of the group has a value.
    """
    wh = Warehouse.scratch(spark)
    st = stage_sources(wh, Sources(spark, sf_dir))
    load_in_batches(
        wh,
        "customer_revenue_by_day",
        lambda s, e: R.customer_revenue_by_day(st.orders, st.lines, st.prices, s, e),
        R.CALENDAR_START,
        R.CALENDAR_END,
        batch_days,
    )
    return _revenue_columns(wh.read("customer_revenue_by_day"), "customer_id")


class EmptyBatchError(A.BlockingAuditError):
    pass


def fail_when_empty(staged: DataFrame) -> None:
    """Blocking audit: a batch must produce at least one row."""
    if A.number_of_rows(staged, 0).count():
        raise EmptyBatchError([("number_of_rows", 1)])


def waiter_revenue_by_day(spark: SparkSession, sf_dir: str, batch_days: int = 10) -> DataFrame:
    """Revenue per waiter per business day in ten-day batches; an empty batch fails the load.

    Waiter ids without a seed row still count; a NULL waiter is its own group; every
    order forms or joins a group even without lines.
    """
    wh = Warehouse.scratch(spark)
    st = stage_sources(wh, Sources(spark, sf_dir))
    load_in_batches(
        wh,
        "waiter_revenue_by_day",
        lambda s, e: R.waiter_revenue_by_day(st.orders, st.lines, st.prices, s, e),
        R.CALENDAR_START,
        R.CALENDAR_END,
        batch_days,
        audit=fail_when_empty,
    )
    return _revenue_columns(wh.read("waiter_revenue_by_day"), "waiter_id")


def top_waiters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """View of the ten highest-revenue waiters on the latest business day.

    Published as a view over the stored daily table; audited for unique waiter ids.
    """
    wh = Warehouse.scratch(spark)
    st = stage_sources(wh, Sources(spark, sf_dir))
    load_in_batches(
        wh,
        "waiter_revenue_by_day",
        lambda s, e: R.waiter_revenue_by_day(st.orders, st.lines, st.prices, s, e),
        R.CALENDAR_START,
        R.CALENDAR_END,
        10,
        audit=fail_when_empty,
    )
    daily = wh.name("waiter_revenue_by_day")
    spark.sql(
        f"""CREATE OR REPLACE VIEW {wh.name('top_waiters')} AS
        SELECT waiter_id, revenue FROM {daily}
        WHERE event_date = (SELECT max(event_date) FROM {daily})
        ORDER BY revenue DESC NULLS LAST
        LIMIT 10"""
    )
    view = wh.read("top_waiters")
    A.enforce(A.audit_report(view, [A.duplicate_rows_audit("unique_waiter_id", "waiter_id")]))
    return view


def customer_revenue_lifetime(spark: SparkSession, sf_dir: str, end: dt.date = R.CALENDAR_END) -> DataFrame:
    """Lifetime revenue per customer and day, loaded one day at a time in order.

    Day D = the stored totals of day D-1 plus D's revenue, carrying idle customers
    forward. Each day's revenue per customer comes from that day's orders, summarised
    once into a staged table clustered by day; each daily load reads the previous
    day's partition of the target and writes day D's partition with a dynamic
    partition overwrite, so rerunning a day replaces only that day.
    """
    wh = Warehouse.scratch(spark)
    st = stage_sources(wh, Sources(spark, sf_dir))
    daily = R.revenue_by_day(
        st.orders.filter(F.col("customer_id").isNotNull()), st.lines, st.prices, "customer_id",
        R.CALENDAR_START, end,
    ).select("customer_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "event_date")
    wh.replace_versioned("stg_customer_day_revenue", cluster_by_day(daily))
    daily = wh.read("stg_customer_day_revenue")
    table = "customer_revenue_lifetime"
    wh.create_table(table, "customer_id bigint, revenue double, event_date date", ["event_date"])
    day = R.CALENDAR_START
    while day <= end:
        prev = wh.read(table).filter(F.col("event_date") == F.lit(day - dt.timedelta(days=1)))
        inc = daily.filter(F.col("event_date") == F.lit(day))
        out = self_referencing_totals(prev, inc, ["customer_id"], "revenue", "event_date", day)
        out.write.insertInto(wh.name(table), overwrite=True)
        day += dt.timedelta(days=1)
    return wh.read(table).select("customer_id", "revenue", "event_date")


def restate_revenue_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute March of customer revenue after source corrections.

    The table is first built from the orders known by the end of June; then March is
    removed from the recorded coverage, recomputed from all orders, replaced, and
    recorded as covered again. Other days keep their earlier values.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    known = src.dine_orders.filter(F.col("loaded_at") <= F.lit(dt.datetime(2024, 6, 30, 23, 59, 59)))
    st = stage_sources(wh, src, orders=known)
    table = "customer_revenue_by_day"
    load_in_batches(
        wh, table, lambda s, e: R.customer_revenue_by_day(st.orders, st.lines, st.prices, s, e),
        R.CALENDAR_START, R.CALENDAR_END, 10,
    )
    restate(wh, src, table, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    return _revenue_columns(wh.read(table), "customer_id")


def restate(wh: Warehouse, src: Sources, table: str, start: dt.date, end: dt.date) -> None:
    """Restate ``[start, end]`` of a revenue table from the current source rows."""
    s_ms, e_ms = date_to_epoch_ms(start), date_to_epoch_ms(end) + DAY_MS
    wh.record_interval(table, s_ms, e_ms, removed=True)
    within = F.col("event_date").between(F.lit(start), F.lit(end))
    ids = src.dine_orders.filter(within).select("id").distinct()
    orders = R.orders_latest(src.dine_orders.join(ids, "id", "left_semi"))
    lines, prices = R.lines_distinct(src.order_lines.filter(within)), R.prices_daily(src.menu_prices.filter(within))
    wh.replace_range(table, R.customer_revenue_by_day(orders, lines, prices, start, end), "event_date", start, end)
    wh.record_interval(table, s_ms, e_ms)


def order_versions(dine_orders: DataFrame) -> DataFrame:
    """Every distinct delivery of an order with the load time of the next delivery.

    A delivery is an order id's latest visible row for any run time T with
    ``loaded_at < T <= next_loaded_at`` (or no next delivery). The window is per order
    id, which holds only its few deliveries.
    """
    d = dine_orders.dropDuplicates(["id", "loaded_at"])
    w = Window.partitionBy("id").orderBy("loaded_at")
    return d.withColumn("next_loaded_at", F.lead("loaded_at").over(w))


def visible_orders_latest(versions: DataFrame, first_run: dt.date, last_run: dt.date, lookback_days: int) -> DataFrame:
    """What each daily run sees of the orders of its own and its lookback days.

    Run R happens at R + 1 day 00:00. A delivery is in its result if it was loaded before
    then and the order's next one was not. A delivery is in at most ``lookback_days`` + 1
    runs; the column ``run`` names them.
    """
    runs = F.sequence(
        F.greatest("event_date", F.lit(first_run)), F.least(F.date_add("event_date", lookback_days), F.lit(last_run))
    )
    dated = versions.filter(F.col("event_date").between(F.lit(first_run - dt.timedelta(days=lookback_days)), F.lit(last_run)))
    time = F.date_add("run", 1).cast("timestamp_ntz")
    seen = (F.col("loaded_at") < time) & (F.col("next_loaded_at").isNull() | (F.col("next_loaded_at") >= time))
    return dated.withColumn("run", F.explode(runs)).filter(seen).drop("next_loaded_at")


def late_row_lookback(
    spark: SparkSession,
    sf_dir: str,
    lookback_days: int = 2,
    last_day: dt.date = R.CALENDAR_END,
    runs_at_once: int = 61,
) -> DataFrame:
    """Daily revenue runs that also recompute the previous two days for late orders.

    Run R sees only orders loaded before R + 1 day 00:00; it replaces days R-2..R and
    records them. Orders arriving later than that are missed, by design. What a run
    writes doesn't depend on the table, so the rows of ``runs_at_once`` runs are computed
    and written by one Spark job, each run's for itself, and published run by run.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    wh.replace_versioned("stg_lines", cluster_by_day(R.lines_distinct(src.order_lines)))
    wh.replace_versioned("stg_prices", cluster_by_day(R.prices_daily(src.menu_prices)))
    wh.replace_versioned("stg_order_versions", cluster_by_day(order_versions(src.dine_orders)))
    lines, prices, versions = wh.read("stg_lines"), wh.read("stg_prices"), wh.read("stg_order_versions")
    table = "customer_revenue_by_day"
    wh.create_table(table, "customer_id bigint, revenue double, event_date date", ["event_date"])
    back = dt.timedelta(days=lookback_days)
    for first, last in date_batches(R.CALENDAR_START, last_day, runs_at_once):
        orders = visible_orders_latest(versions, first, last, lookback_days).withColumn("of", F.struct("run", "customer_id"))
        start = max(R.CALENDAR_START, first - back)
        revenue = R.revenue_by_day(orders, lines, prices, "of", start, last).select("of.*", "revenue", "event_date")
        _, staged = wh.write_partitions(table, revenue, by=["run", "event_date"])
        ranges = []
        for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
            written = [({"event_date": spec["event_date"]}, path) for spec, path in staged if spec["run"] == day.isoformat()]
            replaced = {(day - dt.timedelta(days=i)).isoformat() for i in range(lookback_days + 1)}
            wh.publish_partitions(table, written, scope=lambda spec, replaced=replaced: spec["event_date"] in replaced)
            ranges.append((date_to_epoch_ms(max(R.CALENDAR_START, day - back)), date_to_epoch_ms(day) + DAY_MS))
        wh.record_intervals(table, ranges)
    return _revenue_columns(wh.read(table), "customer_id")


def write_audit_publish_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage customer revenue for the year, audit the staged rows, publish only if clean.

    Blocking audits: no NULL event_date, unique (customer_id, event_date); non-blocking:
    revenue not NULL. Publishing repoints the table's view at the staged version, so
    readers see the previous table or the new one, never a partial one.
    """
    wh = Warehouse.scratch(spark)
    st = stage_sources(wh, Sources(spark, sf_dir))
    df = R.customer_revenue_by_day(st.orders, st.lines, st.prices)
    staged = "customer_revenue_by_day__staged"
    df.write.format("parquet").partitionBy("event_date").saveAsTable(wh.name(staged))
    rows = wh.read(staged)
    report = A.audit_report(
        rows,
        [
            A.row_audit("not_null_event_date", F.col("event_date").isNull(), blocking=True),
            A.Audit(
                "unique_customer_event_date",
                F.count(F.lit(1)) - F.count_distinct(F.struct("customer_id", "event_date")),
                blocking=True,
            ),
            A.row_audit("not_null_revenue", F.col("revenue").isNull(), blocking=False),
        ],
    )
    wh.replace_versioned("audit_results", report)
    results = wh.read("audit_results")
    try:
        A.enforce(results)
    except A.BlockingAuditError:
        return results
    wh.publish("customer_revenue_by_day", staged)
    return results


def order_item_fact(spark: SparkSession, sf_dir: str, batch_days: int = 30) -> DataFrame:
    """Fact of ordered dishes with amount, incremental by the order_ds text range.

    One row per distinct line that has a price row for its dish and day; amount =
    price x quantity; the order's customer when the order exists.
    """
    wh = Warehouse.scratch(spark)
    load_order_item_fact(wh, Sources(spark, sf_dir), batch_days)
    return wh.read("order_item_fact").select(
        "line_id", "order_id", "customer_id", "item_id", "quantity", "order_amount", "order_ds"
    )


def load_order_item_fact(wh: Warehouse, src: Sources, batch_days: int = 30) -> None:
    """Load the fact in batches. Lines meet their orders once, while they are staged."""
    orders = R.orders_latest(src.dine_orders).select(F.col("id").alias("order_id"), "customer_id")
    lines = R.lines_distinct(src.order_lines).join(orders, "order_id", "left")
    wh.replace_versioned("stg_lines", cluster_by_day(lines))
    wh.replace_versioned("stg_prices", cluster_by_day(R.prices_daily(src.menu_prices)))
    staged, daily_prices = wh.read("stg_lines"), wh.read("stg_prices")

    def build(s: dt.date, e: dt.date) -> DataFrame:
        lines = staged.filter(F.col("event_date").between(F.lit(s), F.lit(e)))
        prices = daily_prices.filter(F.col("event_date").between(F.lit(s), F.lit(e))).select(
            F.col("id").alias("item_id"), "event_date", "price"
        )
        return lines.join(prices, ["item_id", "event_date"], "inner").select(
            F.col("id").alias("line_id"),
            "order_id",
            "customer_id",
            "item_id",
            "quantity",
            (F.col("price") * F.col("quantity")).alias("order_amount"),
            F.date_format("event_date", "yyyy-MM-dd").alias("order_ds"),
        )

    load_in_batches(
        wh, "order_item_fact", build, R.CALENDAR_START, R.CALENDAR_END, batch_days,
        time_column="order_ds", bound=lambda d: d.isoformat(),
    )


# Text forms of a business day that the registration loader accepts.
DS_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def diner_dim_masked(spark: SparkSession, sf_dir: str, batch_days: int = 200) -> DataFrame:
    """Customer dimension by registration day with name, email and phone masked (MD5).

    Incremental by the register_ds text range in 200-day batches; texts that are not a
    valid YYYY-MM-DD day fall outside every range and are never loaded.
    """
    wh = Warehouse.scratch(spark)
    diners = Sources(spark, sf_dir).diners
    valid = diners.filter(F.col("register_ds").rlike(DS_PATTERN) & F.try_to_date(F.col("register_ds"), "yyyy-MM-dd").isNotNull())

    def build(s: dt.date, e: dt.date) -> DataFrame:
        rows = valid.filter(F.col("register_ds").between(F.lit(s.isoformat()), F.lit(e.isoformat())))
        return rows.select(
            F.col("id").alias("customer_id"),
            mask("name").alias("name"),
            mask("email").alias("email"),
            mask("phone").alias("phone"),
            "register_ds",
        ).distinct()

    load_in_batches(
        wh, "diner_dim_masked", build, R.CALENDAR_START, R.CALENDAR_END, batch_days,
        time_column="register_ds", bound=lambda d: d.isoformat(),
    )
    return wh.read("diner_dim_masked").select("customer_id", "name", "email", "phone", "register_ds")


def customers_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full refresh: every ordering customer with current marketing status and zip."""
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    df = R.customers_current(src.dine_orders, by_time_history(src.marketing_feed), src.diners)
    wh.replace_versioned("customers_current", df)
    return wh.read("customers_current")


def full_replace(wh: Warehouse, table: str, df: DataFrame) -> None:
    """A user-supplied materialization: replace the whole table with ``df``."""
    wh.replace_versioned(table, df)


def active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose current status is exactly 'active', through a custom materialization."""
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    cur = R.customers_current(src.dine_orders, by_time_history(src.marketing_feed), src.diners)
    materialize: Callable[[Warehouse, str, DataFrame], None] = full_replace
    materialize(wh, "active_customers", cur.filter(F.col("status") == "active").select("customer_id", "zip"))
    return wh.read("active_customers")


def latest_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The single most recent order by business day (full refresh each run).

    A top-1 by event_date over the deduplicated orders: a per-partition top-k and a
    one-row merge, not a sort of the table.
    """
    wh = Warehouse.scratch(spark)
    o = R.orders_latest(Sources(spark, sf_dir).dine_orders).filter(F.col("event_date").isNotNull())
    top = o.orderBy(F.col("event_date").desc()).limit(1).select("id", "customer_id", "start_ts", "end_ts", "event_date")
    wh.replace_versioned("latest_order", top)
    return wh.read("latest_order")


def waiter_as_customer_by_day(spark: SparkSession, sf_dir: str, batch_days: int = 10) -> DataFrame:
    """Per day, waiters who took orders and are also ordering customers, with seed name.

    Incremental by event_date range; each batch is audited (non-NULL waiter id, waiter
    name of length > 0) and the violations are logged.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    orders = R.orders_latest(src.dine_orders)
    wh.replace_versioned("stg_orders", orders, partitioned_by=["event_date"])
    orders = wh.read("stg_orders")
    cur = R.customers_current(src.dine_orders, by_time_history(src.marketing_feed), src.diners)
    wh.replace_versioned("customers_current", cur)
    customers = wh.read("customers_current").select(F.col("customer_id").alias("waiter_id"))
    names = src.waiter_names.select(F.col("id").alias("waiter_id"), F.col("name").alias("waiter_name"))

    def build(s: dt.date, e: dt.date) -> DataFrame:
        act = orders.filter(F.col("event_date").between(F.lit(s), F.lit(e)) & F.col("waiter_id").isNotNull())
        act = act.select("waiter_id", "event_date").distinct()
        return (
            act.join(customers, "waiter_id", "left_semi")
            .join(names, "waiter_id", "inner")
            .select("waiter_id", "waiter_name", F.lit(1).alias("flag"), "event_date")
        )

    def audit(staged: DataFrame) -> None:
        report = A.audit_report(
            staged,
            [
                A.row_audit("not_null_waiter_id", F.col("waiter_id").isNull(), blocking=False),
                A.row_audit("waiter_name_length", F.char_length("waiter_name") == 0, blocking=False),
            ],
        )
        A.enforce(report)

    load_in_batches(wh, "waiter_as_customer_by_day", build, R.CALENDAR_START, R.CALENDAR_END, batch_days, audit=audit)
    return wh.read("waiter_as_customer_by_day").select("waiter_id", "waiter_name", "flag", "event_date")


def status_count_blueprint(spark: SparkSession, sf_dir: str, statuses=("active", "inactive")) -> DataFrame:
    """One table per status from a single template, each counting current customers with it."""
    wh = Warehouse.scratch(spark)
    history = by_time_history(Sources(spark, sf_dir).marketing_feed)
    wh.replace_versioned("marketing_history", history)
    open_rows = wh.read("marketing_history").filter(F.col("valid_to").isNull())

    def template(status: str) -> DataFrame:
        return open_rows.agg(F.count_if(F.col("status") == F.lit(status)).alias("n_customers")).select(
            F.lit(status).alias("status"), "n_customers"
        )

    out = None
    for status in statuses:
        table = f"status_count_{status}"
        wh.replace_versioned(table, template(status))
        part = wh.read(table)
        out = part if out is None else out.unionByName(part)
    return out


def order_upsert_by_key(spark: SparkSession, sf_dir: str, batches: int | None = None, fold_every: int = 40) -> DataFrame:
    """One current row per order, merging each arrival day's batch on the order id.

    Within a batch an id keeps its latest delivery. All batches are cut and written at
    once, and then published one by one in the order of their days. After each of them
    the table reads as one row per id, the one with the greatest loaded_at; every
    ``fold_every`` batches they are folded into the stored rows. ``batches`` stops early.
    """
    orders = Sources(spark, sf_dir).dine_orders
    arrivals = latest_by(orders.withColumn("arrival_day", F.to_date("loaded_at")), ["id", "arrival_day"], ["loaded_at"])
    table = MergedTable(Warehouse.scratch(spark), "orders_current", arrivals.schema, ["id"], ["loaded_at"], "arrival_day")
    for i, batch in enumerate(table.write(arrivals)[:batches], start=1):
        table.publish([batch])
        if i % fold_every == 0:
            table.fold()
    return table.read().select(*orders.columns)


def customer_revenue_lifetime_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lifetime revenue per customer and day in one pass, equal to the day-by-day loads.

    A per-customer day spine from ``sequence`` joined to daily revenue and summed with
    a running window per customer (bounded by the days of the calendar).
    """
    src = Sources(spark, sf_dir)
    orders = R.orders_latest(src.dine_orders)
    return R.lifetime_revenue_backfill(orders, R.lines_distinct(src.order_lines), R.prices_daily(src.menu_prices))
