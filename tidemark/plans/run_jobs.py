"""A scheduled run of the warehouse: load what is missing, in dependency order.

For each incremental model the run reads the interval ledger of the warehouse, folds
it into current coverage, lists the days still missing up to the cutoff, cuts them into
batches and loads each batch (audited, then published, then recorded). Full-refresh
models are rebuilt after their parents. A run that stops part-way resumes where it
stopped: recorded batches are not missing any more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import intervals as V
from tidemark.plans import history_jobs
from tidemark.plans import model_jobs as MJ
from tidemark.plans import restaurant as R
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse, date_to_epoch_ms


@dataclass
class DailyModel:
    """An incremental-by-day model: ``build(start, end)`` returns the rows for the range."""

    name: str
    build: Callable[[dt.date, dt.date], DataFrame]
    batch_days: int
    audit: Callable[[DataFrame], None] | None = None


def missing_batches(wh: Warehouse, model: str, start: dt.date, cutoff: dt.date, batch_days: int) -> list[tuple[dt.date, dt.date]]:
    """Batches of days in ``[start, cutoff]`` that the ledger does not cover for ``model``.

    Coverage, missing days and batches are computed by the interval operators; only
    the batch bounds (a short list) reach the Spark driver.
    """
    ledger = wh.ledger().filter(F.col("name") == model)
    coverage = V.compact_ledger(ledger, ["name"])
    keys = wh.spark.createDataFrame([(model,)], "name string")
    s_ms, e_ms = date_to_epoch_ms(start), date_to_epoch_ms(cutoff) + V.DAY_MS
    missing = V.missing_intervals(coverage, keys, ["name"], s_ms, e_ms, "day")
    batches = V.batch_intervals(missing, ["name"], "day", batch_days)
    out = []
    for r in batches.orderBy("batch_start").collect():
        first = dt.date(1970, 1, 1) + dt.timedelta(milliseconds=r["batch_start"])
        last = dt.date(1970, 1, 1) + dt.timedelta(milliseconds=r["batch_end"] - 1)
        out.append((first, last))
    return out


def run_daily_model(wh: Warehouse, model: DailyModel, start: dt.date, cutoff: dt.date) -> int:
    """Load the missing batches of one model side by side; returns how many batches ran."""
    batches = missing_batches(wh, model.name, start, cutoff, model.batch_days)
    MJ.load_batches(wh, model.name, model.build, batches, audit=model.audit)
    return len(batches)


def run_warehouse(
    wh: Warehouse, src: Sources, cutoff: dt.date = R.CALENDAR_END, stop_after: str | None = None
) -> None:
    """One scheduled run: staging, then daily marts, then history and dimensions.

    ``stop_after`` ends the run after the named model (used to show that a later run
    resumes from the ledger).
    """
    st = MJ.stage_sources(wh, src)
    daily = [
        DailyModel(
            "customer_revenue_by_day",
            lambda s, e: R.customer_revenue_by_day(st.orders, st.lines, st.prices, s, e),
            10,
        ),
        DailyModel(
            "waiter_revenue_by_day",
            lambda s, e: R.waiter_revenue_by_day(st.orders, st.lines, st.prices, s, e),
            10,
            audit=MJ.fail_when_empty,
        ),
    ]
    for model in daily:
        run_daily_model(wh, model, R.CALENDAR_START, cutoff)
        if stop_after == model.name:
            return
    history_jobs.load_extracts(
        wh,
        src.marketing_feed.filter(F.col("extracted_at") < F.lit(dt.datetime.combine(cutoff + dt.timedelta(days=1), dt.time()))),
        "marketing_history",
        history_jobs._by_time,
    )
    if stop_after == "marketing_history":
        return
    wh.replace_versioned(
        "customers_current", R.customers_current(src.dine_orders, wh.read("marketing_history"), src.diners)
    )


def scheduled_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the warehouse up to the end of the calendar, stopping once part-way and resuming.

    Returns the coverage recorded per model afterwards (name, start_ts, end_ts).
    """
    wh = Warehouse.scratch(spark)
    src = Sources(spark, sf_dir)
    run_warehouse(wh, src, cutoff=dt.date(2024, 6, 30), stop_after="customer_revenue_by_day")
    run_warehouse(wh, src)
    return V.compact_ledger(wh.ledger().filter(~F.col("name").contains("#")), ["name"])
