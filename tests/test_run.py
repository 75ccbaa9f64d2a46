"""A scheduled run that stops part-way is resumed by the next one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tidemark.operators import intervals as V
from tidemark.plans import restaurant as R
from tidemark.plans.run_jobs import missing_batches, run_warehouse
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse, date_to_epoch_ms


def test_a_stopped_run_is_resumed(spark, small):
    wh, src = Warehouse.scratch(spark), Sources(spark, small)
    stop, end = dt.date(2024, 1, 15), dt.date(2024, 1, 24)
    run_warehouse(wh, src, cutoff=stop, stop_after="customer_revenue_by_day")
    assert not wh.exists("waiter_revenue_by_day")
    assert missing_batches(wh, "customer_revenue_by_day", R.CALENDAR_START, end, 10) == [(dt.date(2024, 1, 16), end)]

    first = set(wh.read("customer_revenue_by_day").inputFiles())
    run_warehouse(wh, src, cutoff=end)
    assert first < set(wh.read("customer_revenue_by_day").inputFiles())
    staged = R.orders_latest(src.dine_orders), R.lines_distinct(src.order_lines), R.prices_daily(src.menu_prices)
    for table, whole in (("customer_revenue_by_day", R.customer_revenue_by_day), ("waiter_revenue_by_day", R.waiter_revenue_by_day)):
        expected = whole(*staged, R.CALENDAR_START, end)
        rounded = lambda df: Counter((r[0], None if r[1] is None else round(r[1], 6), r[2]) for r in df.select(expected.columns).collect())
        assert rounded(wh.read(table)) == rounded(expected)
        covered = V.compact_ledger(wh.ledger().where(f"name = '{table}'"), ["name"]).collect()
        assert [tuple(r) for r in covered] == [(table, date_to_epoch_ms(R.CALENDAR_START), date_to_epoch_ms(end) + V.DAY_MS)]
    assert wh.read("customers_current").count() == src.dine_orders.where("customer_id > 0").select("customer_id").distinct().count()
