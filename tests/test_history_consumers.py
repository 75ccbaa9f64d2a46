"""Jobs reading the marketing history, checked against SQL over a literally replayed history."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from tests import reference_models as ref
from tests.oracle import TABLES, normalise
from tidemark.plans import history_jobs, metric_jobs, model_jobs
from tidemark.sources.tables import Sources

HISTORY_COLS = ["customer_id", "status", "updated_at", "valid_from", "valid_to"]

CURRENT = """WITH o AS (SELECT DISTINCT customer_id FROM dine_orders WHERE customer_id > 0),
z AS (SELECT id, zip FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY register_ds DESC, zip DESC NULLS LAST) rn FROM diners) WHERE rn = 1)
SELECT o.customer_id, h.status, z.zip FROM o
LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_to IS NULL
LEFT JOIN z ON z.id = o.customer_id"""

SQL = {
    "customers_current": CURRENT,
    "active_customers": f"SELECT customer_id, zip FROM ({CURRENT}) WHERE status = 'active'",
    "scd2_current": "SELECT customer_id, status, updated_at, valid_from FROM hard_history WHERE valid_to IS NULL",
    "scd2_deleted_keys": """SELECT customer_id, max(valid_to) AS deleted_at FROM hard_history GROUP BY customer_id
        HAVING count(*) FILTER (WHERE valid_to IS NULL) = 0""",
    "scd2_inclusive_view": """SELECT customer_id, status, updated_at, valid_from,
        coalesce(valid_to, TIMESTAMP '2200-01-01 00:00:00') - INTERVAL 1 SECOND AS valid_to, valid_to IS NULL AS is_current FROM history""",
    "scd2_as_of_join": """WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) rn FROM dine_orders) WHERE rn = 1)
        SELECT o.id AS order_id, o.customer_id, CAST(to_timestamp(o.start_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS seat_time, h.status
        FROM o LEFT JOIN history h ON h.customer_id = o.customer_id
          AND h.valid_from <= CAST(to_timestamp(o.start_ts) AT TIME ZONE 'UTC' AS TIMESTAMP)
          AND (h.valid_to IS NULL OR CAST(to_timestamp(o.start_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) < h.valid_to)""",
    "status_count_blueprint": """SELECT 'active' AS status, count(*) FILTER (WHERE status = 'active') AS n_customers FROM history WHERE valid_to IS NULL
        UNION ALL SELECT 'inactive', count(*) FILTER (WHERE status = 'inactive') FROM history WHERE valid_to IS NULL""",
    "metric_orders_by_status": f"""SELECT c.status, count(d.id) AS total_orders FROM dine_orders d LEFT JOIN ({CURRENT}) c ON c.customer_id = d.customer_id GROUP BY c.status""",
    "metric_orders_from_active": f"""SELECT d.event_date, count(d.id) FILTER (WHERE upper(trim(c.status)) = 'ACTIVE') AS total_orders_from_active_customers
        FROM dine_orders d LEFT JOIN ({CURRENT}) c ON c.customer_id = d.customer_id GROUP BY d.event_date""",
    "waiter_as_customer_by_day": f"""WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) rn FROM dine_orders) WHERE rn = 1),
        a AS (SELECT DISTINCT waiter_id, event_date FROM o WHERE waiter_id IS NOT NULL AND event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
        SELECT a.waiter_id, w.name AS waiter_name, 1 AS flag, a.event_date FROM a JOIN waiter_names w ON w.id = a.waiter_id
        WHERE a.waiter_id IN (SELECT customer_id FROM ({CURRENT}))""",
}

JOBS = {
    "customers_current": model_jobs.customers_current,
    "active_customers": model_jobs.active_customers,
    "scd2_current": history_jobs.scd2_current,
    "scd2_deleted_keys": history_jobs.scd2_deleted_keys,
    "scd2_inclusive_view": history_jobs.scd2_inclusive_view,
    "scd2_as_of_join": history_jobs.scd2_as_of_join,
    "status_count_blueprint": model_jobs.status_count_blueprint,
    "metric_orders_by_status": metric_jobs.metric_orders_by_status,
    "metric_orders_from_active": metric_jobs.metric_orders_from_active,
    "waiter_as_customer_by_day": model_jobs.waiter_as_customer_by_day,
}


@pytest.fixture(scope="module")
def histories(spark, data_root):
    out = {}
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        feed = [r.asDict() for r in Sources(spark, path).marketing_feed.collect()]
        out[folder] = (
            pd.DataFrame(ref.scd2_by_time(feed), columns=HISTORY_COLS),
            pd.DataFrame(ref.scd2_by_time(feed, hard_deletes=True), columns=HISTORY_COLS),
        )
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consumer_matches_sql_over_replayed_history(spark, data_root, histories, name, folder):
    if folder not in histories:
        pytest.skip("tables not available")
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    history, hard_history = histories[folder]
    con.register("history_df", history)
    con.register("hard_history_df", hard_history)
    con.execute("CREATE VIEW history AS SELECT customer_id, status, CAST(updated_at AS TIMESTAMP) updated_at, CAST(valid_from AS TIMESTAMP) valid_from, CAST(valid_to AS TIMESTAMP) valid_to FROM history_df")
    con.execute("CREATE VIEW hard_history AS SELECT customer_id, status, CAST(updated_at AS TIMESTAMP) updated_at, CAST(valid_from AS TIMESTAMP) valid_from, CAST(valid_to AS TIMESTAMP) valid_to FROM hard_history_df")
    expected = con.execute(SQL[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, path).collect()]
    a, b = normalise(got), normalise(expected)
    assert a == b, f"{len(got)} vs {len(expected)}: {list((a - b).elements())[:3]} / {list((b - a).elements())[:3]}"
