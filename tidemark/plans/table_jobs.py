"""Jobs exercising the managed-table writer: create, clone, rewrite, merge, append, promote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.macros import earliest_by
from tidemark.operators import audits as A
from tidemark.operators import incremental as I
from tidemark.plans import restaurant as R
from tidemark.sources.schema import conform
from tidemark.sources.seeds import seed_column_hashes
from tidemark.sources.tables import Sources, capture_schema, external_scan
from tidemark.sources.warehouse import Warehouse


def external_schema_capture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the raw orders file as an external table and capture its columns."""
    df = external_scan(spark, f"{sf_dir.rstrip('/')}/dine_orders.parquet")
    return capture_schema(spark, df)


def seed_column_hashes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order-independent fingerprint of each column of the waiter seed."""
    return seed_column_hashes(Sources(spark, sf_dir).waiter_names)


WAITER_SEED_SCHEMA = "id bigint, name string"


def load_seed(wh: Warehouse, table: str, rows: DataFrame, schema: str, max_rows: int = 1000) -> bool:
    """Load a seed with declared types, only when its content fingerprint changed.

    Returns whether the table was (re)loaded. The fingerprints of the loaded content
    are stored beside the table; the load is audited and violations are logged.
    """
    seed = conform(rows, schema)
    hashes = seed_column_hashes(seed).withColumn("table_name", F.lit(table))
    current = {r["column_name"]: r["fingerprint"] for r in hashes.collect()}
    if wh.exists("_seed_hashes"):
        stored = {
            r["column_name"]: r["fingerprint"]
            for r in wh.read("_seed_hashes").filter(F.col("table_name") == table).collect()
        }
        if stored == current and wh.exists(table):
            return False
    wh.replace_versioned(table, seed)
    loaded = wh.read(table)
    report = A.audit_report(
        loaded,
        [
            A.row_audit("positive_id", F.coalesce(F.col("id") <= 0, F.lit(True)), blocking=False),
            A.row_audit("valid_name", F.coalesce(F.trim(F.col("name")) == "", F.lit(True)), blocking=False),
            A.Audit("row_count_threshold", F.when(F.count(F.lit(1)) > max_rows, 1).otherwise(0), blocking=False),
        ],
    )
    A.enforce(report)
    others = wh.read("_seed_hashes").filter(F.col("table_name") != table) if wh.exists("_seed_hashes") else None
    new_hashes = hashes.select("table_name", "column_name", "fingerprint")
    wh.replace_versioned("_seed_hashes", new_hashes if others is None else others.unionByName(new_hashes))
    return True


def waiter_names_seed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The waiter seed as a table with declared types, audited, reloaded only on change."""
    wh = Warehouse.scratch(spark)
    load_seed(wh, "waiter_names", Sources(spark, sf_dir).waiter_names, WAITER_SEED_SCHEMA)
    return wh.read("waiter_names")


def partitioned_table_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a day-partitioned table of order lines, write every row, report rows per partition."""
    lines = Sources(spark, sf_dir).order_lines
    wh = Warehouse.scratch(spark)
    wh.create_table("order_lines", lines.schema, partitioned_by=["event_date"], comment="order lines by business day")
    wh.append("order_lines", lines)
    return wh.read("order_lines").groupBy("event_date").agg(F.count(F.lit(1)).alias("n_rows"))


def clone_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An independent deep copy of the price table."""
    wh = Warehouse.scratch(spark)
    wh.replace_versioned("menu_prices", Sources(spark, sf_dir).menu_prices)
    wh.clone("menu_prices_clone", "menu_prices")
    return wh.read("menu_prices_clone")


def delete_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the request table without slow server errors (unknown rows stay)."""
    wh = Warehouse.scratch(spark)
    wh.replace_versioned("request_log", Sources(spark, sf_dir).request_log)
    wh.delete_where("request_log", (F.col("status_code") >= 500) & (F.col("latency_ms") > 1000))
    return wh.read("request_log")


def update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the order table with the close time cleared where it precedes the seat time."""
    wh = Warehouse.scratch(spark)
    wh.replace_versioned("dine_orders", Sources(spark, sf_dir).dine_orders)
    wh.update_where("dine_orders", {"end_ts": F.lit(None)}, F.col("end_ts") < F.col("start_ts"))
    return wh.read("dine_orders")


ORDER_LINES_TARGET_SCHEMA = (
    "id bigint, order_id bigint, item_id int, quantity bigint, event_date date, note string"
)


def conform_to_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines shaped to the target schema: ordered, cast, absent columns as NULL."""
    return conform(Sources(spark, sf_dir).order_lines, ORDER_LINES_TARGET_SCHEMA)


def replace_by_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload June of the order table from all deliveries, keeping other days as they were.

    The table first holds the deliveries known before July; the reload replaces the
    June range with every delivery dated in June (rows outside the range or undated
    in the batch are dropped).
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    early = src.dine_orders.filter(F.col("loaded_at") < F.lit(dt.datetime(2024, 7, 1)))
    wh.create_table("dine_orders", src.dine_orders.schema, partitioned_by=["event_date"])
    wh.append("dine_orders", early)
    wh.replace_range("dine_orders", src.dine_orders, "event_date", dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    return wh.read("dine_orders").select(*src.dine_orders.columns)


def first_and_corrected(dine_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per order id, its first delivery, and its latest delivery."""
    first = earliest_by(dine_orders, ["id"], ["loaded_at"])
    last = R.orders_latest(dine_orders)
    return first, last


def merge_when_matched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge order corrections into first deliveries with ordered conditional clauses.

    Source: the latest delivery of ids delivered more than once with differing rows.
    A NULL close time keeps the stored row; a changed waiter updates only the waiter
    and load time; anything else updates all columns. Unmatched rows are inserted.
    """
    orders = Sources(spark, sf_dir).dine_orders
    target, latest = first_and_corrected(orders)
    changed = orders.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("id")
    source = latest.join(changed, "id", "left_semi")
    return I.merge(
        target,
        source,
        ["id"],
        when_matched=[
            I.WhenMatched(condition=I.s("end_ts").isNull()),
            I.WhenMatched(
                condition=~I.s("waiter_id").eqNullSafe(I.t("waiter_id")),
                update={"waiter_id": I.s("waiter_id"), "loaded_at": I.s("loaded_at")},
            ),
            I.WhenMatched(update="*"),
        ],
    )


def merge_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge latest deliveries into first deliveries, matching only second-half-year rows.

    Target rows dated before July (or undated) are excluded from matching: they stay,
    and their source rows are inserted beside them.
    """
    orders = Sources(spark, sf_dir).dine_orders
    target, latest = first_and_corrected(orders)
    return I.merge(
        target, latest, ["id"], merge_filter=I.t("event_date") >= F.lit(dt.date(2024, 7, 1))
    )


def replace_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the first marketing extract's customers with the last extract's rows."""
    feed = Sources(spark, sf_dir).marketing_feed
    bounds = feed.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi"))
    first = feed.join(bounds, F.col("extracted_at") == F.col("lo"), "left_semi")
    last = feed.join(bounds, F.col("extracted_at") == F.col("hi"), "left_semi")
    return I.replace_by_key(first, last, ["customer_id"], is_unique_key=True)


def append_requests(spark: SparkSession, sf_dir: str, loads: int | None = None) -> DataFrame:
    """Append each arrival day's requests to a table, in day order, without deduplication.

    ``loads`` stops after that many days.
    """
    src = Sources(spark, sf_dir)
    wh = Warehouse.scratch(spark)
    log = src.request_log
    days = [r[0] for r in log.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    wh.create_table("request_log", log.schema)
    for day in days[:loads]:
        wh.append("request_log", log.filter(F.to_date("received_at") == F.lit(day)))
    return wh.read("request_log")


def environment_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the latest-orders table, expose it in a 'dev' environment as a view, read it there.

    Promotion writes no data: the environment's view points at the built version.
    ``Warehouse.demote`` removes the view again.
    """
    wh = Warehouse.scratch(spark)
    wh.replace_versioned("orders_latest", R.orders_latest(Sources(spark, sf_dir).dine_orders))
    env = f"{wh.database}__dev"
    view = wh.promote("orders_latest", env)
    return spark.table(view)
