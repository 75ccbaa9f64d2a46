"""Keep tables current from streams: micro-batches merged into managed tables.

Streams are read with ``readStream`` and processed with ``foreachBatch``. Every
micro-batch is applied idempotently - either the merge itself is idempotent (newest row
wins) or the batch id is stored atomically with the state - so a restart from the
checkpoint after a failure never loses or double-applies a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.macros import latest_by
from tidemark.functions.timevars import epoch_ms_to_ntz, ntz_to_epoch_ms
from tidemark.operators.ordered import auto_bucket_width, running_max
from tidemark.sources.merged import MergedTable
from tidemark.sources.warehouse import Warehouse

DELTA = "_delta"  # partition column of the rows that a micro-batch wrote


def checkpoint_location(wh: Warehouse, name: str) -> str:
    return f"{wh.location}/_checkpoints/{name}"


def upsert_stream(
    wh: Warehouse,
    stream: DataFrame,
    table: str,
    unique_key: Sequence[str],
    order: Sequence[str],
    checkpoint: str | None = None,
    available_now: bool = True,
    fold_after: int = 40,
):
    """Merge every micro-batch into ``table``: per key the row with the greatest ``order`` wins.

    A micro-batch writes only its own rows, as a delta that readers merge with the stored
    rows (see :class:`MergedTable`); once ``fold_after`` deltas have gathered they become
    part of the stored rows. A delta is named after its query and batch, and a stored row
    newer than a batch row is never replaced, so replaying a batch after a restart changes
    nothing. Returns the finished (or running) streaming query.
    """
    merged = MergedTable(wh, table, StructType([*stream.schema.fields, StructField(DELTA, StringType())]), unique_key, order, DELTA)
    query: Future = Future()

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = latest_by(batch, list(unique_key), list(order))
        merged.publish(merged.write(newest.withColumn(DELTA, F.lit(f"{query.result().id}-{batch_id}"))))
        if len(wh.partitions(merged.deltas)) >= fold_after:
            merged.fold()

    writer = stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint or checkpoint_location(wh, table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query.set_result(writer.start())
    return query.result()


def windowed_counts(stream: DataFrame, ts: str, window: str, lateness: str, aggs: Sequence[Column]) -> DataFrame:
    """Tumbling event-time windows with Spark's watermark: late rows beyond ``lateness``
    are dropped and each window is emitted once when the watermark passes its end."""
    return (
        stream.withWatermark(ts, lateness)
        .groupBy(F.window(ts, window).alias("w"))
        .agg(*aggs)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*")
        .drop("w")
    )


_STATE_SCHEMA = (
    "kind string, window_start_ms bigint, n_requests bigint, n_errors bigint, "
    "request_id string, max_ts_ms bigint, last_batch bigint, query_id string"
)
_OUT_SCHEMA = "window_start_ms bigint, n_requests bigint, n_errors bigint, batch string"


def late_window_stream(
    wh: Warehouse,
    stream: DataFrame,
    name: str,
    window_ms: int,
    lateness_ms: int,
    checkpoint: str | None = None,
    available_now: bool = True,
):
    """Count requests and server errors per tumbling event-time window, exactly.

    Rows are taken in arrival (``received_at``) order. A row is dropped when the
    greatest event time seen before it exceeds its window's end by more than
    ``lateness_ms``; repeats of a request id count once. A window closes once the
    greatest event time passes its end plus the lateness: it is emitted once to
    ``<name>`` and its state is dropped, so state holds only open windows.

    Within a micro-batch the arrival-order running maximum uses bucketed windows, so
    no single task sees the whole batch. The state (open windows, their request ids,
    the greatest event time and the last applied batch id) is one table version,
    swapped atomically after the batch's closed windows are written to the output
    partition of that batch; a replayed batch rewrites the same partition and a batch
    already in the state is skipped. Batches are told apart by the query's id, which its
    checkpoint keeps: with a new checkpoint their numbers start again, and rows that were
    counted before are repeats or late.
    """
    state_t, out_t = f"_{name}_state", name
    if not wh.exists(out_t):
        wh.create_table(out_t, _OUT_SCHEMA, partitioned_by=["batch"])

    def state() -> DataFrame:
        if wh.exists(state_t):
            return wh.read(state_t)
        return wh.spark.createDataFrame([], _STATE_SCHEMA)

    query: Future = Future()

    def apply(batch: DataFrame, batch_id: int) -> None:
        query_id = query.result().id
        st = state()
        last = st.filter(F.col("kind") == "max").select("last_batch", "max_ts_ms", "query_id").first()
        if last is not None and last["query_id"] == query_id and last["last_batch"] >= batch_id:
            return
        prev_max = last["max_ts_ms"] if last is not None else None
        seen = st.filter(F.col("kind") == "seen").select("request_id")
        rows = (
            batch.dropDuplicates(["request_id"])
            .join(seen, "request_id", "left_anti")
            .select(
                "request_id",
                ntz_to_epoch_ms(F.col("received_at")).alias("__arr"),
                ntz_to_epoch_ms(F.col("ts")).alias("__ts"),
                (F.col("status_code") >= 500).alias("__err"),
            )
        )
        width = auto_bucket_width(rows, "__arr")
        rows = running_max(rows, [], ["__arr", "request_id"], "__arr", width, "__ts", "__before", inclusive=False)
        seen_max = F.greatest(F.col("__before"), F.lit(prev_max).cast("bigint"))
        rows = rows.withColumn("__ws", F.col("__ts") - F.pmod(F.col("__ts"), F.lit(window_ms)))
        kept = rows.filter(
            F.col("__ts").isNotNull()
            & ~F.coalesce(seen_max > F.col("__ws") + F.lit(window_ms + lateness_ms), F.lit(False))
        )
        batch_counts = kept.groupBy(F.col("__ws").alias("window_start_ms")).agg(
            F.count(F.lit(1)).alias("n_requests"), F.count_if("__err").alias("n_errors")
        )
        open_counts = st.filter(F.col("kind") == "count").select("window_start_ms", "n_requests", "n_errors")
        counts = (
            open_counts.unionByName(batch_counts)
            .groupBy("window_start_ms")
            .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"))
        )
        batch_max = rows.agg(F.max("__ts")).first()[0]
        candidates = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(candidates) if candidates else None
        if new_max is None:
            closed_at = F.lit(False)
        else:
            closed_at = F.lit(new_max) > F.col("window_start_ms") + F.lit(window_ms + lateness_ms)
        closed = counts.filter(closed_at)
        still_open = counts.filter(~closed_at)
        # 1. closed windows to this batch's output partition (idempotent on replay)
        closed.select("window_start_ms", "n_requests", "n_errors", F.lit(f"{query_id}-{batch_id}").alias("batch")).write.insertInto(
            wh.name(out_t), overwrite=True
        )
        # 2. the new state, swapped in one step
        open_ids = (
            st.filter(F.col("kind") == "seen").select("request_id", "window_start_ms")
            .unionByName(kept.select("request_id", F.col("__ws").alias("window_start_ms")))
            .join(still_open.select("window_start_ms"), "window_start_ms", "left_semi")
        )
        new_state = (
            still_open.select(
                F.lit("count").alias("kind"), "window_start_ms", "n_requests", "n_errors",
                null("string").alias("request_id"), null("bigint").alias("max_ts_ms"), null("bigint").alias("last_batch"), null("string").alias("query_id"),
            )
            .unionByName(
                open_ids.select(
                    F.lit("seen").alias("kind"), "window_start_ms", null("bigint").alias("n_requests"),
                    null("bigint").alias("n_errors"), "request_id", null("bigint").alias("max_ts_ms"),
                    null("bigint").alias("last_batch"), null("string").alias("query_id"),
                )
            )
            .unionByName(
                wh.spark.createDataFrame(
                    [("max", None, None, None, None, new_max, batch_id, query_id)], _STATE_SCHEMA
                )
            )
        )
        wh.replace_versioned(state_t, new_state, keep_versions=2)

    writer = stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint or checkpoint_location(wh, name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query.set_result(writer.start())
    return query.result()


def null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)


def late_window_result(wh: Warehouse, name: str) -> DataFrame:
    """Every window with a counted row: emitted (closed) windows plus still-open ones."""
    out = wh.read(name).select("window_start_ms", "n_requests", "n_errors")
    state_t = f"_{name}_state"
    if wh.exists(state_t):
        open_w = wh.read(state_t).filter(F.col("kind") == "count").select("window_start_ms", "n_requests", "n_errors")
        out = out.unionByName(open_w)
    return out


def with_window_bounds(df: DataFrame, window_ms: int) -> DataFrame:
    return df.select(
        epoch_ms_to_ntz(F.col("window_start_ms")).alias("window_start"),
        epoch_ms_to_ntz(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"),
        "n_requests",
        "n_errors",
    )
