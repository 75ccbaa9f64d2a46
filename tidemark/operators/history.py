"""Type-2 history (slowly changing dimensions): one row per version with validity bounds.

A history row holds the attributes plus ``valid_from`` and ``valid_to``; an open
(current) row has ``valid_to`` NULL. The load functions merge **one batch** into a
history and return the new history; write it with the warehouse, so each load cuts
the lineage and replays are safe.

Each load is a single full outer join of the open rows with the batch, shuffled on the
key, with the closed and new versions produced by ``inline`` in the same pass. Closed
rows pass through untouched (and are never rewritten in place).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.macros import latest_by

EPOCH = dt.datetime(1970, 1, 1)
# Stand-in for an open validity end in inclusive views, and the tick subtracted so that
# ``BETWEEN valid_from AND valid_to`` does not match two versions at a boundary.
FAR_FUTURE = dt.datetime(2200, 1, 1)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def _prepare_batch(batch: DataFrame, unique_key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    return latest_by(batch, list(unique_key), list(order))


def _attr_columns(batch: DataFrame, unique_key: Sequence[str]) -> list[str]:
    return [c for c in batch.columns if c not in unique_key]


def _version(cols: Sequence[str], prefix: str, valid_from: Column, valid_to: Column) -> Column:
    return F.struct(
        *[F.col(f"{prefix}{c}").alias(c) for c in cols],
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def _emit(joined: DataFrame, unique_key: Sequence[str], versions: Sequence[Column]) -> DataFrame:
    arr = F.filter(F.array(*versions), lambda v: v.isNotNull())
    keys = [F.coalesce(F.col(f"o_{k}"), F.col(f"b_{k}")).alias(k) for k in unique_key]
    return joined.select(*keys, F.inline(arr))


def _split(history: DataFrame):
    return history.filter(F.col("valid_to").isNotNull()), history.filter(F.col("valid_to").isNull())


def _join_open(open_rows: DataFrame, batch: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in open_rows.columns], F.lit(True).alias("__o"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias("__b"))
    cond = None
    for k in unique_key:
        c = o[f"o_{k}"] == b[f"b_{k}"]
        cond = c if cond is None else cond & c
    return o.join(b, cond, "full_outer")


def _last_closed(closed: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    return closed.groupBy(*[F.col(k).alias(f"c_{k}") for k in unique_key]).agg(
        F.max("valid_to").alias("__last_to")
    )


def _with_last_closed(joined: DataFrame, closed: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    # Only batch rows without an open version can be returning keys; the lookup of their
    # last validity end is a left join restricted to those rows' keys.
    last = _last_closed(closed, unique_key)
    cond = None
    for k in unique_key:
        c = joined[f"b_{k}"] == last[f"c_{k}"]
        cond = c if cond is None else cond & c
    cond = cond & joined["__o"].isNull()
    return joined.join(last, cond, "left")


def _first_load(batch: DataFrame, unique_key, attrs, valid_from: Column) -> DataFrame:
    return batch.select(
        *unique_key, *attrs, valid_from.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )


def scd2_by_time(
    history: DataFrame | None,
    batch: DataFrame,
    unique_key: Sequence[str],
    updated_at: str,
    execution_time,
    invalidate_hard_deletes: bool = False,
    updated_at_as_valid_from: bool = False,
    batch_order: Sequence[str | Column] | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Merge one batch into a history, versioning by the source's ``updated_at``.

    * A key is reduced to one batch row: greatest ``batch_order`` (default
      ``updated_at`` then the other columns, NULL lowest).
    * A key new to the history opens with ``valid_from`` 1970-01-01 (or its
      ``updated_at`` when ``updated_at_as_valid_from``).
    * A key whose ``updated_at`` is strictly greater than its open row's closes that
      row at the new ``updated_at`` and opens a new one from it. NULL or older times,
      and attribute-only changes, change nothing.
    * With ``invalidate_hard_deletes``, an open key missing from the batch closes at
      ``execution_time``; a key without an open row that comes back opens at
      ``greatest(last valid_to, updated_at)`` (its last valid_to when updated_at is NULL).

    With ``changes_only`` the previously closed rows are left out of the result: it
    then holds the rows that replace the open ones (kept, closed or new), which is
    all a writer that stores closed rows separately needs to write.
    """
    attrs = _attr_columns(batch, unique_key)
    order = batch_order or [updated_at, *[a for a in attrs if a != updated_at]]
    b = _prepare_batch(batch, unique_key, order)
    new_from = F.col(f"b_{updated_at}") if updated_at_as_valid_from else _ts(EPOCH)
    if history is None:
        first_from = F.col(updated_at) if updated_at_as_valid_from else _ts(EPOCH)
        return _first_load(b, unique_key, attrs, F.coalesce(first_from, _ts(EPOCH)))
    closed, open_rows = _split(history)
    joined = _join_open(open_rows.select(*unique_key, *attrs, "valid_from", "valid_to"), b, unique_key)
    if invalidate_hard_deletes:
        joined = _with_last_closed(joined, closed, unique_key)
    else:
        joined = joined.withColumn("__last_to", F.lit(None).cast("timestamp_ntz"))
    exec_ts = _ts(execution_time)
    has_o, has_b = F.col("__o").isNotNull(), F.col("__b").isNotNull()
    newer = has_o & has_b & (F.col(f"b_{updated_at}") > F.col(f"o_{updated_at}"))
    newer = F.coalesce(newer, F.lit(False))
    missing = has_o & ~has_b
    close_at = F.when(newer, F.col(f"b_{updated_at}"))
    if invalidate_hard_deletes:
        close_at = close_at.when(missing, exec_ts)
    kept_open = _version(attrs, "o_", F.col("o_valid_from"), close_at.otherwise(F.lit(None).cast("timestamp_ntz")))
    returning = F.col("__last_to").isNotNull()
    insert_from = F.when(returning, F.greatest(F.col("__last_to"), F.col(f"b_{updated_at}"))).otherwise(
        F.coalesce(new_from, _ts(EPOCH))
    )
    open_new = F.when(newer, _version(attrs, "b_", F.col(f"b_{updated_at}"), F.lit(None).cast("timestamp_ntz"))).when(
        has_b & ~has_o, _version(attrs, "b_", insert_from, F.lit(None).cast("timestamp_ntz"))
    )
    merged = _emit(joined, unique_key, [F.when(has_o, kept_open), open_new])
    if changes_only:
        return merged
    return closed.select(*merged.columns).unionByName(merged)


def scd2_by_column(
    history: DataFrame | None,
    batch: DataFrame,
    unique_key: Sequence[str],
    columns: Sequence[str] | str,
    execution_time,
    invalidate_hard_deletes: bool = False,
    execution_time_as_valid_from: bool = False,
    updated_at: str | None = None,
    batch_order: Sequence[str | Column] | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Merge one batch into a history, versioning when a checked column changes.

    ``columns`` lists the checked columns, or ``"*"`` for every non-key column other
    than ``updated_at``; they are compared null-safely and exactly. On the first load
    keys open at 1970-01-01 (or ``execution_time`` when ``execution_time_as_valid_from``).
    Later, new keys and changed keys open at ``execution_time`` (or at their
    ``updated_at`` column when one is named), closing the previous version there.
    Unchanged keys keep their stored row, including its stored ``updated_at``.
    ``changes_only`` works as for :func:`scd2_by_time`.
    """
    attrs = _attr_columns(batch, unique_key)
    checked = [a for a in attrs if a != updated_at] if columns == "*" else list(columns)
    order = batch_order or ([updated_at] if updated_at else []) + [a for a in attrs if a != updated_at]
    b = _prepare_batch(batch, unique_key, order)
    exec_ts = _ts(execution_time)
    if history is None:
        return _first_load(b, unique_key, attrs, exec_ts if execution_time_as_valid_from else _ts(EPOCH))
    closed, open_rows = _split(history)
    joined = _join_open(open_rows.select(*unique_key, *attrs, "valid_from", "valid_to"), b, unique_key)
    if invalidate_hard_deletes:
        joined = _with_last_closed(joined, closed, unique_key)
    has_o, has_b = F.col("__o").isNotNull(), F.col("__b").isNotNull()
    differs = None
    for c in checked:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"b_{c}"))
        differs = d if differs is None else differs | d
    changed = has_o & has_b & differs
    change_ts = F.coalesce(F.col(f"b_{updated_at}"), exec_ts) if updated_at else exec_ts
    close_at = F.when(changed, change_ts)
    if invalidate_hard_deletes:
        close_at = close_at.when(has_o & ~has_b, exec_ts)
    kept_open = _version(attrs, "o_", F.col("o_valid_from"), close_at.otherwise(F.lit(None).cast("timestamp_ntz")))
    open_new = F.when(changed, _version(attrs, "b_", change_ts, F.lit(None).cast("timestamp_ntz"))).when(
        has_b & ~has_o, _version(attrs, "b_", exec_ts, F.lit(None).cast("timestamp_ntz"))
    )
    merged = _emit(joined, unique_key, [F.when(has_o, kept_open), open_new])
    if changes_only:
        return merged
    return closed.select(*merged.columns).unionByName(merged)


def scd2_current(history: DataFrame, flag: str | None = None) -> DataFrame:
    """Open versions only; or, with ``flag``, every version plus a boolean current flag."""
    if flag:
        return history.withColumn(flag, F.col("valid_to").isNull())
    return history.filter(F.col("valid_to").isNull())


def scd2_as_of(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    history_key: str,
    at: Column,
    attributes: Sequence[str],
) -> DataFrame:
    """Attach to each fact row the history version valid at ``at`` (a Column of ``facts``).

    Match: same key and ``valid_from <= at < valid_to`` (open ``valid_to`` unbounded);
    facts without a matching version keep NULL attributes. The plan is an equi-join on
    the key with a range condition; adaptive execution splits a hot key's partition.
    """
    f = facts.withColumn("__at", at)
    h = history.select(
        F.col(history_key).alias("__hk"), *[F.col(a).alias(f"__h_{a}") for a in attributes], "valid_from", "valid_to"
    )
    cond = (
        (f[fact_key] == h["__hk"])
        & (h["valid_from"] <= f["__at"])
        & (h["valid_to"].isNull() | (f["__at"] < h["valid_to"]))
    )
    joined = f.join(h, cond, "left")
    return joined.select(
        *[F.col(c) for c in facts.columns], *[F.col(f"__h_{a}").alias(a) for a in attributes]
    )


def scd2_inclusive_view(history: DataFrame, tick: str = "1 second", far_future: dt.datetime = FAR_FUTURE) -> DataFrame:
    """History with an inclusive, never-NULL ``valid_to`` (for BETWEEN) and ``is_current``."""
    end = F.coalesce(F.col("valid_to"), F.lit(far_future).cast("timestamp_ntz")) - F.expr(f"INTERVAL {tick}")
    cols = [end.alias("valid_to") if c == "valid_to" else F.col(c) for c in history.columns]
    return history.select(*cols, F.col("valid_to").isNull().alias("is_current"))


def scd2_deleted(history: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Keys with no open version (deleted in the source) and when: their latest valid_to."""
    per_key = history.groupBy(*unique_key).agg(
        F.max("valid_to").alias("deleted_at"),
        F.count_if(F.col("valid_to").isNull()).alias("__open"),
    )
    return per_key.filter("__open = 0").select(*unique_key, "deleted_at")


# ---------------------------------------------------------------- backfill from snapshots
def _snapshot_index(snapshots: DataFrame, snapshot_time: str) -> DataFrame:
    """Ordinal and successor time of every distinct snapshot time.

    One row per load (e.g. one per weekly extract), so this table is bounded by the
    calendar, not by the data; joining it back is a broadcast.
    """
    times = snapshots.select(snapshot_time).distinct()
    w = Window.orderBy(snapshot_time)
    return times.select(
        snapshot_time,
        F.row_number().over(w).alias("__idx"),
        F.lead(snapshot_time).over(w).alias("__next_time"),
    )


def scd2_by_time_from_snapshots(
    snapshots: DataFrame,
    unique_key: Sequence[str],
    updated_at: str,
    snapshot_time: str,
    invalidate_hard_deletes: bool = False,
    batch_order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """The history that loading every snapshot in order with :func:`scd2_by_time` builds,
    computed in one pass instead of one load per snapshot.

    ``snapshots`` holds full extracts stamped with ``snapshot_time`` (the execution
    time of each load). Per key, rows are ordered by snapshot; a row opens a version
    when it is the key's first in a run of consecutive snapshots, or when its
    ``updated_at`` exceeds every earlier ``updated_at`` of the run (the open row's). A
    run ends when the key is missing from a snapshot (hard deletes), closing the open
    version at that snapshot's time. All windows are per key, bounded by the number of
    snapshots.
    """
    attrs = [c for c in snapshots.columns if c not in unique_key and c != snapshot_time]
    order = batch_order or [updated_at, *[a for a in attrs if a != updated_at]]
    b = latest_by(snapshots, [*unique_key, snapshot_time], list(order))
    b = b.join(F.broadcast(_snapshot_index(snapshots, snapshot_time)), snapshot_time)
    wk = Window.partitionBy(*unique_key).orderBy("__idx")
    if invalidate_hard_deletes:
        brk = F.coalesce((F.col("__idx") - F.lag("__idx").over(wk)) != 1, F.lit(False)).cast("int")
        b = b.withColumn("__brk", brk).withColumn(
            "__seg", F.sum("__brk").over(wk.rowsBetween(Window.unboundedPreceding, 0))
        )
    else:
        b = b.withColumn("__seg", F.lit(0))
    ws = Window.partitionBy(*unique_key, "__seg").orderBy("__idx")
    u = F.col(updated_at)
    b = (
        b.withColumn("__rn", F.row_number().over(ws))
        .withColumn("__first_u", F.first(u).over(ws.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__prev_max", F.max(u).over(ws.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("__seg_next_time", F.last("__next_time").over(ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    accepted = (F.col("__rn") == 1) | (F.col("__first_u").isNotNull() & (u > F.col("__prev_max")))
    v = b.filter(F.coalesce(accepted, F.lit(False)))
    wv = Window.partitionBy(*unique_key, "__seg").orderBy("__idx")
    seg_end = F.col("__seg_next_time") if invalidate_hard_deletes else F.lit(None)
    v = v.withColumn(
        "valid_to",
        F.coalesce(F.lead(u).over(wv), seg_end.cast("timestamp_ntz")),
    )
    if invalidate_hard_deletes:
        before = F.max("valid_to").over(wk.rowsBetween(Window.unboundedPreceding, -1))
        v = v.withColumn("__last_to", before)
    else:
        v = v.withColumn("__last_to", F.lit(None).cast("timestamp_ntz"))
    valid_from = (
        F.when((F.col("__rn") == 1) & (F.col("__seg") == 0), _ts(EPOCH))
        .when(F.col("__rn") == 1, F.greatest(F.col("__last_to"), u))
        .otherwise(u)
    )
    return v.select(*unique_key, *attrs, valid_from.alias("valid_from"), "valid_to")


def scd2_by_column_from_snapshots(
    snapshots: DataFrame,
    unique_key: Sequence[str],
    columns: Sequence[str],
    snapshot_time: str,
    execution_time_as_valid_from: bool = False,
    batch_order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """The history that loading every snapshot in order with :func:`scd2_by_column` builds,
    in one pass: a version opens at a key's first snapshot and wherever a checked
    column differs (null-safely) from the key's previous snapshot row.
    """
    attrs = [c for c in snapshots.columns if c not in unique_key and c != snapshot_time]
    order = batch_order or attrs
    b = latest_by(snapshots, [*unique_key, snapshot_time], list(order))
    b = b.join(F.broadcast(_snapshot_index(snapshots, snapshot_time)), snapshot_time)
    wk = Window.partitionBy(*unique_key).orderBy("__idx")
    differs = None
    for c in columns:
        d = ~F.lag(c).over(wk).eqNullSafe(F.col(c))
        differs = d if differs is None else differs | d
    b = b.withColumn("__rn", F.row_number().over(wk)).withColumn("__chg", differs)
    v = b.filter((F.col("__rn") == 1) | F.coalesce("__chg", F.lit(False)))
    first_from = F.col(snapshot_time) if execution_time_as_valid_from else _ts(EPOCH)
    v = v.withColumn(
        "valid_from",
        F.when((F.col("__rn") == 1) & (F.col("__idx") == 1), first_from).otherwise(F.col(snapshot_time)).cast("timestamp_ntz"),
    )
    v = v.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*unique_key).orderBy("__idx")))
    return v.select(*unique_key, *attrs, "valid_from", "valid_to")
