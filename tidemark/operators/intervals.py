"""Interval coverage: which time ranges of each model version are processed or missing.

Ranges are half-open ``[start_ts, end_ts)`` in epoch milliseconds, keyed by columns such
as (name, version). Everything runs per key over tables of any size:

* ordered steps (merging, lead/lag) use the bucketed windows of ``ordered``, so a key
  with most of the rows is still spread over many tasks;
* overlap tests are equi-joins on (key, time bucket) plus a range predicate, never a
  cross product;
* grids of unit buckets are generated with ``sequence`` per key, bounded by the
  requested range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import next_value, running_max

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Interval units by name, in milliseconds (there is deliberately no week unit).
UNIT_MS = {
    "five_minute": 5 * 60_000,
    "quarter_hour": 15 * 60_000,
    "half_hour": 30 * 60_000,
    "hour": HOUR_MS,
    "day": DAY_MS,
}


# Units of the calendar (UTC), by their length in months.
UNIT_MONTHS = {"month": 1, "year": 12}


def _unit(unit) -> int:
    return UNIT_MS[unit] if isinstance(unit, str) else int(unit)


def _months(ms: Column) -> Column:
    """Months from 1970-01 to the month of an epoch-ms time."""
    day = F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def unit_number(ms: Column, unit) -> Column:
    """How many units lie between 1970 and the one that holds the time ``ms``."""
    if unit in UNIT_MONTHS:
        return F.floor(_months(ms) / UNIT_MONTHS[unit]).cast("bigint")
    return F.floor(ms / F.lit(_unit(unit))).cast("bigint")


def unit_start(number: Column, unit) -> Column:
    """When the unit of a number (as by ``unit_number``) starts, in epoch ms."""
    if unit not in UNIT_MONTHS:
        return number * F.lit(_unit(unit)).cast("bigint")
    first = F.add_months(F.lit(dt.date(1970, 1, 1)), (number * UNIT_MONTHS[unit]).cast("int"))
    return F.unix_date(first).cast("bigint") * F.lit(DAY_MS).cast("bigint")


def unit_floor(ms: Column, unit) -> Column:
    """The latest start of a unit up to ``ms``."""
    return unit_start(unit_number(ms, unit), unit)


def unit_ceiling(ms: Column, unit) -> Column:
    """The earliest start of a unit from ``ms`` on."""
    return unit_start(unit_number(ms - 1, unit) + 1, unit)


def _calendar_bounds(start_ms: int, end_ms: int, unit: str) -> list[int]:
    """``start_ms``, all starts of calendar units after it, and ``end_ms``."""
    epoch, months = dt.datetime(1970, 1, 1), UNIT_MONTHS[unit]
    first = epoch + dt.timedelta(milliseconds=start_ms)
    bounds, n = [start_ms], ((first.year - 1970) * 12 + first.month - 1) // months + 1
    while True:
        at = dt.datetime(1970 + n * months // 12, n * months % 12 + 1, 1)
        ms = int((at - epoch).total_seconds()) * 1000
        if ms >= end_ms:
            return [*bounds, end_ms]
        bounds.append(ms)
        n += 1


def _calendar_buckets(start_ms: int, end_ms: int, unit: str) -> Column:
    """Number and bounds of each calendar unit of a range, as an array of structs."""
    bounds = _calendar_bounds(start_ms, end_ms, unit)
    number = F.array(*(F.lit(b).cast("bigint") for b in bounds[:-1]))
    ends = F.array(*(F.lit(b).cast("bigint") for b in bounds[1:]))
    return F.transform(number, lambda b, i: F.struct(i.alias("__i"), b.alias("bucket_start"), F.get(ends, i).alias("bucket_end")))


def _count_units(start_ms: int, end_ms: int, unit) -> int:
    if end_ms <= start_ms:
        return 0
    return len(_calendar_bounds(start_ms, end_ms, unit)) - 1 if unit in UNIT_MONTHS else -(-(end_ms - start_ms) // _unit(unit))


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_width: int = DAY_MS,
    touching: bool = True,
) -> DataFrame:
    """Union of the ranges of each key: overlapping and (unless ``touching`` is false) touching ranges coalesce.

    A range starts a new merged range when its start is beyond the greatest end of all
    earlier ranges (ordered by start); each range then belongs to the latest such start,
    and a partially aggregated group-by takes the greatest end per merged range.
    Returns keys, ``start``, ``end``; merged ranges of a key neither overlap nor touch.
    """
    r = df.select(*keys, start, end).dropDuplicates([*keys, start, end])
    order = [start, end]
    r = running_max(r, keys, order, start, bucket_width, end, "__prev_end", inclusive=False)
    apart = F.col(start) > F.col("__prev_end") if touching else F.col(start) >= F.col("__prev_end")
    r = r.withColumn("__is_new", F.col("__prev_end").isNull() | apart)
    r = running_max(
        r, keys, order, start, bucket_width, F.when(F.col("__is_new"), F.col(start)), "__group", inclusive=True
    )
    return r.groupBy(*keys, F.col("__group").alias(start)).agg(F.max(end).alias(end))


def expand_range(
    df: DataFrame, unit, start: str = "start_ts", end: str = "end_ts", carry: Sequence[str] = ()
) -> DataFrame:
    """Split each range into unit buckets from its start, keeping a partial last bucket.

    Yields ``bucket_start``, ``bucket_end`` = least(bucket_start + unit, end) for every
    bucket start below ``end``; an empty or inverted range yields nothing. Months and
    years end where the calendar's do, so the first bucket may be partial too.
    """
    if unit in UNIT_MONTHS:
        s, e = F.col(start), F.col(end)
        numbers = F.when(e > s, F.sequence(unit_number(s, unit), unit_number(e - 1, unit))).otherwise(F.array().cast("array<bigint>"))
        cut = df.select(*carry, s.alias("__start"), e.alias("__end"), F.explode(numbers).alias("__n"))
        bounds = F.greatest("__start", unit_start(F.col("__n"), unit)), F.least("__end", unit_start(F.col("__n") + 1, unit))
        return cut.select(*carry, bounds[0].alias("bucket_start"), bounds[1].alias("bucket_end"))
    u = _unit(unit)
    starts = F.when(
        F.col(end) > F.col(start), F.sequence(F.col(start), F.col(end) - 1, F.lit(u).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
    out = df.select(*carry, F.col(end).alias("__end"), F.explode(starts).alias("bucket_start"))
    return out.select(
        *carry, "bucket_start", F.least(F.col("bucket_start") + F.lit(u), F.col("__end")).alias("bucket_end")
    )


def remove_interval(df: DataFrame, start_ms: int, end_ms: int, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Subtract ``[start_ms, end_ms)`` from every range, splitting ranges that straddle it."""
    s, e = F.col(start), F.col(end)
    left = F.struct(s.alias("__s"), F.least(e, F.lit(start_ms)).alias("__e"))
    right = F.struct(F.greatest(s, F.lit(end_ms)).alias("__s"), e.alias("__e"))
    others = [c for c in df.columns if c not in (start, end)]
    pieces = df.select(*others, F.inline(F.array(left, right)))
    pieces = pieces.filter(F.col("__s") < F.col("__e"))
    return pieces.select(*others, F.col("__s").alias(start), F.col("__e").alias(end)).select(*df.columns)


def _explode_buckets(df: DataFrame, start: str, end: str, width: int) -> DataFrame:
    """One row per (range, time bucket it touches)."""
    first = F.floor(F.col(start) / F.lit(width))
    last = F.floor((F.greatest(F.col(end), F.col(start) + 1) - 1) / F.lit(width))
    return df.withColumn("__bk", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))


def overlapping(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_width: int = DAY_MS,
) -> DataFrame:
    """Distinct rows of ``a`` whose range overlaps some range of ``b`` with equal keys.

    Overlap is strict (touching ranges do not overlap). Both sides are exploded into
    the time buckets they touch and joined on (keys, bucket), so each key's work is
    split by time. The ranges of ``b`` are merged first: however many of them cover a
    bucket, a row of ``a`` meets only as many as lie apart in it.
    """
    b = merge_intervals(b, keys, start, end, bucket_width, touching=False)
    bb = b.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col(start).alias("__bs"), F.col(end).alias("__be"))
    bb = _explode_buckets(bb.withColumnRenamed("__bs", "s").withColumnRenamed("__be", "e"), "s", "e", bucket_width)
    aa = _explode_buckets(a, start, end, bucket_width)
    cond = [aa[k] == bb[f"__b_{k}"] for k in keys] + [
        aa["__bk"] == bb["__bk"],
        aa[start] < bb["e"],
        bb["s"] < aa[end],
    ]
    hits = aa.join(bb, cond, "left_semi").drop("__bk")
    return hits.dropDuplicates()


def interval_diff(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    start: str = "start_ts",
    end: str = "end_ts",
    uninterrupted: bool = False,
    bucket_width: int = DAY_MS,
) -> DataFrame:
    """Rows of ``a`` (repeats kept) whose range overlaps no range of ``b`` with equal keys.

    With ``uninterrupted`` a key's rows stop at its first overlapping range (in start
    order): only the clean ranges before it are returned.
    """
    hit = overlapping(a, b, keys, start, end, bucket_width)
    clean = a.join(hit, [a[c].eqNullSafe(hit[c]) for c in a.columns], "left_anti")
    if not uninterrupted:
        return clean
    first_hit = hit.groupBy(*keys).agg(F.min(start).alias("__first"))
    kept = clean.join(first_hit, list(keys), "left")
    return kept.filter(F.col("__first").isNull() | (F.col(start) < F.col("__first"))).drop("__first")


def compact_ledger(
    log: DataFrame,
    keys: Sequence[str],
    start: str = "start_ts",
    end: str = "end_ts",
    created: str = "created_ts",
    removed: str = "is_removed",
    bucket_width: int = DAY_MS,
) -> DataFrame:
    """Fold add and remove records into the current coverage of each key.

    A time point is covered when, among the records containing it, the one with the
    greatest ``created`` is not a removal (on equal ``created`` a removal wins). The
    record boundaries of a key cut its timeline into elementary segments; each segment
    takes the verdict of its latest covering record, found by an equi-join on
    (key, time bucket) plus containment; covered segments are merged.
    """
    recs = log.filter(F.col(end) > F.col(start)).select(*keys, start, end, created, removed)
    bounds = (
        recs.select(*keys, F.col(start).alias("__p"))
        .unionByName(recs.select(*keys, F.col(end).alias("__p")))
        .dropDuplicates()
    )
    segs = next_value(bounds, list(keys), ["__p"], "__p", bucket_width, "__q")
    segs = segs.filter(F.col("__q").isNotNull()).select(
        *[F.col(k).alias(f"__s_{k}") for k in keys],
        F.col("__p").alias("seg_start"),
        F.col("__q").alias("seg_end"),
        F.floor(F.col("__p") / F.lit(bucket_width)).cast("bigint").alias("__bk"),
    )
    ex = _explode_buckets(recs, start, end, bucket_width)
    cond = [segs[f"__s_{k}"] == ex[k] for k in keys] + [
        segs["__bk"] == ex["__bk"],
        ex[start] <= segs["seg_start"],
        segs["seg_start"] < ex[end],
    ]
    joined = segs.join(ex, cond, "inner")
    verdict = joined.groupBy(*[F.col(f"__s_{k}").alias(k) for k in keys], "seg_start", "seg_end").agg(
        F.max_by(F.col(removed), F.struct(F.col(created), F.col(removed))).alias("__removed")
    )
    covered = verdict.filter(~F.col("__removed")).select(
        *keys, F.col("seg_start").alias(start), F.col("seg_end").alias(end)
    )
    return merge_intervals(covered, keys, start, end, bucket_width)


def max_interval_end(df: DataFrame, keys: Sequence[str], end: str = "end_ts") -> DataFrame:
    """High-water mark per key: the greatest processed end."""
    return df.groupBy(*keys).agg(F.max(end).alias(f"max_{end}"))


def unit_grid(keys_df: DataFrame, start_ms: int, end_ms: int, unit) -> DataFrame:
    """Every unit bucket of ``[start_ms, end_ms)`` for every key row: ``__i``, bucket bounds."""
    if unit in UNIT_MONTHS and end_ms > start_ms:
        return keys_df.select("*", F.inline(_calendar_buckets(start_ms, end_ms, unit)))
    u = _unit(unit)
    n = max(0, -(-(end_ms - start_ms) // u))
    grid = keys_df.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("__i")) if n else keys_df.limit(0).withColumn("__i", F.lit(0))
    return grid.select(
        "*",
        (F.lit(start_ms) + F.col("__i").cast("bigint") * F.lit(u)).alias("bucket_start"),
        F.least(F.lit(start_ms) + (F.col("__i").cast("bigint") + 1) * F.lit(u), F.lit(end_ms)).alias("bucket_end"),
    )


def covered_buckets(coverage: DataFrame, keys: Sequence[str], start_ms: int, end_ms: int, unit, start="start_ts", end="end_ts") -> DataFrame:
    """(keys, ``__i``) of grid buckets wholly inside some coverage range."""
    if unit in UNIT_MONTHS and end_ms > start_ms:
        inside = F.filter(
            _calendar_buckets(start_ms, end_ms, unit), lambda b: (b.bucket_start >= F.col(start)) & (b.bucket_end <= F.col(end))
        )
        return coverage.select(*keys, F.explode(F.transform(inside, lambda b: b["__i"])).alias("__i")).dropDuplicates()
    u = _unit(unit)
    n = max(0, -(-(end_ms - start_ms) // u))
    lo = F.greatest(F.ceil((F.col(start) - F.lit(start_ms)) / F.lit(u)), F.lit(0))
    # bucket i is inside [s, e) when start + i*u >= s and min(start+(i+1)*u, end_ms) <= e
    hi_full = F.floor((F.col(end) - F.lit(start_ms)) / F.lit(u)) - 1
    hi = F.when(F.col(end) >= F.lit(end_ms), F.lit(n - 1)).otherwise(F.least(hi_full, F.lit(n - 1)))
    c = coverage.select(*keys, lo.cast("int").alias("__lo"), hi.cast("int").alias("__hi"))
    c = c.filter(F.col("__lo") <= F.col("__hi"))
    return c.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias("__i")).dropDuplicates()


def missing_intervals(
    coverage: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    start_ms: int,
    end_ms: int,
    unit,
    lookback: int = 0,
    start: str = "start_ts",
    end: str = "end_ts",
) -> DataFrame:
    """Unit buckets of ``[start_ms, end_ms)`` that the coverage of each key does not wholly contain.

    ``keys_df`` lists the keys to check (a key with no coverage misses every bucket).
    With ``lookback`` L, once a key misses any bucket, bucket i is also returned when
    bucket i + L is missing or lies at or beyond the end, so late data in the L
    preceding units is recomputed. Returns keys, ``bucket_start``, ``bucket_end``.
    """
    grid = unit_grid(keys_df.select(*keys).dropDuplicates(), start_ms, end_ms, unit)
    n = _count_units(start_ms, end_ms, unit)
    cov = covered_buckets(coverage, keys, start_ms, end_ms, unit, start, end).withColumn("__cov", F.lit(True))
    g = grid.join(cov, [*keys, "__i"], "left").withColumn("__miss", F.col("__cov").isNull())
    if lookback <= 0:
        return g.filter("__miss").select(*keys, "bucket_start", "bucket_end")
    w = Window.partitionBy(*keys).orderBy("__i")
    g = g.withColumn("__ahead", F.lead("__miss", lookback).over(w))
    g = g.withColumn("__any", F.max(F.col("__miss").cast("int")).over(Window.partitionBy(*keys)))
    keep = F.col("__miss") | (
        (F.col("__any") == 1) & ((F.col("__i") + lookback >= F.lit(n)) | F.coalesce(F.col("__ahead"), F.lit(False)))
    )
    return g.filter(keep).select(*keys, "bucket_start", "bucket_end")


def batch_intervals(missing: DataFrame, keys: Sequence[str], unit, batch_size: int) -> DataFrame:
    """Cut each contiguous run of missing buckets into batches of at most ``batch_size`` units.

    Runs are islands of consecutive buckets; returns keys, ``batch_start``,
    ``batch_end`` (exclusive) and ``n_units``.
    """
    m = missing.withColumn("__idx", unit_number(F.col("bucket_start"), unit))
    w = Window.partitionBy(*keys).orderBy("__idx")
    m = m.withColumn("__run", F.col("__idx") - F.row_number().over(w))
    wr = Window.partitionBy(*keys, "__run").orderBy("__idx")
    m = m.withColumn("__batch", F.floor((F.row_number().over(wr) - 1) / F.lit(batch_size)))
    return m.groupBy(*keys, "__run", "__batch").agg(
        F.min("bucket_start").alias("batch_start"),
        F.max("bucket_end").alias("batch_end"),
        F.count(F.lit(1)).cast("int").alias("n_units"),
    ).drop("__run", "__batch")


def ready_intervals(missing: DataFrame, ready: Column) -> DataFrame:
    """Missing intervals a signal accepts; ``ready`` is a predicate over their columns."""
    return missing.filter(F.coalesce(ready, F.lit(False)))


def align_interval(start: dt.datetime | dt.date, end: dt.datetime | dt.date, unit, allow_partial: bool = False, expand: bool = False) -> tuple[int, int]:
    """Snap ``[start, end)`` to unit boundaries in epoch ms; a date end includes that day.

    The start rounds down; the end rounds down too unless ``allow_partial`` (which keeps
    a trailing partial unit) or ``expand`` (which takes in the whole last unit).
    """

    def ms(v) -> int:
        if isinstance(v, dt.datetime):
            return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        return (v - dt.date(1970, 1, 1)).days * DAY_MS

    s = ms(start)
    e = ms(end) + (DAY_MS if isinstance(end, dt.date) and not isinstance(end, dt.datetime) else 0)

    def down(v: int) -> int:
        if unit not in UNIT_MONTHS:
            return v - v % _unit(unit)
        day = dt.date(1970, 1, 1) + dt.timedelta(days=v // DAY_MS)
        return ms(day.replace(month=1 if unit == "year" else day.month, day=1))

    s, whole = down(s), down(e)
    if expand and whole < e:
        e = _calendar_bounds(whole, whole + 400 * DAY_MS, unit)[1] if unit in UNIT_MONTHS else whole + _unit(unit)
    elif not allow_partial:
        e = whole
    return s, max(s, e)


def coverage_gaps(
    coverage: DataFrame, keys: Sequence[str], start: str = "start_ts", end: str = "end_ts", bucket_width: int = DAY_MS
) -> DataFrame:
    """Gaps between consecutive merged ranges of each key: ``gap_start``, ``gap_end``, ``gap_ms``.

    ``coverage`` must be merged (disjoint, non-touching ranges per key). The next
    range's start comes from a bucketed lead, so a key with many ranges is not
    gathered into one task.
    """
    nxt = next_value(coverage.select(*keys, start, end), list(keys), [start, end], start, bucket_width, "__next")
    gaps = nxt.filter(F.col("__next").isNotNull())
    return gaps.select(
        *keys,
        F.col(end).alias("gap_start"),
        F.col("__next").alias("gap_end"),
        (F.col("__next") - F.col(end)).alias("gap_ms"),
    )
