"""Reusable relational helpers: projections, keys, null-safe arithmetic, pivots, spines.

Everything here returns Columns or DataFrames built from built-in functions, so it stays
inside whole-stage code generation; none of it runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce as _reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Text that stands in for NULL inside a surrogate key, so NULL and '' hash differently.
SURROGATE_NULL_TEXT = "__null__"

# Earth radius in miles, and miles to kilometres, for great-circle distances.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star(df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = "") -> list[Column]:
    """Columns of ``df`` except ``exclude``, renamed with a prefix and suffix."""
    skip = {e.lower() for e in exclude}
    return [df[c].alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in skip]


def surrogate_key(*fields: str | Column, hash_function: str = "md5", null_text: str = SURROGATE_NULL_TEXT) -> Column:
    """Lower-case hex hash of the fields' texts joined by '|', NULL replaced by ``null_text``.

    Column order matters; equal inputs always give equal keys. ``hash_function`` is
    ``md5``, ``sha1`` or ``sha256``/``sha512``.
    """
    text = F.concat_ws("|", *[F.coalesce(_col(f).cast("string"), F.lit(null_text)) for f in fields])
    fn = hash_function.lower()
    if fn == "md5":
        return F.md5(text)
    if fn == "sha1":
        return F.sha1(text)
    if fn.startswith("sha"):
        return F.sha2(text, int(fn[3:]))
    raise ValueError(f"unsupported hash function {hash_function!r}")


def mask(field: str | Column) -> Column:
    """Masked form of a personal value: its lower-case hex MD5; NULL stays NULL."""
    return F.md5(_col(field).cast("string"))


def safe_add(*fields: str | Column) -> Column:
    """Sum treating NULL as 0; NULL only when every operand is NULL."""
    cols = [_col(f) for f in fields]
    total = _reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])
    return F.when(_reduce(lambda a, b: a & b, [c.isNull() for c in cols]), F.lit(None)).otherwise(total)


def safe_sub(*fields: str | Column) -> Column:
    """Left-to-right difference treating NULL as 0; NULL only when every operand is NULL."""
    cols = [_col(f) for f in fields]
    total = _reduce(lambda a, b: a - b, [F.coalesce(c, F.lit(0)) for c in cols])
    return F.when(_reduce(lambda a, b: a & b, [c.isNull() for c in cols]), F.lit(None)).otherwise(total)


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Quotient that is NULL when the denominator is 0 or NULL (never raises)."""
    return F.try_divide(_col(numerator), _col(denominator))


def union_common(*dfs: DataFrame, distinct: bool = False, condition: bool = True) -> DataFrame:
    """Union on the columns every input shares by name and type, in the first input's order.

    A false ``condition`` returns the first input unchanged.
    """
    if not condition:
        return dfs[0]
    first = dfs[0]
    types = [{f.name.lower(): f.dataType for f in d.schema.fields} for d in dfs]
    shared = [
        f.name for f in first.schema.fields
        if all(t.get(f.name.lower()) == f.dataType for t in types[1:])
    ]
    parts = [d.select(*[F.col(f"`{c}`") for c in shared]) for d in dfs]
    out = _reduce(lambda a, b: a.unionByName(b), parts)
    return out.distinct() if distinct else out


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres."""
    la1, lo1, la2, lo2 = (F.radians(_col(x) if not isinstance(x, (int, float)) else F.lit(x))
                          for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    if unit == "mi":
        return miles
    if unit == "km":
        return miles * KM_PER_MILE
    raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")


_CMP = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def pivot_columns(
    column: str | Column,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    then_value=1,
    else_value=0,
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
    quote: bool = True,
    names: Sequence[str] | None = None,
) -> list[Column]:
    """One conditional aggregate per value: ``agg(CASE WHEN column cmp value THEN a ELSE b END)``.

    Unlike ``GroupedData.pivot`` a value with no rows gives ``agg`` over ``else_value``
    (0 for the default sum) instead of NULL, and the output columns are fixed up front,
    so no extra job is needed to discover the values.
    """
    c = _col(column)
    fn = getattr(F, agg.lower())
    out = []
    for i, v in enumerate(values):
        expr = F.when(_CMP[cmp](c, F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            distinct_fns = {"sum": F.sum_distinct, "count": F.count_distinct}
            if agg.lower() not in distinct_fns:
                raise ValueError("distinct pivots support sum and count")
            expr = distinct_fns[agg.lower()](expr)
        else:
            expr = fn(expr)
        name = names[i] if names else f"{prefix}{v}{suffix}"
        out.append(expr.alias(name))
    return out


def deduplicate(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """First row of each ``partition_by`` group under an explicit ``order_by``.

    Ordering is required so the choice is deterministic except among exact ties.
    """
    if not order_by:
        raise ValueError("deduplicate needs an ordering")
    w = Window.partitionBy(*[_col(p) for p in partition_by]).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL sorts lowest).

    Built as ``max_by`` over a struct, i.e. a hash aggregate with map-side partial
    aggregation, so a key holding a large share of the rows never lands whole in one
    task. Among rows with equal ``order`` the choice is arbitrary, which is right for
    exact copies.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    rank = F.struct(*[_col(o) for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.`{c}`").alias(c) for c in others]).select(*df.columns)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (``min_by`` over a struct)."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    rank = F.struct(*[_col(o) for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(row, rank).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.`{c}`").alias(c) for c in others]).select(*df.columns)


_SPINE_UNITS = {"day": "1 day", "week": "1 week", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def date_spine(spark: SparkSession, datepart: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every ``datepart`` step from ``start`` through ``end`` inclusive, as ``date_<datepart>``.

    The spine is generated by ``sequence`` on the executors; only the bounds are literals.
    """
    part = datepart.lower()
    if part not in _SPINE_UNITS:
        raise ValueError(f"datepart must be one of {sorted(_SPINE_UNITS)}")
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    if s > e:
        raise ValueError("date_spine start is after end")
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(s), F.lit(e), F.expr(f"INTERVAL {_SPINE_UNITS[part]}"))
        ).alias(f"date_{part}")
    )


def all_of(*predicates: Column | None) -> Column:
    """AND of the given predicates, skipping absent ones; true when none are given."""
    ps = [p for p in predicates if p is not None]
    return _reduce(lambda a, b: a & b, ps) if ps else F.lit(True)


def any_of(*predicates: Column | None) -> Column:
    """OR of the given predicates, skipping absent ones; true when none are given."""
    ps = [p for p in predicates if p is not None]
    return _reduce(lambda a, b: a | b, ps) if ps else F.lit(True)


def if_(condition: bool, then, otherwise=None):
    """Pick one of two values (Columns, DataFrames or anything) by a plan-time condition."""
    return then if condition else otherwise


def optional_clause(df: DataFrame, flag: bool, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` (a join, filter, grouping, ordering or limit) only when ``flag`` holds."""
    return df.transform(step) if flag else df
