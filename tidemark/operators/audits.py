"""Data-quality audits. Each returns a DataFrame of **violations**: empty means it passed.

Row audits (not_null, accepted_values, valid_email, ...) return the offending input
rows unchanged. A predicate that is NULL for a row is not a violation. Every audit
accepts an optional ``condition`` restricting the rows it looks at.

Statistic audits (number_of_rows, z_score, chi_square, ...) return at most one row
holding the statistic when it fails. All of them are single aggregates or shuffles on
the audited columns; nothing is collected.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import auto_bucket_width, next_value, previous_value

log = logging.getLogger(__name__)

# The nine HTTP request methods accepted by valid_http_method, upper case as written.
HTTP_METHODS = ("GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS", "TRACE", "CONNECT")

# Version 1-5 UUID (lower-cased before matching): 8-4-4-4-12 hex digits, the version
# digit 1-5 and the variant digit 8, 9, a or b.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# Absolute http, https or ftp URL: scheme, '://', a first character that is not white
# space, '/', '$', '.', '?' or '#', then at least one more non-blank character.
URL_PATTERN = r"^(https?|ftp)://[^\s/$.?#].[^\s]*\z"

# local@host.tld: letters, digits, '_', '.', '+', '-'; '@'; letters, digits, '-';
# '.'; then letters, digits, '-' or '.'.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _restrict(df: DataFrame, condition: Column | str | None) -> DataFrame:
    if condition is None:
        return df
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(F.coalesce(cond, F.lit(False)))


def row_violations(df: DataFrame, violation: Column, condition: Column | str | None = None) -> DataFrame:
    """Rows of ``df`` where ``violation`` is true (NULL is not a violation)."""
    return _restrict(df, condition).filter(F.coalesce(violation, F.lit(False)))


def _any(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _all(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


# ---------------------------------------------------------------- row predicates
def not_null_predicate(columns: Sequence[str]) -> Column:
    return _any([F.col(c).isNull() for c in columns])


def not_null(df: DataFrame, columns: Sequence[str], condition=None) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    return row_violations(df, not_null_predicate(columns), condition)


def accepted_values(df: DataFrame, column: str, is_in: Sequence, condition=None) -> DataFrame:
    """Rows whose value is not in ``is_in`` (exact comparison; NULL passes)."""
    return row_violations(df, ~F.col(column).isin(list(is_in)), condition)


def not_accepted_values(df: DataFrame, column: str, is_in: Sequence, condition=None) -> DataFrame:
    """Rows whose value is in ``is_in``."""
    return row_violations(df, F.col(column).isin(list(is_in)), condition)


def forall_predicate(criteria: Sequence[Column | str]) -> Column:
    return _any([~(F.expr(c) if isinstance(c, str) else c) for c in criteria])


def forall(df: DataFrame, criteria: Sequence[Column | str], condition=None) -> DataFrame:
    """Rows for which any criterion is false (a NULL criterion is not false)."""
    return row_violations(df, forall_predicate(criteria), condition)


def _outside(value: Column, min_v, max_v, inclusive: bool) -> Column:
    checks = []
    if min_v is not None:
        checks.append(value < F.lit(min_v) if inclusive else value <= F.lit(min_v))
    if max_v is not None:
        checks.append(value > F.lit(max_v) if inclusive else value >= F.lit(max_v))
    return _any(checks) if checks else F.lit(False)


def accepted_range_predicate(column: str, min_v=None, max_v=None, inclusive: bool = True) -> Column:
    return _outside(F.col(column), min_v, max_v, inclusive)


def accepted_range(df: DataFrame, column: str, min_v=None, max_v=None, inclusive: bool = True, condition=None) -> DataFrame:
    """Rows whose value lies outside the optional bounds."""
    return row_violations(df, accepted_range_predicate(column, min_v, max_v, inclusive), condition)


def not_empty_string(df: DataFrame, column: str, condition=None) -> DataFrame:
    """Rows whose value is exactly ''."""
    return row_violations(df, F.col(column) == F.lit(""), condition)


def valid_uuid(df: DataFrame, column: str, condition=None) -> DataFrame:
    """Rows whose lower-cased value is not a version 1-5 UUID."""
    return row_violations(df, ~F.lower(F.col(column)).rlike(UUID_PATTERN), condition)


def valid_http_method(df: DataFrame, column: str, condition=None) -> DataFrame:
    """Rows whose value is not one of the nine upper-case HTTP methods."""
    return row_violations(df, ~F.col(column).isin(list(HTTP_METHODS)), condition)


def valid_url(df: DataFrame, column: str, condition=None) -> DataFrame:
    """Rows whose value is not an absolute http, https or ftp URL."""
    return row_violations(df, ~F.col(column).rlike(URL_PATTERN), condition)


def valid_email(df: DataFrame, column: str, condition=None) -> DataFrame:
    """Rows whose value is not of the form local@host.tld."""
    return row_violations(df, ~F.col(column).rlike(EMAIL_PATTERN), condition)


def match_regex_pattern_list(df: DataFrame, column: str, patterns: Sequence[str], condition=None) -> DataFrame:
    """Rows matching none of the regular expressions (unanchored search)."""
    return row_violations(df, _all([~F.col(column).rlike(p) for p in patterns]), condition)


def not_match_regex_pattern_list(df: DataFrame, column: str, patterns: Sequence[str], condition=None) -> DataFrame:
    """Rows matching any of the regular expressions."""
    return row_violations(df, _any([F.col(column).rlike(p) for p in patterns]), condition)


def match_like_pattern_list(df: DataFrame, column: str, patterns: Sequence[str], condition=None) -> DataFrame:
    """Rows matching none of the SQL LIKE patterns."""
    return row_violations(df, _all([~F.col(column).like(p) for p in patterns]), condition)


def not_match_like_pattern_list(df: DataFrame, column: str, patterns: Sequence[str], condition=None) -> DataFrame:
    """Rows matching any of the SQL LIKE patterns."""
    return row_violations(df, _any([F.col(column).like(p) for p in patterns]), condition)


def string_length_between(df: DataFrame, column: str, min_v=None, max_v=None, inclusive: bool = True, condition=None) -> DataFrame:
    """Rows whose character length lies outside the bounds."""
    return row_violations(df, _outside(F.char_length(F.col(column)), min_v, max_v, inclusive), condition)


def string_length_equal(df: DataFrame, column: str, v: int, condition=None) -> DataFrame:
    """Rows whose character length differs from ``v``."""
    return row_violations(df, F.char_length(F.col(column)) != F.lit(v), condition)


# ---------------------------------------------------------------- grouping audits
# Ranks of a repeated value that one row expands to.
RANKS_PER_ROW = 10_000


def _repeats(counts: DataFrame) -> DataFrame:
    """A row with ``__rank`` for each repeat of a value that occurs ``__n`` times.

    Counts are cut into short ranges, which are dealt to all tasks before they are
    expanded, so the repeats of one value are neither one array nor one task's rows.
    """
    last = F.floor((F.col("__n") - 2) / RANKS_PER_ROW)
    ranges = counts.withColumn("__range", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).hint("rebalance")
    first = F.col("__range") * RANKS_PER_ROW + 2
    return ranges.withColumn("__rank", F.explode(F.sequence(first, F.least("__n", first + (RANKS_PER_ROW - 1)))))


def unique_values(df: DataFrame, columns: Sequence[str], condition=None) -> DataFrame:
    """Ranks beyond the first within each group of equal values (NULLs form one group).

    Returns one ``rank_<column>`` column. For a single column the ranks are generated
    from a per-value count (a partially aggregated group-by), so a value repeated
    millions of times is never gathered into one task; several columns need the
    row-level ranks and use windows.
    """
    src = _restrict(df, condition)
    if len(columns) == 1:
        c = columns[0]
        counts = src.groupBy(c).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
        return _repeats(counts).select(F.col("__rank").alias(f"rank_{c}"))
    ranked = src.select(
        *[F.row_number().over(Window.partitionBy(c).orderBy(F.lit(1))).alias(f"rank_{c}") for c in columns]
    )
    return ranked.filter(_any([F.col(f"rank_{c}") > 1 for c in columns]))


def unique_combination_of_columns(df: DataFrame, columns: Sequence[str], condition=None) -> DataFrame:
    """Distinct combinations of ``columns`` occurring in two or more rows."""
    src = _restrict(df, condition)
    return src.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select(*columns)


def sequential_values(df: DataFrame, column: str, interval=1, condition=None) -> DataFrame:
    """Rows, in ascending order of ``column``, whose value is not the previous one + ``interval``.

    Returns ``column`` and ``prv``. Repeats are counted once per value and expanded
    afterwards, and the previous distinct value is found with bucketed windows, so
    neither a hot value nor the global ordering lands in a single task.
    """
    src = _restrict(df, condition).filter(F.col(column).isNotNull())
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    width = auto_bucket_width(counts, column)
    withprev = previous_value(counts, [], [column], column, width, "prv")
    step = F.lit(interval)
    gaps = withprev.filter(
        F.col("prv").isNotNull() & (F.col(column) != F.col("prv") + step)
    ).select(column, "prv")
    repeats = _repeats(withprev.filter("__n > 1"))
    repeats = repeats.filter(F.col(column) != F.col(column) + step).select(column, F.col(column).alias("prv"))
    return gaps.unionByName(repeats)


def mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: Sequence[str] = (),
    condition=None,
    bucket_width: int | None = None,
) -> DataFrame:
    """Ranges that are inverted, have a NULL bound, or overlap the next range of their group.

    Within each ``partition_by`` group ranges are ordered by (lower, upper); a range
    violates when lower > upper, a bound is NULL, or upper > the next range's lower.
    Touching ranges pass. Returns the group columns, ``lower_bound``, ``upper_bound``
    and ``next_lower_bound``.
    """
    src = _restrict(df, condition).select(
        *partition_by,
        F.col(lower_bound_column).alias("lower_bound"),
        F.col(upper_bound_column).alias("upper_bound"),
    )
    nulls = src.filter(F.col("lower_bound").isNull()).withColumn("next_lower_bound", F.lit(None).cast(src.schema["lower_bound"].dataType))
    ranged = src.filter(F.col("lower_bound").isNotNull())
    width = bucket_width or auto_bucket_width(ranged, "lower_bound")
    nxt = next_value(ranged, list(partition_by), ["lower_bound", "upper_bound"], "lower_bound", width, "next_lower_bound")
    both = nxt.unionByName(nulls)
    bad = (
        (F.col("lower_bound") > F.col("upper_bound"))
        | F.col("lower_bound").isNull()
        | F.col("upper_bound").isNull()
        | (F.col("upper_bound") > F.col("next_lower_bound"))
    )
    return both.filter(F.coalesce(bad, F.lit(False))).select(
        *partition_by, "lower_bound", "upper_bound", "next_lower_bound"
    )


# ---------------------------------------------------------------- statistic audits
def number_of_rows(df: DataFrame, threshold: int, condition=None) -> DataFrame:
    """One row ``n_rows`` when at most ``threshold`` rows meet the condition.

    The count stops after ``threshold + 1`` rows (limit pushdown), so a large table
    is not scanned to the end.
    """
    n = _restrict(df, condition).limit(threshold + 1).agg(F.count(F.lit(1)).alias("n_rows"))
    return n.filter(F.col("n_rows") <= F.lit(threshold))


def at_least_one(df: DataFrame, column: str, condition=None) -> DataFrame:
    """One row when rows exist but every ``column`` value is NULL (empty input passes)."""
    agg = _restrict(df, condition).agg(F.count(F.lit(1)).alias("n"), F.count(column).alias("nn"))
    return agg.filter("n > 0 AND nn = 0").select(F.lit(1).alias("violation"))


def not_constant(df: DataFrame, column: str, condition=None) -> DataFrame:
    """One row when ``column`` has at most one distinct non-NULL value (empty input fails)."""
    agg = _restrict(df, condition).agg(F.count_distinct(column).alias("d"))
    return agg.filter("d <= 1").select(F.lit(1).alias("violation"))


def not_null_proportion(df: DataFrame, column: str, threshold: float, condition=None) -> DataFrame:
    """``cnt_tot, cnt_not_null, cnt_null`` when non-NULL count <= total x threshold."""
    agg = _restrict(df, condition).agg(
        F.count(F.lit(1)).alias("cnt_tot"), F.count(column).alias("cnt_not_null")
    )
    agg = agg.withColumn("cnt_null", F.col("cnt_tot") - F.col("cnt_not_null"))
    return agg.filter(F.col("cnt_not_null") <= F.col("cnt_tot") * F.lit(threshold))


def z_score(df: DataFrame, column: str, threshold: float, condition=None) -> DataFrame:
    """Rows more than ``threshold`` sample standard deviations from the mean.

    ``condition`` restricts only the statistics, which are scalar subqueries: Spark
    computes them once and uses them as constants in the scan of the rows. A zero or
    undefined deviation flags nothing.
    """
    stats = _restrict(df, condition)
    mean = stats.agg(F.avg(column)).scalar()
    sd = stats.agg(F.stddev_samp(column)).scalar()
    z = F.try_divide(F.col(column) - mean, sd)
    scored = df.select(column, z.alias("z_score"))
    return scored.filter(F.abs(F.col("z_score")) > F.lit(threshold))


def stddev_in_range(df: DataFrame, column: str, min_v=None, max_v=None, inclusive: bool = True, condition=None) -> DataFrame:
    """One row ``stddev_<column>`` when the sample deviation lies outside the bounds."""
    name = f"stddev_{column}"
    agg = _restrict(df, condition).agg(F.stddev_samp(column).alias(name))
    return agg.filter(F.coalesce(_outside(F.col(name), min_v, max_v, inclusive), F.lit(False)))


def mean_in_range(df: DataFrame, column: str, min_v=None, max_v=None, inclusive: bool = True, condition=None) -> DataFrame:
    """One row ``mean_<column>`` when the mean lies outside the bounds."""
    name = f"mean_{column}"
    agg = _restrict(df, condition).agg(F.avg(column).alias(name))
    return agg.filter(F.coalesce(_outside(F.col(name), min_v, max_v, inclusive), F.lit(False)))


def kl_divergence(df: DataFrame, source_column: str | Column, target_column: str | Column, threshold: float, condition=None) -> DataFrame:
    """Symmetric KL divergence (natural log) between the value distributions of two columns.

    p(v) and q(v) are shares over all rows; values where either share is 0 contribute
    nothing. Returns ``kl_divergence`` when it exceeds ``threshold``. Each histogram is a
    group-by; they join on the value (a small, bounded table of distinct values).
    """
    src = _restrict(df, condition).select(_col(source_column).alias("__s"), _col(target_column).alias("__t"))
    total = src.agg(F.count(F.lit(1))).scalar()
    p = src.filter(F.col("__s").isNotNull()).groupBy(F.col("__s").alias("v")).agg(F.count(F.lit(1)).alias("cp"))
    q = src.filter(F.col("__t").isNotNull()).groupBy(F.col("__t").alias("v")).agg(F.count(F.lit(1)).alias("cq"))
    joined = p.join(q, "v")
    pp = F.col("cp") / total
    qq = F.col("cq") / total
    term = pp * F.log(pp / qq) + qq * F.log(qq / pp)
    kl = joined.agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("kl_divergence"))
    return kl.filter(F.col("kl_divergence") > F.lit(threshold))


def chi_square(df: DataFrame, column_a: str | Column, column_b: str | Column, critical_value: float, dependent: bool = True, condition=None) -> DataFrame:
    """Pearson chi-square over the observed cells of a contingency table.

    Rows with a NULL in either column are dropped. Returns ``degrees_of_freedom`` and
    ``chi_square`` when the statistic contradicts ``dependent``: at or below the critical
    value for a declared dependence, above it for a declared independence.
    """
    src = _restrict(df, condition).select(_col(column_a).alias("a"), _col(column_b).alias("b"))
    src = src.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    cells = src.groupBy("a", "b").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("a").agg(F.sum("o").alias("ra"))
    cols = cells.groupBy("b").agg(F.sum("o").alias("cb"))
    grand = cells.agg(F.sum("o")).scalar()
    na = rows.agg(F.count(F.lit(1))).scalar()
    nb = cols.agg(F.count(F.lit(1))).scalar()
    e = F.col("ra").cast("double") * F.col("cb") / grand
    stat = (
        cells.join(rows, "a").join(cols, "b")
        .agg(F.sum(F.pow(F.col("o") - e, 2) / e).alias("chi_square"))
        .filter(F.col("chi_square").isNotNull())
        .select(((na - 1) * (nb - 1)).cast("bigint").alias("degrees_of_freedom"), "chi_square")
    )
    if dependent:
        return stat.filter(F.col("chi_square") <= F.lit(critical_value))
    return stat.filter(F.col("chi_square") > F.lit(critical_value))


def chi_square_critical_value(degrees_of_freedom: int, alpha: float = 0.05) -> float:
    """Wilson-Hilferty approximation of the chi-square critical value (no scipy needed)."""
    z = {0.1: 1.2815515655, 0.05: 1.6448536270, 0.01: 2.3263478740}[alpha]
    k = float(degrees_of_freedom)
    return k * math.pow(1 - 2 / (9 * k) + z * math.sqrt(2 / (9 * k)), 3)


# ---------------------------------------------------------------- user audits & reports
def custom_audit(fn: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """A user-written audit: any function returning the violating rows as a DataFrame."""
    return fn(*args, **kwargs)


@dataclass(frozen=True)
class Audit:
    """An audit in a report: ``count`` is an aggregate Column counting violations.

    Row audits count with ``count_if(predicate)``; others may use any aggregate, e.g.
    rows beyond the first per key ``count(*) - count(DISTINCT key)``.
    """

    name: str
    count: Column
    blocking: bool = True


def row_audit(name: str, predicate: Column, blocking: bool = True) -> Audit:
    return Audit(name, F.count_if(F.coalesce(predicate, F.lit(False))), blocking)


def duplicate_rows_audit(name: str, key: str, blocking: bool = True) -> Audit:
    """Rows beyond the first per ``key`` value (NULL keys counted as one group)."""
    nulls = F.max(F.when(F.col(key).isNull(), 1).otherwise(0))
    return Audit(name, F.count(F.lit(1)) - F.count_distinct(key) - nulls, blocking)


def audit_report(df: DataFrame, audits: Sequence[Audit]) -> DataFrame:
    """Violation count of every audit, computed in **one** pass over ``df``.

    Returns ``audit_name, blocking, violations``; pair with :func:`enforce`. An empty
    table has no violations, also where an aggregate of it is NULL.
    """
    wide = df.agg(*[F.coalesce(a.count, F.lit(0)).cast("bigint").alias(f"__a{i}") for i, a in enumerate(audits)])
    parts = ", ".join(
        f"'{a.name}', {'true' if a.blocking else 'false'}, `__a{i}`" for i, a in enumerate(audits)
    )
    return wide.selectExpr(f"stack({len(audits)}, {parts}) AS (audit_name, blocking, violations)")


class BlockingAuditError(RuntimeError):
    def __init__(self, failed: list[tuple[str, int]]):
        super().__init__(f"blocking audits failed: {failed}")
        self.failed = failed


def enforce(report: DataFrame) -> list[tuple[str, bool, int]]:
    """Collect a report (one row per audit), warn for non-blocking violations and raise
    :class:`BlockingAuditError` when a blocking audit has any."""
    rows = [(r["audit_name"], bool(r["blocking"]), int(r["violations"])) for r in report.collect()]
    for name, blocking, n in rows:
        if n and not blocking:
            log.warning("non-blocking audit %s: %d violations", name, n)
    failed = [(name, n) for name, blocking, n in rows if blocking and n]
    if failed:
        raise BlockingAuditError(failed)
    return rows
