"""Table diffs: compare two relations row by row on a key, and summarise the result.

``row_diff`` builds one full outer join; the summaries are single aggregates over it,
so comparing two large tables costs one shuffle of each plus cheap aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DIFF_CLASSES = ("both", "source_only", "target_only")


def _comparable(c: Column, dtype: DataType, decimals: int) -> Column:
    """Form of a value used to decide equality: reals rounded, maps as sorted entries."""
    if isinstance(dtype, (FloatType, DoubleType)):
        return c.cast(DecimalType(38, decimals))
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(c))
    return c


@dataclass
class RowDiff:
    """Result of :func:`row_diff`: the joined rows plus what is needed to summarise them."""

    source: DataFrame
    target: DataFrame
    rows: DataFrame
    keys: list[str]
    compared: list[str]

    @property
    def match_columns(self) -> list[str]:
        return [f"{c}_match" for c in self.compared]


def row_diff(
    source: DataFrame,
    target: DataFrame,
    on: Sequence[str] | Sequence[tuple[str, str]],
    skip_columns: Sequence[str] = (),
    where: Column | str | None = None,
    decimals: int = 3,
) -> RowDiff:
    """Full outer join of ``source`` and ``target`` on the key, with per-column match flags.

    ``on`` lists key columns, or (source, target) pairs when the names differ; output
    keys take the source names. A single NULL key never joins; with composite keys NULL
    parts match each other. Columns of equal name **and type** are compared null-safely
    (NULL equals NULL); reals are compared after rounding to ``decimals``. Output:
    keys, ``s_<c>``, ``t_<c>`` for compared columns, ``<c>_match`` (NULL on one-sided
    rows) and ``row_class`` (both, source_only, target_only). A key occurring m times on
    one side and n on the other gives m x n rows.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in on]
    if where is not None:
        cond = F.expr(where) if isinstance(where, str) else where
        source, target = source.filter(cond), target.filter(cond)
    skip = {s.lower() for s in skip_columns}
    s_keys = {p[0].lower() for p in pairs}
    t_keys = {p[1].lower() for p in pairs}
    t_types = {f.name.lower(): f for f in target.schema.fields}
    compared = [
        f.name for f in source.schema.fields
        if f.name.lower() not in s_keys and f.name.lower() not in skip
        and f.name.lower() in t_types and f.name.lower() not in t_keys
        and t_types[f.name.lower()].dataType == f.dataType
    ]
    s = source.select(
        *[F.col(f"`{sk}`").alias(f"__sk{i}") for i, (sk, _) in enumerate(pairs)],
        *[F.col(f"`{c}`").alias(f"s_{c}") for c in compared],
        F.lit(True).alias("__s"),
    )
    t = target.select(
        *[F.col(f"`{tk}`").alias(f"__tk{i}") for i, (_, tk) in enumerate(pairs)],
        *[F.col(f"`{t_types[c.lower()].name}`").alias(f"t_{c}") for c in compared],
        F.lit(True).alias("__t"),
    )
    if len(pairs) == 1:
        cond = s["__sk0"] == t["__tk0"]
    else:
        cond = reduce(lambda a, b: a & b, [s[f"__sk{i}"].eqNullSafe(t[f"__tk{i}"]) for i in range(len(pairs))])
    joined = s.join(t, cond, "full_outer")
    both = F.col("__s").isNotNull() & F.col("__t").isNotNull()
    dtypes = {f.name: f.dataType for f in source.schema.fields}
    flags = [
        F.when(
            both,
            _comparable(F.col(f"s_{c}"), dtypes[c], decimals).eqNullSafe(
                _comparable(F.col(f"t_{c}"), dtypes[c], decimals)
            ),
        ).alias(f"{c}_match")
        for c in compared
    ]
    row_class = (
        F.when(both, F.lit("both"))
        .when(F.col("__s").isNotNull(), F.lit("source_only"))
        .otherwise(F.lit("target_only"))
    )
    rows = joined.select(
        *[F.coalesce(f"__sk{i}", f"__tk{i}").alias(sk) for i, (sk, _) in enumerate(pairs)],
        *[x for c in compared for x in (F.col(f"s_{c}"), F.col(f"t_{c}"))],
        *flags,
        row_class.alias("row_class"),
    )
    return RowDiff(source, target, rows, [p[0] for p in pairs], compared)


def diff_summary(diff: RowDiff) -> DataFrame:
    """Counts and match percentages of a row diff, as one row.

    match_pct = 2 x full matches / (source + target rows) x 100; one-sided percentages
    are that side's count / (source + target rows) x 100.
    """
    all_true = reduce(lambda a, b: a & b, [F.col(m) for m in diff.match_columns], F.lit(True))
    n_s = diff.source.agg(F.count(F.lit(1))).scalar()
    n_t = diff.target.agg(F.count(F.lit(1))).scalar()
    agg = diff.rows.agg(
        F.count_if(F.col("row_class") == "both").alias("join_count"),
        F.count_if((F.col("row_class") == "both") & F.coalesce(all_true, F.lit(False))).alias("full_match_count"),
        F.count_if(F.col("row_class") == "source_only").alias("s_only_count"),
        F.count_if(F.col("row_class") == "target_only").alias("t_only_count"),
    )
    total = F.col("source_count") + F.col("target_count")
    return agg.select(
        n_s.alias("source_count"),
        n_t.alias("target_count"),
        "join_count",
        "full_match_count",
        (F.col("join_count") - F.col("full_match_count")).alias("partial_match_count"),
        "s_only_count",
        "t_only_count",
    ).select(
        "*",
        F.try_divide(2 * F.col("full_match_count") * 100.0, total).alias("match_pct"),
        F.try_divide(F.col("s_only_count") * 100.0, total).alias("s_only_pct"),
        F.try_divide(F.col("t_only_count") * 100.0, total).alias("t_only_pct"),
    )


def diff_column_stats(diff: RowDiff) -> DataFrame:
    """Per compared column, the percentage of joined rows whose values match."""
    both = diff.rows.filter(F.col("row_class") == "both")
    agg = both.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(f"{c}_match")).alias(f"__m{i}") for i, c in enumerate(diff.compared)],
    )
    stack = ", ".join(f"'{c}', `__m{i}`" for i, c in enumerate(diff.compared))
    return agg.selectExpr(
        "__n", f"stack({len(diff.compared)}, {stack}) AS (column_name, __m)"
    ).select("column_name", F.try_divide(F.col("__m") * 100.0, F.col("__n")).alias("pct_match"))


def diff_samples(diff: RowDiff, limit: int = 20) -> DataFrame:
    """Up to ``limit`` rows of each class - source_only, target_only, changed - lowest keys first.

    Each sample is a top-k (``orderBy().limit()``), which Spark runs as a per-partition
    top-k followed by a small merge, never a full sort.
    """
    keys = [F.col(k) for k in diff.keys]
    cols = [*diff.keys, *[x for c in diff.compared for x in (f"s_{c}", f"t_{c}")]]
    any_false = reduce(lambda a, b: a | b, [~F.col(m) for m in diff.match_columns], F.lit(False))
    classes = {
        "source_only": F.col("row_class") == "source_only",
        "target_only": F.col("row_class") == "target_only",
        "changed": (F.col("row_class") == "both") & F.coalesce(any_false, F.lit(False)),
    }
    parts = [
        diff.rows.filter(pred).orderBy(*keys).limit(limit).select(F.lit(name).alias("sample_class"), *cols)
        for name, pred in classes.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def grain_check(df: DataFrame, key: str, side: str) -> DataFrame:
    """Rows, distinct keys, NULL keys and repeated keys of one side of a diff."""
    per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("__k").alias("n_distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count_if(F.col("__k").isNotNull() & (F.col("__n") > 1)).alias("n_repeated_keys"),
    ).select(F.lit(side).alias("side"), "*")


def _key_text(c: Column, dtype: DataType, decimals: int, timestamp_precision: int) -> Column:
    if isinstance(dtype, (FloatType, DoubleType, DecimalType)):
        text = c.cast(DecimalType(38, decimals)).cast("string")
    elif isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        frac = "." + "S" * timestamp_precision if timestamp_precision else ""
        text = F.date_format(c, f"yyyy-MM-dd HH:mm:ss{frac}")
    elif isinstance(dtype, (ArrayType, MapType, StructType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def normalized_key(df: DataFrame, columns: Sequence[str], decimals: int = 3, timestamp_precision: int = 6) -> Column:
    """Canonical text of several typed columns, joined by ','; NULL becomes ''.

    Integers as digits, dates as YYYY-MM-DD, reals rounded half-up to ``decimals`` and
    written with exactly that many decimals, timestamps to ``timestamp_precision``
    fractional digits. Two systems holding the same values produce the same text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(
        ",", *[_key_text(F.col(f"`{c}`"), types[c], decimals, timestamp_precision) for c in columns]
    )


def result_diff(expected: DataFrame, actual: DataFrame, partial: bool = False) -> DataFrame:
    """Multiset difference: surplus rows of each side, labelled 'missing' or 'unexpected'.

    With ``partial`` only the columns the two share are compared. A row occurring e
    times in expected and a times in actual yields max(e - a, 0) 'missing' rows and
    max(a - e, 0) 'unexpected' rows. ``exceptAll`` runs as a counted aggregate.
    """
    if partial:
        cols = [c for c in expected.columns if c in actual.columns]
    else:
        if sorted(expected.columns) != sorted(actual.columns):
            raise ValueError("expected and actual have different columns; pass partial=True")
        cols = expected.columns
    e = expected.select(*cols)
    a = actual.select(*cols)
    missing = e.exceptAll(a).select(F.lit("missing").alias("side"), *cols)
    unexpected = a.exceptAll(e).select(F.lit("unexpected").alias("side"), *cols)
    return missing.unionByName(unexpected)
