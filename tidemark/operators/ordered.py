"""Order-dependent window operations that stay parallel when one key holds most rows.

``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. When a key
(or, with no key, the whole table) is huge, that task is the job. These helpers split
each key's rows into ordered *buckets* of the primary order column, run the window
inside each (key, bucket), and stitch bucket boundaries with a small per-bucket summary:

* the summary has one row per non-empty (key, bucket), so it is bounded by the number
  of buckets, not by the number of rows;
* it is joined back on (key, bucket) - a balanced equi-join.

The bucket must be monotone in the primary order column (e.g. ``floor(t / width)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per key when the width is derived from the data range: the summary window
# then holds at most this many rows per key.
TARGET_BUCKETS = 65_536


def auto_bucket_width(df: DataFrame, column: str, target: int = TARGET_BUCKETS) -> int:
    """Width that cuts the value range of ``column`` into about ``target`` buckets.

    Runs one global min/max aggregate (two numbers reach the Spark driver).
    """
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 1
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, -(-span // target))


def _bucket(column: str, width: int) -> Column:
    # integer division: monotone in the value and exact for any 64-bit value
    return F.expr(f"CAST(`{column}` AS BIGINT) div {int(width)}")


def _prefix_max(keys: Sequence[str], value: str, inclusive: bool) -> Column:
    end = Window.currentRow if inclusive else -1
    return F.max(value).over(
        Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, end)
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    width: int,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the preceding row in ``order_cols`` order within ``keys``.

    ``value`` must be the first order column and non-NULL.
    """
    b = df.withColumn("__b", _bucket(value, width))
    inner = Window.partitionBy(*keys, "__b").orderBy(*order_cols)
    b = b.withColumn("__in", F.lag(value).over(inner))
    summary = b.groupBy(*keys, "__b").agg(F.max(value).alias("__bv"))
    summary = summary.select(*keys, "__b", _prefix_max(keys, "__bv", inclusive=False).alias("__carry"))
    return (
        b.join(summary, [*keys, "__b"], "left")
        .withColumn(out, F.coalesce("__in", "__carry"))
        .drop("__b", "__in", "__carry")
    )


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    width: int,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the following row in ``order_cols`` order within ``keys``.

    ``value`` must be the first order column and non-NULL.
    """
    b = df.withColumn("__b", _bucket(value, width))
    inner = Window.partitionBy(*keys, "__b").orderBy(*order_cols)
    b = b.withColumn("__in", F.lead(value).over(inner))
    summary = b.groupBy(*keys, "__b").agg(F.min(value).alias("__bv"))
    following = Window.partitionBy(*keys).orderBy("__b").rowsBetween(1, Window.unboundedFollowing)
    summary = summary.select(*keys, "__b", F.min("__bv").over(following).alias("__carry"))
    return (
        b.join(summary, [*keys, "__b"], "left")
        .withColumn(out, F.coalesce("__in", "__carry"))
        .drop("__b", "__in", "__carry")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket_of: str,
    width: int,
    value: Column | str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows up to this one (or before it) within ``keys``.

    Rows are ordered by ``order_cols``; ``bucket_of`` (the first order column) defines
    the buckets. NULL values are ignored, as by ``max``.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = df.withColumn("__b", _bucket(bucket_of, width)).withColumn("__v", v)
    end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*keys, "__b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    b = b.withColumn("__in", F.max("__v").over(inner))
    summary = b.groupBy(*keys, "__b").agg(F.max("__v").alias("__bv"))
    summary = summary.select(*keys, "__b", _prefix_max(keys, "__bv", inclusive=False).alias("__carry"))
    return (
        b.join(summary, [*keys, "__b"], "left")
        .withColumn(out, F.greatest("__in", "__carry"))
        .drop("__b", "__v", "__in", "__carry")
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket_of: str, width: int, value: Column | str, out: str
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows up to this one within ``keys``.

    Rows are ordered by ``order_cols``, of which ``bucket_of`` is the first; rows that are
    equal in them are summed up in any order.
    """
    b = df.withColumn("__b", _bucket(bucket_of, width)).withColumn("__v", F.col(value) if isinstance(value, str) else value)
    rows = Window.unboundedPreceding, Window.currentRow
    b = b.withColumn("__in", F.sum("__v").over(Window.partitionBy(*keys, "__b").orderBy(*order_cols).rowsBetween(*rows)))
    summary = b.groupBy(*keys, "__b").agg(F.sum("__v").alias("__bv"))
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "__b", F.coalesce(F.sum("__bv").over(earlier), F.lit(0)).alias("__carry"))
    return b.join(summary, [*keys, "__b"], "left").withColumn(out, F.col("__in") + F.col("__carry")).drop("__b", "__v", "__in", "__carry")
