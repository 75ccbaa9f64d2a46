"""Incremental kinds: how a new batch combines with the rows a table already holds.

Each function is pure: ``(target, batch, ...) -> DataFrame`` describing the table after
the load. The warehouse (``tidemark.sources.warehouse``) writes the result; for range
and partition kinds it touches only the affected partitions instead of rewriting.

Joins on keys are plain equi-joins (NULL keys never match), shuffled on the key;
partition replacement joins only against the *distinct* partition values of the batch,
which Spark broadcasts when adaptive execution measures them small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.macros import latest_by


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def full_refresh(target: DataFrame | None, df: DataFrame) -> DataFrame:
    """Replace every row."""
    return df


def by_time_range(target: DataFrame | None, batch: DataFrame, time_column: str, start, end) -> DataFrame:
    """Replace rows whose ``time_column`` lies in ``[start, end]``.

    The batch is filtered to the range as well, so its stray or NULL times are dropped;
    target rows outside the range (NULL times included) stay.
    """
    t = F.col(time_column)
    in_range = t.between(F.lit(start), F.lit(end))
    kept_batch = batch.filter(in_range)
    if target is None:
        return kept_batch
    kept = target.filter(~F.coalesce(in_range, F.lit(False)))
    return kept.unionByName(kept_batch.select(*target.columns))


def by_partition(target: DataFrame | None, batch: DataFrame, partitioned_by: Sequence[str | Column]) -> DataFrame:
    """Replace only the partitions (values of the key expressions) present in the batch.

    Keys may be expressions; a NULL key value is a partition of its own.
    """
    exprs = [F.col(p) if isinstance(p, str) else p for p in partitioned_by]
    if target is None:
        return batch
    keys = batch.select(*[e.alias(f"__p{i}") for i, e in enumerate(exprs)]).distinct()
    t = target.select("*", *[e.alias(f"__t{i}") for i, e in enumerate(exprs)])
    cond = reduce(lambda a, b: a & b, [t[f"__t{i}"].eqNullSafe(keys[f"__p{i}"]) for i in range(len(exprs))])
    kept = t.join(keys, cond, "left_anti").select(*_cols(target))
    return kept.unionByName(batch.select(*target.columns))


def by_unique_key(target: DataFrame | None, batch: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Upsert: a batch row replaces all columns of the target row with its key, else it is
    inserted. Keys compare with plain ``=``, so NULL keys never match. The first load
    (no target) is the batch.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(*unique_key), list(unique_key), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_latest(
    target: DataFrame | None, batch: DataFrame, unique_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert where the row with the greatest ``order`` wins, whichever side it is on.

    An older batch row never replaces a newer stored one, so batches may be replayed
    or arrive out of order. Batch duplicates are reduced by the same ordering.
    """
    b = latest_by(batch, list(unique_key), list(order))
    if target is None:
        return b
    return latest_by(target.unionByName(b.select(*target.columns)), list(unique_key), list(order))


@dataclass(frozen=True)
class WhenMatched:
    """One ordered clause of a merge.

    ``condition`` may refer to ``t.<col>`` (target) and ``s.<col>`` (source) through
    :func:`t` and :func:`s`; ``update`` maps columns to new values (``"*"`` updates all
    from the source); ``delete`` removes the row; neither keeps it as it is.
    """

    condition: Column | None = None
    update: dict[str, Column] | str | None = None
    delete: bool = False


def t(col: str) -> Column:
    """Target column inside a merge clause."""
    return F.col(f"__t_{col}")


def s(col: str) -> Column:
    """Source column inside a merge clause."""
    return F.col(f"__s_{col}")


def merge(
    target: DataFrame,
    batch: DataFrame,
    unique_key: Sequence[str],
    when_matched: Sequence[WhenMatched] = (WhenMatched(update="*"),),
    merge_filter: Column | None = None,
    insert_unmatched: bool = True,
) -> DataFrame:
    """MERGE as one full outer join on the key.

    Matched rows take the first clause whose condition is true (a row no clause
    accepts stays unchanged). ``merge_filter`` is ANDed into the match condition, so a
    target row it excludes stays **and** the source row is inserted. Unmatched source
    rows are inserted; unmatched target rows stay.
    """
    cols = target.columns
    tt = target.select(*[F.col(f"`{c}`").alias(f"__t_{c}") for c in cols], F.lit(True).alias("__in_t"))
    ss = batch.select(*[F.col(f"`{c}`").alias(f"__s_{c}") for c in cols], F.lit(True).alias("__in_s"))
    cond = reduce(lambda a, b: a & b, [tt[f"__t_{k}"] == ss[f"__s_{k}"] for k in unique_key])
    if merge_filter is not None:
        cond = cond & merge_filter
    j = tt.join(ss, cond, "full_outer")
    matched = F.col("__in_t").isNotNull() & F.col("__in_s").isNotNull()
    action = None
    for i, clause in enumerate(when_matched):
        c = matched & (clause.condition if clause.condition is not None else F.lit(True))
        c = F.coalesce(c, F.lit(False))
        action = F.when(c, F.lit(i)) if action is None else action.when(c, F.lit(i))
    action = (action.otherwise(F.lit(-1)) if action is not None else F.lit(-1)).alias("__action")
    j = j.withColumn("__action", action)
    deletes = [i for i, c in enumerate(when_matched) if c.delete]
    if deletes:
        j = j.filter(~F.col("__action").isin(deletes))
    if not insert_unmatched:
        j = j.filter(F.col("__in_t").isNotNull())

    def value(col: str) -> Column:
        expr = F.when(F.col("__in_t").isNull(), F.col(f"__s_{col}"))
        for i, clause in enumerate(when_matched):
            if clause.delete or clause.update is None:
                continue
            if clause.update == "*":
                new = F.col(f"__s_{col}")
            elif col in clause.update:
                new = clause.update[col]
            else:
                continue
            expr = expr.when(F.col("__action") == i, new)
        return expr.otherwise(F.col(f"__t_{col}")).cast(target.schema[col].dataType).alias(col)

    return j.select(*[value(c) for c in cols])


def replace_by_key(
    target: DataFrame | None, batch: DataFrame, unique_key: Sequence[str], is_unique_key: bool = True,
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert the batch.

    With ``is_unique_key`` one batch row per key is kept (by ``order`` when given,
    otherwise any). NULL keys never match.
    """
    b = batch
    if is_unique_key:
        b = latest_by(batch, list(unique_key), list(order)) if order else batch.dropDuplicates(list(unique_key))
    if target is None:
        return b
    kept = target.join(batch.select(*unique_key).distinct(), list(unique_key), "left_anti")
    return kept.unionByName(b.select(*target.columns))


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add the batch rows, without deduplication."""
    return batch if target is None else target.unionByName(batch.select(*target.columns))


def self_referencing_totals(
    previous: DataFrame,
    increment: DataFrame,
    keys: Sequence[str],
    value: str,
    time_column: str,
    day,
) -> DataFrame:
    """Running total for one period: previous period's totals plus this period's increment.

    Keys idle in this period carry their total forward; keys new in this period start
    from their increment. A full outer join on the key, stamped with ``day``.
    """
    p = previous.select(*keys, F.col(value).alias("__prev"))
    i = increment.groupBy(*keys).agg(F.sum(value).alias("__inc"))
    j = p.join(i, list(keys), "full_outer")
    total = F.coalesce(F.col("__prev"), F.lit(0.0)) + F.coalesce(F.col("__inc"), F.lit(0.0))
    return j.select(*keys, total.alias(value), F.lit(day).alias(time_column))
