"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import WORD, stored


def word_count(text: str | Column = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(weights: Sequence[float] = (5, 2, 1)) -> Callable[[list[str | None]], list[float]]:
    """Weights that repeat over the sources in the order of their code points, null last."""

    def of(sources: list[str | None]) -> list[float]:
        place = {s: i for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
        return [weights[place[s] % len(weights)] for s in sources]

    return of


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; none gets over ``most`` times its size, others share the excess."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left = max(0.0, left - sum(targets[i] for i in full))
        open_ -= full
    return targets


def rank_within(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``rank``: each row's place, from 1, among those of its ``group``.

    Rows are range-partitioned by group and order, so that the rows of one large group
    lie in many partitions; a row's rank is its place within its partition plus the
    group's rows in the partitions before it. ``df`` is written to the shared folder.
    """
    names = [f"__order{i}" for i in range(len(order))]
    keyed = df.withColumns(dict(zip(names, order, strict=True)))
    dealt = stored(keyed.repartitionByRange(group, *names).withColumn("__part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    bases = counts.select(F.col(group).alias("__group"), F.col("__part").alias("__p"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    place = F.row_number().over(Window.partitionBy("__part", group).orderBy(*names))
    joined = dealt.withColumn("__place", place).join(bases, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__p")))
    return joined.select(*df.columns, (F.col("__base") + F.col("__place")).alias("rank"))


def mix(
    docs: DataFrame,
    weights: Callable[[list[str | None]], list[float]] | None = None,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often each row of ``docs`` goes into a mix of its sources.

    The mix has ``share`` times the words of all documents, dealt to sources by
    ``weights``; no source gets over ``most`` times its own words. Returns ``doc_id,
    size, source_size, target, copies`` and the columns ``keep``, which also order rows of
    equal size and id; sizes and targets are in words.

    Every document of a source is expected equally often: the source's target by its
    words. These expected copies are summed up along the source's documents, from an
    offset drawn at random for each source; a document is taken once for each whole
    number that the sum passes on it. Documents are summed up from the longest to the
    shortest, so the words taken differ from the target by less than the longest one.

    A null source is a source; null and empty texts have size 0 and count as documents
    of their source; repeated rows are drawn one by one; an empty table gives no rows.
    The same documents and seed give the same mix. One row for each source reaches the
    Spark driver, where the targets are set.
    """
    weights = weights or rotating_weights()
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"), *keep)
    ranked = stored(rank_within(sized, "source", [-F.col("size"), F.xxhash64("doc_id"), F.col("doc_id"), *map(F.col, keep)]), "ranked")
    totals = ranked.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sources, sizes = [row.source for row in totals], [row.source_size for row in totals]
    targets = share_out(sizes, weights(sources), share * sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(list(zip(sources, sizes, targets, strict=True)), "name string, source_size long, target double")
    rows = ranked.join(plan, F.col("source").eqNullSafe(F.col("name")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / float(1 << 32)
    passed = F.floor(offset + expected * F.col("rank")) - F.floor(offset + expected * (F.col("rank") - 1))
    return rows.select("doc_id", "size", "source_size", "target", passed.cast("int").alias("copies"), *keep)
