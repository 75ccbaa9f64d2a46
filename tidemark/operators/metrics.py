"""Semantic metrics: named aggregates on fact tables, formulas over them, and dimensions.

A metric is an aggregate over one source relation. A query asks for metrics grouped by
dimensions; metrics on the same source are computed in one aggregate, metrics on
different sources are aggregated **separately first** and then joined on the
dimensions (so facts are never joined to each other row by row). Derived metrics are
projections applied after the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """An aggregate ``agg`` over the rows of ``source``.

    ``source`` is a label for the relation; rows and dimension expressions for it are
    supplied to :func:`metric_query`. A filtered metric puts its condition inside the
    aggregate, e.g. ``count(when(status = 'active', id))``.
    """

    name: str
    source: str
    agg: Column


@dataclass(frozen=True)
class Derived:
    """A formula over other metrics, evaluated after aggregation."""

    name: str
    formula: Column
    needs: tuple[str, ...] = ()


@dataclass
class Source:
    """A relation metrics aggregate over, and how it exposes each dimension."""

    df: DataFrame
    dimensions: dict[str, Column] = field(default_factory=dict)

    def dim(self, name: str) -> Column:
        return self.dimensions.get(name, F.col(name))


def metric_query(
    sources: dict[str, Source],
    metrics: Sequence[Metric | Derived],
    group_by: Sequence[str] = (),
    where: dict[str, Column] | None = None,
    join_type: str = "full_outer",
) -> DataFrame:
    """Metrics grouped by ``group_by``: one aggregate per source, joined on the dimensions.

    The dimension join is null-safe (NULL groups match each other) and the output
    dimensions are the coalesced values of all sides. ``where`` maps a source label to
    a filter applied to that source only.
    """
    base = [m for m in metrics if isinstance(m, Metric)]
    derived = [m for m in metrics if isinstance(m, Derived)]
    by_source: dict[str, list[Metric]] = {}
    for m in base:
        by_source.setdefault(m.source, []).append(m)
    parts = []
    for i, (label, ms) in enumerate(by_source.items()):
        src = sources[label]
        df = src.df
        if where and label in where:
            df = df.filter(where[label])
        aggs = [m.agg.alias(m.name) for m in ms]
        dims = [src.dim(d).alias(f"__d{j}_{i}") for j, d in enumerate(group_by)]
        parts.append((i, df.groupBy(*dims).agg(*aggs)))
    if not parts:
        raise ValueError("no base metrics requested")
    i0, acc = parts[0]
    current = [F.col(f"__d{j}_{i0}") for j in range(len(group_by))]
    for i, part in parts[1:]:
        if group_by:
            cond = reduce(
                lambda a, b: a & b,
                [cur.eqNullSafe(part[f"__d{j}_{i}"]) for j, cur in enumerate(current)],
            )
            acc = acc.join(part, cond, join_type)
            current = [F.coalesce(cur, F.col(f"__d{j}_{i}")) for j, cur in enumerate(current)]
        else:
            acc = _single_row_join(acc, part)
    out = acc.select(
        *[c.alias(d) for c, d in zip(current, group_by)],
        *[F.col(m.name) for m in base],
    )
    for d in derived:
        out = out.withColumn(d.name, d.formula)
    return out


def _single_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row aggregates side by side without a cross join."""
    return a.withColumn("__one", F.lit(1)).join(b.withColumn("__one", F.lit(1)), "__one").drop("__one")
