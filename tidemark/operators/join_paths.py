"""Dimensions that a fact table reaches over declared keys and references."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_TABLES = 3


class JoinPathError(ValueError):
    """No usable way leads from a table to a column."""


@dataclass(frozen=True)
class Relation:
    """A table, the entities it has one row for each of, and those it refers to.

    ``keys`` and ``references`` name an entity (such as "customer") and the column with
    its id. Two tables can be joined where they have an entity in common.
    """

    df: DataFrame
    keys: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Step:
    """One join: ``column`` of the table before it equals ``key`` of ``table``."""

    column: str
    table: str
    key: str
    unique: bool


def _steps(relations: Mapping[str, Relation], at: str) -> list[Step]:
    here = {**relations[at].references, **relations[at].keys}
    return [
        Step(here[entity], name, column, entity in other.keys)
        for name, other in relations.items()
        if name != at
        for entity, column in {**other.references, **other.keys}.items()
        if entity in here
    ]


def join_path(relations: Mapping[str, Relation], start: str, column: str) -> list[Step]:
    """The shortest row of joins from ``start`` to the table that has ``column``.

    Each join must find at most one row, so that no row of ``start`` is counted twice.
    Fails if the only ways have more than MOST_TABLES tables or join many rows to many.
    """
    if column in relations[start].df.columns:
        return []
    refused = ""
    for careful in (True, False):  # first only joins that are allowed; then any, to say what is wrong
        waiting, seen = deque([(start, [])]), {start}
        while waiting:
            at, path = waiting.popleft()
            if path and column in relations[at].df.columns:
                if not all(step.unique for step in path):
                    refused = "joins many rows to many"
                elif len(path) >= MOST_TABLES:
                    refused = f"has more than {MOST_TABLES} tables"
                else:
                    return path
                break
            for step in _steps(relations, at):
                if step.table not in seen and (step.unique or not careful):
                    seen.add(step.table)
                    waiting.append((step.table, [*path, step]))
        if refused:
            break
    raise JoinPathError(f"{start} doesn't reach {column}: " + (f"the path {refused}" if refused else "no table has both"))


def with_dimensions(relations: Mapping[str, Relation], start: str, columns: Sequence[str]) -> DataFrame:
    """The rows of ``start``, each once, with the ``columns`` that they reach; null where a link leads nowhere.

    Columns on one path share its joins. A joined table is read only for its key, the
    next link and the columns asked for.
    """
    paths = {column: join_path(relations, start, column) for column in columns}
    needed: dict[tuple[Step, ...], set[str]] = {}
    for column, path in paths.items():
        for i in range(len(path)):
            needed.setdefault(tuple(path[: i + 1]), set()).add(path[i + 1].column if i + 1 < len(path) else column)
    rows, names = relations[start].df, {(): ""}
    for number, (path, taken) in enumerate(sorted(needed.items(), key=lambda item: len(item[0]))):
        step, names[path] = path[-1], f"__{number}_"
        right = relations[step.table].df.select(F.col(step.key).alias("__key"), *(F.col(c).alias(names[path] + c) for c in sorted(taken)))
        rows = rows.join(right, F.col(names[path[:-1]] + step.column) == F.col("__key"), "left").drop("__key")
    own = relations[start].df.columns
    return rows.select(*own, *(F.col(names[tuple(path)] + column).alias(column) for column, path in paths.items() if path))
