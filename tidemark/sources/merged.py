"""A table with one current row per key, kept by small deltas that reads merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.sources.warehouse import Warehouse


class MergedTable:
    """View ``name`` over a base table and the deltas published since it was written.

    Per key the row with the greatest ``order`` columns (NULL lowest) wins, so publishing a
    delta again, or late, changes nothing that is newer. A delta is one partition of rows, written
    before it is published; publishing is a catalog statement and rewrites no stored row.
    ``fold`` writes base and deltas into a new base.
    """

    def __init__(self, wh: Warehouse, name: str, schema: StructType, key: Sequence[str], order: Sequence[str], delta: str):
        self.wh, self.name, self.delta = wh, name, delta
        self.columns = [c for c in schema.names if c != delta]
        self.base, self.deltas = f"{name}__base", f"{name}__deltas"
        if not wh.exists(self.base):
            wh.create_table(self.deltas, schema, [delta])
            wh.replace_versioned(self.base, wh.read(self.deltas).select(*self.columns))
        columns, newest = (", ".join(f"`{c}`" for c in names) for names in (self.columns, order))
        wh.spark.sql(
            f"""CREATE OR REPLACE VIEW {wh.name(name)} AS
            SELECT newest.* FROM (
                SELECT max_by(struct({columns}), struct({newest})) AS newest
                FROM (SELECT {columns} FROM {wh.name(self.base)} UNION ALL SELECT {columns} FROM {wh.name(self.deltas)})
                GROUP BY {", ".join(f"`{c}`" for c in key)})"""
        )

    def write(self, rows: DataFrame) -> list[tuple[dict, str]]:
        """Write the deltas that ``rows`` holds, in the order of their names, without publishing."""
        _, staged = self.wh.write_partitions(self.deltas, rows.select(*self.columns, self.delta))
        return sorted(staged, key=lambda part: part[0][self.delta] or "")

    def publish(self, staged: Sequence[tuple[dict, str]]) -> None:
        self.wh.publish_partitions(self.deltas, staged, scope=lambda spec: False)

    def fold(self) -> None:
        """Write a new base of all current rows; only then the deltas in it are dropped."""
        folded = self.wh.partitions(self.deltas)
        self.wh.replace_versioned(self.base, self.wh.read(self.name), keep_versions=2)
        self.wh.drop_partitions(self.deltas, folded)

    def read(self) -> DataFrame:
        return self.wh.read(self.name)
