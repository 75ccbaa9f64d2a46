"""Tables partitioned by expressions over their columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.warehouse import Warehouse


def partition_key(value: Column) -> Column:
    """A name for the partition of ``value`` that any store can hold.

    Values of any length and with any characters get names of their own; empty text keeps
    apart from NULL, and upper case from lower.
    """
    return F.coalesce(F.md5(value.cast("string")), F.lit("null"))


class DerivedPartitions:
    """Table ``name``, partitioned by the values of ``by`` (partition column to expression).

    ``by`` is computed from the table's own columns, so no reader needs the partition
    columns; ``read`` leaves them out. ``read(by_month=value)`` reads only the partitions
    of that value.
    """

    def __init__(self, wh: Warehouse, name: str, schema: StructType, by: Mapping[str, Column]):
        self.wh, self.name, self.by, self.columns = wh, name, dict(by), schema.names
        if not wh.exists(name):
            keys = StructType()
            for key in by:
                keys = keys.add(key, "string")
            wh.create_table(name, StructType([*schema.fields, *keys.fields]), list(by))

    def read(self, **values) -> DataFrame:
        rows = self.wh.read(self.name)
        for key, value in values.items():
            rows = rows.where(F.col(key) == partition_key(F.lit(value)))
        return rows.select(*self.columns)

    def merge(self, batch: DataFrame, unique_key: Sequence[str]) -> int:
        """Rewrite the partitions that ``batch`` has rows for, with its rows and those stored there.

        A row whose ``unique_key`` is stored already, or comes twice, is a copy and kept
        once. Other partitions aren't read or written, and readers see each replaced one
        before or after the change. Returns the number of partitions written; only their
        names reach the Spark driver.
        """
        keyed = batch.select(*self.columns).withColumns({key: partition_key(value) for key, value in self.by.items()})
        touched = keyed.select(*self.by).distinct().collect()
        if not touched:
            return 0
        within = reduce(or_, (reduce(and_, (F.col(key) == row[key] for key in self.by)) for row in touched))
        stored = self.wh.read(self.name).where(within)
        _, staged = self.wh.write_partitions(self.name, stored.unionByName(keyed).dropDuplicates([*self.by, *unique_key]))
        self.wh.publish_partitions(self.name, staged, scope=lambda spec: False)
        return len(staged)
