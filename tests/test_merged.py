"""Orders kept current by deltas: right after every batch, and unchanged by a replay."""

from __future__ import annotations

import tempfile

from tidemark.sources.merged import MergedTable
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.maintain import upsert_stream

SCHEMA = "id long, value string, loaded_at int, batch string"


def test_table_is_current_after_each_delta(spark):
    rows = [(1, "a", 1, "d1"), (2, "b", 2, "d1"), (1, "c", 3, "d2"), (3, None, 4, "d2"), (2, "e", 6, "d3"), (None, "n", 7, "d3")]
    table = MergedTable(Warehouse.scratch(spark), "current", spark.createDataFrame([], SCHEMA).schema, ["id"], ["loaded_at"], "batch")
    deltas = table.write(spark.createDataFrame(rows, SCHEMA))
    known = {}
    for i, delta in enumerate(deltas):
        table.publish([delta])
        known |= {r[0]: r[:3] for r in rows if r[3] == f"d{i + 1}"}
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(known.values(), key=str)
        if i == 1:
            table.fold()
            assert table.wh.partitions(table.deltas) == []
    table.publish(table.write(spark.createDataFrame(rows[:2], SCHEMA)))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(known.values(), key=str)


def test_a_micro_batch_writes_only_its_own_rows(spark):
    wh, arrivals = Warehouse.scratch(spark), tempfile.mkdtemp(prefix="tidemark-arrivals-")
    schema = "id long, value string, loaded_at int"

    def arrive(rows, fold_after=3):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(schema).parquet(arrivals)
        upsert_stream(wh, stream, "current", ["id"], ["loaded_at"], fold_after=fold_after).awaitTermination()
        return sorted(map(tuple, wh.read("current").collect()))

    first = [(i, "a", 1) for i in range(100)]
    assert arrive(first) == first
    stored = set(wh.read("current").inputFiles())
    assert arrive([(5, "b", 2), (5, "c", 3), (6, "old", 0), (7, "null", None)]) == [(i, "c", 3) if i == 5 else (i, "a", 1) for i in range(100)]
    added = set(wh.read("current").inputFiles()) - stored
    assert stored < set(wh.read("current").inputFiles()) and spark.read.parquet(*added).count() == 3
    assert len(wh.partitions("current__deltas")) == 2
    assert arrive([(100, "d", 4)])[-1] == (100, "d", 4)
    assert wh.partitions("current__deltas") == [] and wh.read("current").count() == 101
