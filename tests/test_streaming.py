"""Streaming jobs over arrival-ordered files, stopped part-way and restarted."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq

from tests.oracle import compare
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import jobs as S

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tidemark", "plans", "sql")


def _split_by_arrival(src_file: str, out_dir: str, order_col: str, chunks: int) -> list[str]:
    """Write the rows of ``src_file`` as ``chunks`` files in arrival order; return their paths.

    The file source takes files in modification-time order, so each file gets a later
    modification time than the one before it.
    """
    table = pq.read_table(src_file)
    tie = "request_id" if "request_id" in table.column_names else "id"
    table = table.sort_by([(order_col, "ascending"), (tie, "ascending")])
    size = -(-table.num_rows // chunks)
    paths = []
    base = time.time() - 10 * chunks
    for i in range(chunks):
        part = table.slice(i * size, size)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + 10 * i, base + 10 * i))
        paths.append(path)
    return paths


def _staged_run(spark, small, table, order_col, job, sql_name):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    pending = os.path.join(root, "pending")
    live = os.path.join(root, f"{table}.parquet")
    os.makedirs(pending)
    os.makedirs(live)
    files = _split_by_arrival(os.path.join(small, f"{table}.parquet"), pending, order_col, 5)
    wh = Warehouse.scratch(spark, prefix="tidemark_stream")
    # first run sees two arrivals, then stops
    for f in files[:2]:
        os.rename(f, os.path.join(live, os.path.basename(f)))
    job(spark, root, wh=wh, max_files_per_trigger=1)
    # the restart resumes from the checkpoint with the remaining arrivals
    for f in files[2:]:
        os.rename(f, os.path.join(live, os.path.basename(f)))
    result = job(spark, root, wh=wh, max_files_per_trigger=1)
    for t in ("dine_orders", "order_lines", "menu_prices", "request_log"):
        link = os.path.join(root, f"{t}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(small, f"{t}.parquet"), link)
    with open(os.path.join(SQL_DIR, f"{sql_name}.sql")) as fh:
        return compare(result, fh.read(), root)


def test_request_windows_stream_restarts_exactly(spark, small):
    problem = _staged_run(spark, small, "request_log", "received_at", S.stream_request_windows, "stream_request_windows")
    assert problem is None, problem


def test_request_windows_are_batch_independent(spark, small):
    one = S.stream_request_windows(spark, small)
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    live = os.path.join(root, "request_log.parquet")
    os.makedirs(live)
    _split_by_arrival(os.path.join(small, "request_log.parquet"), live, "received_at", 7)
    many = S.stream_request_windows(spark, root, max_files_per_trigger=1)
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in many.collect())


def test_tables_given_as_uris_and_new_checkpoints(spark, small):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    for table, order in (("dine_orders", "loaded_at"), ("request_log", "received_at")):
        live = os.path.join(root, f"{table}.parquet")
        os.makedirs(live)
        _split_by_arrival(os.path.join(small, f"{table}.parquet"), live, order, 2)
        os.rename(os.path.join(live, "part-001.parquet"), os.path.join(root, f"{table}-later"))
    whole = {
        "dine_orders": Counter(tuple(r) for r in S.stream_order_upsert(spark, small).collect()),
        "request_log": Counter(tuple(r) for r in S.stream_request_windows(spark, small).collect()),
    }
    for table, job in (("dine_orders", S.stream_order_upsert), ("request_log", S.stream_request_windows)):
        wh = Warehouse.scratch(spark, prefix="tidemark_stream")
        assert 0 < job(spark, f"file://{root}", wh=wh).count() < sum(whole[table].values())
        os.rename(os.path.join(root, f"{table}-later"), os.path.join(root, f"{table}.parquet", "part-001.parquet"))
        os.rename(wh.location.removeprefix("file:") + "/_checkpoints", os.path.join(root, f"{table}-old-checkpoints"))
        assert Counter(tuple(r) for r in job(spark, f"file://{root}", wh=wh).collect()) == whole[table]
