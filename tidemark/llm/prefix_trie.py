"""The trie of all beginnings of conversations, with totals of each node's subtree."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

# The key of a node: 128 bits that stand for the turns from the root to it. The root's is 0, 0.
NODE, PARENT, TOP = ["x", "y"], ["px", "py"], ["tx", "ty"]


class SpillingQueue:
    """A priority queue of tuples; when it has over ``most``, they go to a file of the task, in order."""

    def __init__(self, most: int = 200_000):
        self.most = most
        self.heap: list[tuple] = []
        self.files: list[Iterator[tuple]] = []
        self.heads: list[tuple[tuple, int]] = []  # the least message of each file

    def push(self, message: tuple) -> None:
        heappush(self.heap, message)
        if len(self.heap) > self.most:
            self.files.append(_through_file(sorted(self.heap)))
            self.heap = []
            self._advance(len(self.files) - 1)

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the least messages as long as they begin with ``key``."""
        while self.heap or self.heads:
            spilled = bool(self.heads) and (not self.heap or self.heads[0][0] < self.heap[0])
            least = self.heads[0][0] if spilled else self.heap[0]
            if least[: len(key)] != key:
                return
            if spilled:
                self._advance(heappop(self.heads)[1])
            else:
                heappop(self.heap)
            yield least

    def _advance(self, file: int) -> None:
        message = next(self.files[file], None)
        if message is not None:
            heappush(self.heads, (message, file))


def _through_file(messages: list[tuple], block: int = 1000) -> Iterator[tuple]:
    """The messages, read again in blocks from a file that is gone when it is closed."""
    file = tempfile.TemporaryFile()
    blocks = range(0, len(messages), block)
    for at in blocks:
        pickle.dump(messages[at : at + block], file)
    file.seek(0)
    return (message for _ in blocks for message in pickle.load(file))


def running(rows: DataFrame, order: list[str], values: dict[str, Column], total: Callable, add: Callable) -> DataFrame:
    """``rows`` with each of ``values`` summed up over the conversation's rows up to this one.

    Rows lie in ranges of conversation and turn (column ``part``), so a long conversation
    is summed up in many tasks; ``add`` puts the sum of earlier ranges on top.
    """
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("conv_id", "part").agg(*(total(value).alias(name) for name, value in values.items()))
    before = ranges.select("conv_id", "part", *(F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in values))
    summed = rows.withColumns({name: total(value).over(within) for name, value in values.items()})
    return summed.join(before, ["conv_id", "part"]).select(
        *rows.columns, *(add(F.col(name), F.col(f"{name}_before")).alias(name) for name in values)
    )


def paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, x, y, px, py, chars`` for each turn: the node it leads to and that node's parent."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.length(text).alias("chars"),
    )
    order = ["turn", "a", "b"]
    ranges = stored(marked, "turns").repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id())
    placed = running(stored(ranges, "turn-ranges"), order, {"depth": F.lit(1)}, F.sum, Column.__add__)
    placed = stored(placed.select("conv_id", "part", "depth", "a", "b", "chars"), "placed")
    own = {"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "depth", "a")}
    keyed = running(placed, ["depth"], own, F.bit_xor, Column.bitwiseXOR)
    parent = (F.col(key).bitwiseXOR(own[key]).alias(f"p{key}") for key in NODE)
    return keyed.select("conv_id", "depth", *NODE, *parent, "chars")


def digests(ends: DataFrame) -> DataFrame:
    """``x, y, n_ends, ends_sha256`` of each node at which conversations end (``ends``: ``x, y, conv_id``).

    The digest is of the ids in ascending order, as decimal numbers joined by commas. Ids
    are joined in ranges first, so that a node where very many conversations end becomes
    a few long texts, which one task reads in turn.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        key, ids = None, []
        for batch in batches:
            for x, y, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (x, y) or len(ids) >= 50_000:
                    if ids:
                        rows.append((*key, ids[0], len(ids), ",".join(map(str, ids))))
                    key, ids = (x, y), []
                ids.append(conv_id)
            if rows:
                yield to_batch(rows, ["x", "y", "first", "n", "ids"])
                rows = []
        if ids:
            yield to_batch([(*key, ids[0], len(ids), ",".join(map(str, ids)))], ["x", "y", "first", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        key, n_ends, sha = None, 0, hashlib.sha256()
        for batch in batches:
            for x, y, _, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == (x, y):
                    sha.update(b",")
                else:
                    if key:
                        rows.append((*key, n_ends, sha.hexdigest()))
                    key, n_ends, sha = (x, y), 0, hashlib.sha256()
                sha.update(ids.encode())
                n_ends += n
            if rows:
                yield to_batch(rows, ["x", "y", "n_ends", "ends_sha256"])
                rows = []
        if key:
            yield to_batch([(*key, n_ends, sha.hexdigest())], ["x", "y", "n_ends", "ends_sha256"])

    def to_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=names)

    in_ranges = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = in_ranges.mapInArrow(join_ids, "x long, y long, first long, n long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "x long, y long, n_ends long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, shard: list[str]) -> DataFrame:
    """Add up ``n_children, n_leaves, saved`` of ``nodes`` over their subtrees.

    Nodes of a shard (equal in the columns ``shard``; without any, all are one) are sorted
    from the deepest level up. Each takes the totals that its children have sent forward
    to it, and sends its own to its parent, unless it is ``top`` of its shard.
    """

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            column = {name: batch.column(name).to_pylist() for name in ("depth", *NODE, *PARENT, "top", "n_children", "n_leaves", "saved")}
            totals = []
            for depth, x, y, px, py, top, children, leaves, saved in zip(*column.values(), strict=True):
                for *_, more_leaves, more_saved in queue.take((-depth, x, y)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                if not top:
                    queue.push((1 - depth, px, py, leaves, saved))
                totals.append((children, leaves, saved))
            summed = dict(zip(("n_children", "n_leaves", "saved"), zip(*totals, strict=True), strict=True)) if totals else {}
            yield pa.RecordBatch.from_arrays(
                [pa.array(summed[name], pa.int64()) if name in summed else batch.column(name) for name in batch.schema.names],
                names=batch.schema.names,
            )

    dealt = nodes.repartition(*shard) if shard else nodes.repartition(1)
    return dealt.sortWithinPartitions(F.desc("depth"), *NODE).mapInArrow(forward, nodes.schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations in ``turns`` (``conv_id, turn, role, text``), one row for each node.

    A node at depth d stands for the first d turns (role and text) that some conversation
    starts with; the root has depth 0. Its members are all conversations that start so.
    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    members; ``n_children``; ``n_leaves``, childless nodes in the subtree; ``saved``, the
    characters that the subtree saves by holding each turn once: for each node the length
    of its last text times the members after the first; ``ends_sha256``, a digest of the
    ids of the conversations that end here, which tells whether they are the same.

    Totals are passed up by time-forward processing. Subtrees of no more conversations
    than the square root of the number of turns are shards, each added up in one task.
    The nodes above them, as few as that root, then add up what the tops of shards send.

    Turns are ordered by ``turn``, null first, and those of equal number by hashes of
    their role and text; a null role or text is empty. ``conversations`` (``conv_id``)
    adds conversations without a turn, which are members of the root. Rows without a
    conv_id belong to no conversation. Repeated turns are turns of their own. Without a
    conversation there are no rows.
    """
    steps = stored(paths(turns), "paths")
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = ids.join(last, "conv_id", "full").select("conv_id", *(F.coalesce(key, F.lit(0)).alias(key) for key in NODE))
    last = stored(last, "ends")
    same = (F.min(c).alias(c) for c in ("conv_id", "depth", *PARENT, "chars"))
    below = steps.groupBy(*NODE).agg(*same, F.count("*").alias("n_convs"))
    zeros = {c: F.lit(0).cast("long").alias(c) for c in ("depth", *NODE, *PARENT, "chars")}
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select("*", *zeros.values())
    nodes = below.unionByName(root).join(digests(last), NODE, "left")
    nodes = stored(
        nodes.select(
            *NODE, *PARENT, "conv_id", "depth", "n_convs",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
            F.lit(0).cast("long").alias("n_children"),
            (F.coalesce("n_ends", F.lit(0)) == F.col("n_convs")).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ),
        "nodes",
    )
    large = (F.col("depth") == 0) | (F.col("n_convs") > isqrt(steps.count()))
    tops = steps.join(nodes.where(large).select(*NODE), NODE, "left_anti").groupBy("conv_id").agg(F.min_by(F.struct(*NODE), "depth").alias("t"))
    tops = tops.select("conv_id", F.col("t.x").alias("tx"), F.col("t.y").alias("ty"))
    small = nodes.where(~large).join(tops, "conv_id").withColumn("top", (F.col("x") == F.col("tx")) & (F.col("y") == F.col("ty")))
    shards = stored(subtree_totals(small, TOP), "shards")
    sent = shards.where("top").groupBy(*PARENT).agg(F.count("*").alias("a"), F.sum("n_leaves").alias("b"), F.sum("saved").alias("c"))
    sent = sent.select(F.col("px").alias("x"), F.col("py").alias("y"), "a", "b", "c")
    own = dict(zip(("n_children", "n_leaves", "saved"), "abc", strict=True))
    crown = nodes.where(large).join(sent, NODE, "left").withColumns({total: F.col(total) + F.coalesce(more, F.lit(0)) for total, more in own.items()})
    crown = subtree_totals(crown.drop("a", "b", "c").withColumn("top", F.col("depth") == 0), [])
    summed = shards.select(crown.columns).union(crown)
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    found = summed.join(parents, PARENT, "left")
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return found.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")
