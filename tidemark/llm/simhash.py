"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.shared import map_rows, stored, text_bytes

SEED = 42
# Fingerprints of one bucket that are compared in one go.
CHUNK = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 if it has no word.

    Letters A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    A bit is set if it is set in over half of the shingles' hashes (XXH64).
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 255):  # so many ones fit a byte
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def of_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        value = fingerprint(text, shingle)
        yield doc_id, value - (value >> 63 << 64)

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return map_rows(rows, of_row, "doc_id long, fingerprint long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, blocks: int = 6) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that can be reached over links. Fingerprints
    are cut into ``blocks`` blocks. Of two close ones at least ``blocks - distance``
    blocks are equal, so each distinct fingerprint goes into one bucket for each choice
    of so many blocks, and only those of a bucket are compared.

    Rows without a text or a word have fingerprint 0 and are linked like any other. A
    null doc_id is never a component's smallest; a group of such rows only has a null
    component. Repeated rows are in the same group. An empty table gives no rows.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(close_pairs(distinct.select("fingerprint"), distance, blocks), "close")
    labels = connected_components(links)
    grouped = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_pairs(distinct: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links ``a, b`` that join the same fingerprints as all pairs within ``distance``.

    A bucket is compared in chunks of about CHUNK fingerprints, each with each other as
    a task's row, and a comparison returns no more links than it takes to connect what
    it found close. So neither a row nor the result grows with the square of a group.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in few) for few in combinations(range(blocks), blocks - distance)]
    signed = [m - (m >> 63 << 64) for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(signed)))
    rows = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.i", "key.k")
    sizes = rows.groupBy("i", "k").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(sizes, ["i", "k"]).withColumn("parts", F.ceil(F.col("n") / CHUNK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    dealt = shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    chunks = (
        dealt.groupBy("i", "k", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .where(F.size("fingerprints") > 1)
    )
    return map_rows(chunks.select("fingerprints"), partial(_spanning_links, distance), "a long, b long").distinct()


def _spanning_links(distance: int, values: list[int]) -> Iterator[tuple]:
    """Links of a spanning forest of the graph that joins values within ``distance`` bits."""
    marks = np.array(sorted(values), dtype=np.int64)
    left = np.arange(len(marks))
    while len(left):
        found, edge = np.zeros(len(left), dtype=bool), [0]
        found[0] = True
        while edge:  # from each new member to the close ones that no member has reached yet
            at = edge.pop()
            near = ~found & (np.bitwise_count(marks[left] ^ marks[left[at]]) <= distance)
            for to in np.flatnonzero(near):
                yield int(marks[left[at]]), int(marks[left[to]])
                edge.append(int(to))
            found |= near
        left = left[~found]
