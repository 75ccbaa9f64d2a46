"""Removing passages of words that a document with a smaller id already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import DOC, RUNS, repeated_spans, runs, stretches
from tidemark.llm.shared import map_arrays, map_rows, stored, text_bytes
from tidemark.llm.windows import WindowHashes

# A difference cover: every number modulo PERIOD is the difference of two of these. So for
# any two positions there is a shift of less than PERIOD that takes both onto the cover.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
GRAM = 8


def word_numbers(text: bytes) -> np.ndarray:
    """A random number for each word of a text, the same for equal words."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def anchors(numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover and the hashes of the short windows there.

    Short windows are so long that any stretch of ``length`` words holds, for each shift
    of less than PERIOD, one that starts there.
    """
    hashes = WindowHashes(numbers).all(length - PERIOD + 1)
    starts = np.add.outer(np.arange(0, len(hashes), PERIOD), COVER).ravel()
    starts = starts[starts < len(hashes)]
    return starts, hashes[starts]


def near_anchors(starts: np.ndarray, windows: int, length: int) -> np.ndarray:
    """First and last of each stretch of the long windows that hold a short one at ``starts``."""
    if not len(starts):
        return np.empty((0, 2), dtype=np.int64)
    first, last = np.maximum(starts - PERIOD + 1, 0), np.minimum(starts, windows - 1)
    gap = np.flatnonzero(first[1:] > last[:-1] + 1)
    return np.stack([first[np.append(0, gap + 1)], last[np.append(gap, len(last) - 1)]], axis=1)


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs``.

    A word is removed if it lies in a window of ``length`` words that also starts in a
    document with a smaller doc_id. ``kept`` has the other words, joined by one blank.

    First, short windows at cover positions are hashed. Any two equal windows of
    ``length`` words hold equal short ones at the same distance from their starts. So
    only windows around short ones that several documents have are compared in full,
    each with the smallest doc_id that has it. A hash's smallest id is an aggregate joined
    back, so that a passage in very many documents is no task of its own.

    Null and empty texts have no words. A null doc_id is neither smaller nor larger than
    another: such rows are returned whole and match nothing. Rows that share a doc_id
    don't match each other. An empty table gives no rows.
    """
    if length < PERIOD:
        raise ValueError(f"passages must have at least {PERIOD} words")
    data = text_bytes()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(data).alias("mark"), data.alias("text"))
    known = texts.where("id is not null")

    def short(id_: int, text: bytes) -> tuple | None:
        numbers = word_numbers(text)
        if len(numbers) >= length:
            hashes = np.unique(anchors(numbers, length)[1])
            return hashes.view(np.int64), np.full(len(hashes), id_)

    def file(id_: int, mark: int, text: bytes, shared: list[int]) -> tuple | None:
        numbers = word_numbers(text)
        if len(numbers) < length:
            return None
        starts, hashes = anchors(numbers, length)
        hit = np.sort(starts[np.isin(hashes.view(np.int64), np.array(shared, dtype=np.int64))])
        found = []
        for first, last in near_anchors(hit, len(numbers) - length + 1, length).tolist():
            grams, names, at, count = runs(numbers[first : last + length], length, GRAM)
            found.append((grams, names, at + first, count, np.full(len(at), id_), np.full(len(at), mark)))
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else None

    def cut(id_: int | None, text: bytes, spans: list[dict] | None) -> Iterator[tuple]:
        words = text.split()
        kept, at = [], 0
        for start, end in stretches(spans):
            kept += words[at:start]
            at = end
        kept += words[at:]
        yield id_, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")

    marks = stored(map_arrays(known.select("id", "text"), short, "hash long, id long"), "anchors")
    several = marks.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = marks.join(several.select("hash"), "hash").groupBy("id").agg(F.collect_list("hash").alias("shared"))
    filed = stored(map_arrays(known.join(shared, "id").select("id", "mark", "text", "shared"), file, RUNS), "passage-runs")
    spans = repeated_spans(known, filed, length, word_numbers, lambda numbers: numbers, later_only=True)
    removed = spans.groupBy(*DOC).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return map_rows(
        texts.join(removed, DOC, "left").select("id", "text", "spans"),
        cut,
        "doc_id long, n_words long, n_removed long, kept string",
    )
