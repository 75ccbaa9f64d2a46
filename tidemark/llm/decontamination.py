"""Finding benchmark passages in documents by greedy string tiling."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import map_rows
from tidemark.llm.windows import WindowHashes

TOKEN = re.compile(r"\w+")
# Bytes of benchmark text that are sent to every task at once.
BLOCK_BYTES = 8_000_000


def tile(passage: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(passage start, text start, length)`` of each tile.

    Again and again the longest matches between tokens that no tile holds yet become
    tiles, down to ``least`` tokens. If there is a match of some length there is one of
    each lesser length, so the longest is found by halving, comparing running hashes.
    """
    free_passage, free_text = np.ones(len(passage), dtype=bool), np.ones(len(text), dtype=bool)
    tiles: list[tuple[int, int, int]] = []

    def free_windows(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Starts and hashes of the windows in the passage and in the text that no tile touches."""
        found = []
        for tokens, free in ((passage, free_passage), (text, free_text)):
            taken = np.concatenate(([0], np.cumsum(~free)))
            at = np.flatnonzero(taken[length:] == taken[:-length]) if len(tokens) >= length else np.array([], dtype=int)
            found.append((at, WindowHashes(tokens).all(length)[at]))
        return found

    def meet(length: int) -> bool:
        (_, left), (_, right) = free_windows(length)
        return bool(np.isin(left, right).any())

    def mark(length: int) -> None:
        """Make tiles of the matches, each at the first place that is still free."""
        (of_passage, left), (of_text, right) = free_windows(length)
        shared = np.isin(right, left)
        places = defaultdict(deque)
        for at, window in zip(of_text[shared].tolist(), right[shared].tolist(), strict=True):
            places[window].append(at)
        for p, window in zip(of_passage.tolist(), left.tolist(), strict=True):
            waiting = places.get(window)
            while waiting and free_passage[p : p + length].all():
                t = waiting.popleft()  # a place is used up here, or was taken by another tile
                if free_text[t : t + length].all() and np.array_equal(passage[p : p + length], text[t : t + length]):
                    free_passage[p : p + length] = free_text[t : t + length] = False
                    tiles.append((p, t, length))

    most = min(len(passage), len(text))
    while most >= least and meet(least):
        low, high = least, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if meet(middle) else (low, middle - 1)
        mark(low)
        most = low - 1  # all matches of this length are tiles now, or overlap one
    return tiles


class Passages:
    """Benchmark items, with an index of their windows of ``least`` words."""

    def __init__(self, items: list[tuple[int, str]], least: int, coverage: float):
        self.least, self.coverage = least, coverage
        words = [(item_id, TOKEN.findall((text or "").lower())) for item_id, text in items]
        rng = np.random.default_rng(42)
        distinct = sorted({w for _, found in words for w in found})
        numbers = rng.integers(1, 1 << 63, size=len(distinct), dtype=np.uint64)
        self.numbers = dict(zip(distinct, numbers.tolist(), strict=True))
        self.items = [(item_id, self.encode(found)) for item_id, found in words if len(found) >= least]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, tokens) in enumerate(self.items):
            for at, mark in enumerate(WindowHashes(tokens).all(least).tolist()):
                self.places[mark].append((i, at))
        self.seeds = np.array(sorted(self.places), dtype=np.uint64)

    def encode(self, words: list[str]) -> np.ndarray:
        """Numbers of the words; 0 for those that no item has."""
        return np.fromiter((self.numbers.get(w, 0) for w in words), dtype=np.uint64, count=len(words))

    def __call__(self, doc_id: int | None, text: str | None) -> Iterator[tuple]:
        tokens = self.encode(TOKEN.findall((text or "").lower()))
        marks = WindowHashes(tokens).all(self.least)
        if not len(self.seeds) or not len(marks):
            return
        near = self.seeds[np.minimum(np.searchsorted(self.seeds, marks), len(self.seeds) - 1)]
        hits = np.flatnonzero(near == marks)
        covered: dict[int, set[int]] = defaultdict(set)
        for mark in set(marks[hits].tolist()):
            for item, at in self.places[mark]:
                covered[item].update(range(at, at + self.least))
        if not covered:
            return
        close = np.zeros(len(tokens) + 1, dtype=np.int64)  # only words in shared windows can be in a tile
        np.add.at(close, hits, 1)
        np.add.at(close, hits + self.least, -1)
        near_text = np.where(np.cumsum(close[:-1]) > 0, tokens, np.uint64(0))
        keep = (near_text != 0) | np.concatenate(([False], near_text[:-1] != 0))
        for item, places in covered.items():
            item_id, passage = self.items[item]
            if len(places) >= self.coverage * len(passage):
                tiles = tile(passage, near_text[keep], self.least)
                share = sum(length for _, _, length in tiles) / len(passage)
                if share >= self.coverage:
                    yield doc_id, item_id, share, len(tiles)


def find_passages(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.6) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each benchmark item that a document holds.

    A document holds an item if tiles of at least ``least`` words cover ``coverage`` of
    the item's words; the tiles may stand in any order and apart. Case and punctuation
    don't count. Documents that share no window of ``least`` words with an item are
    passed over at once.

    The benchmark is dealt into blocks of bounded size; the documents are read once for
    each block, which goes to every task. Null and empty texts hold nothing, and items
    of fewer than ``least`` words are held by nothing. Null ids are returned as they
    are, repeated rows each for themselves. Without documents or items there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passages = spark.sparkContext.broadcast(Passages([tuple(row) for row in chosen], least, coverage))
        found.append(map_rows(texts, _finder(passages), "doc_id long, item_id long, coverage double, tiles int"))
    return reduce(DataFrame.unionAll, found)


def _finder(passages):
    def of_row(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        return passages.value(doc_id, text)

    return of_row
