"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import DOC, RUNS, repeated_spans, runs, stretches
from tidemark.llm.shared import map_arrays, map_rows, stored, text_bytes

GRAM = 64
NO_ID = -(1 << 63)
_numbers = np.random.default_rng(42).integers(1, 1 << 64, size=256, dtype=np.uint64)


def as_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def byte_numbers(found: np.ndarray) -> np.ndarray:
    return _numbers[found]


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row of ``docs``.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same or another text; all occurrences go. ``kept`` has the
    remaining bytes, ``n_spans`` is the number of stretches removed.

    Null and empty texts have no bytes. Null doc_ids are ordinary rows, and a repeated
    row repeats its text. An empty table gives no rows.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings must have at least {2 * GRAM} bytes")
    data, doc_id = text_bytes(), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = docs.select(doc_id.alias("id"), F.xxhash64(data).alias("mark"), data.alias("text"))

    def file(id_: int, mark: int, text: bytes) -> tuple | None:
        if len(text) < length:
            return None
        found = runs(byte_numbers(as_bytes(text)), length, GRAM)
        return *found, np.full(len(found[0]), id_), np.full(len(found[0]), mark)

    def cut(id_: int, text: bytes, spans: list[dict] | None) -> Iterator[tuple]:
        kept, at, n_spans = [], 0, 0
        for start, end in stretches(spans):
            kept.append(text[at:start])
            at, n_spans = end, n_spans + 1
        rest = b"".join([*kept, text[at:]])
        yield None if id_ == NO_ID else id_, len(text), len(text) - len(rest), n_spans, rest

    filed = stored(map_arrays(texts, file, RUNS), "runs")
    spans = repeated_spans(texts, filed, length, as_bytes, byte_numbers, later_only=False)
    removed = spans.groupBy(*DOC).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return map_rows(
        texts.join(removed, DOC, "left").select("id", "text", "spans"),
        cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )
