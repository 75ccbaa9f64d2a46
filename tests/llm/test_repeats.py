"""Repeated passages, repeated bytes and near-duplicates against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import repeats
from tidemark.llm.repeated_bytes import without_repeated_bytes
from tidemark.llm.repeated_passages import COVER, PERIOD, without_repeated_passages
from tidemark.llm.simhash import close_pairs, near_duplicate_groups

SCHEMA = "doc_id long, text string, hash string, left long"  # the last two clash with names used inside
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int) -> list[tuple]:
    """Made-up documents: random words, copies, shared passages at random places, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 70, 120, 300)]
    out = []
    for i in range(60):
        body = words(rng.choice([0, 3, 40, 90, 200]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage, at = rng.choice(passages), rng.randrange(len(body) + 1)
            cut = rng.randrange(0, 20)
            body[at:at] = passage[cut:] if rng.random() < 0.4 else passage
        out.append(rng.choice([" ", "\n", " \t"]).join(body))
    out += [out[5], out[5], out[20], "a " * 700, "a " * 650, "ab" * 500, "", None, "x" * 399, "x" * 400, "x" * 401, "  y"]
    ids = list(range(len(out)))
    rng.shuffle(ids)
    return [(doc_id, text, "h", 1) for doc_id, text in zip(ids, out, strict=True)]


def repeating_texts(seed: int) -> list[tuple]:
    """Made-up documents that repeat a passage of an earlier one, with the same words between."""
    rng = random.Random(seed)
    out = []
    for i in range(12):
        passage, between = ([f"r{rng.randrange(10_000)}" for _ in range(n)] for n in (60, 15 * (i % 3)))
        out += [(1000 + i, " ".join(passage), "h", 1), (2000 + i, " ".join((passage + between) * 20), "h", 1)]
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(("seed", "together"), [(1, 1000), (2, 1)])
def test_repeated_passages_equal_brute_force(spark, seed, together, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = texts(seed) + repeating_texts(seed)
    words = {doc_id: WORDS.findall(text or "") for doc_id, text, *_ in rows}
    first: dict[tuple, int] = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][i : i + 50]), doc_id)
    expected = {}
    for doc_id, found in words.items():
        gone = {i + k for i in range(len(found) - 49) if first[tuple(found[i : i + 50])] < doc_id for k in range(50)}
        expected[doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    result = without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in result} == expected
    assert any(gone for _, gone, _ in expected.values())


@pytest.mark.parametrize("together", [1000, 1])
def test_repeated_bytes_equal_brute_force(spark, together, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = texts(3)
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    count: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - 399):
            count[text[i : i + 400]] = count.get(text[i : i + 400], 0) + 1
    expected = {}
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if count[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected[doc_id] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    result = without_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in result} == expected
    assert sum(gone > 0 for _, gone, *_ in expected.values()) > 5


def test_long_texts_are_filed_in_pieces(monkeypatch):
    numbers = np.random.default_rng(6).integers(0, 1 << 63, 5000, dtype=np.uint64)
    monkeypatch.setattr(repeats, "PIECE", 700)
    _, _, starts, counts = repeats.runs(numbers, 400, 64)
    assert [s for at, n in zip(starts, counts, strict=True) for s in range(at, at + n)] == list(range(len(numbers) - 399))


def test_rows_without_ids_and_repeated_rows(spark):
    passage = " ".join(f"p{i}" for i in range(120))
    rows = [(None, passage), (None, passage), (1, passage), (1, passage), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    by_words = {(r.doc_id, r.n_removed) for r in without_repeated_passages(docs).collect()}
    assert by_words == {(None, 0), (1, 0), (2, 0)}
    by_bytes = without_repeated_bytes(docs).collect()
    assert sorted(r.n_removed for r in by_bytes) == [0, *[len(passage)] * 4]
    assert without_repeated_passages(docs.limit(0)).count() == 0
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def simhash(text: str | None) -> int:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(marks: dict) -> dict:
    """Smallest key that each key reaches over marks at most three bits apart."""
    reach = {}
    for start in sorted(marks):
        if start not in reach:
            todo = [start]
            while todo:
                at = todo.pop()
                if at not in reach:
                    reach[at] = start
                    todo += [k for k in marks if k not in reach and (marks[k] ^ marks[at]).bit_count() <= 3]
    return reach


def test_near_duplicates_equal_brute_force(spark):
    rows = texts(4)
    long_text = " ".join(f"Word{i % 500}" for i in range(3000))
    rows += [(1000 + i, long_text.replace(f"Word{i} ", f"new{i} ", 1), "h", 1) for i in range(25)]
    marks = {doc_id: simhash(text) for doc_id, text, *_ in rows}
    result = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in result} == marks
    assert {r.doc_id: r.component_id for r in result} == components(marks)
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    from tidemark.llm import simhash as module

    monkeypatch.setattr(module, "CHUNK", 16)
    rng = random.Random(5)
    centres = [rng.getrandbits(63) for _ in range(4)]
    marks = {c ^ sum(1 << b for b in rng.sample(range(20), rng.randrange(5))) for c in centres for _ in range(80)}
    links = close_pairs(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), 3, 6).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    joined = {m: m for m in marks}

    def root(m):
        return m if joined[m] == m else root(joined[m])

    for a, b in links:
        joined[max(root(a), root(b))] = min(root(a), root(b))
    assert {m: root(m) for m in marks} == components({m: m for m in marks})
