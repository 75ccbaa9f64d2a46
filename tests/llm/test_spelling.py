"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.llm import spelling
from tidemark.llm.spelling import one_letter_apart, spelling_variants


def edits(a: str, b: str) -> int:
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def expected(texts: list[str | None], ratio: int) -> dict[str, tuple]:
    counts = Counter(w.lower() if w.isascii() else w for text in texts for w in spelling.RUN.findall(text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {a: sorted((b for b in words if abs(len(a) - len(b)) < 2 and edits(a, b) == 1), key=lambda b: (-words[b], b)) for a in words}
    forms = {a: b[0] for a, b in near.items() if b and words[b[0]] >= ratio * words[a]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), words[forms[w]] if w in forms else None) for w, n in words.items()}


def by_word(rows) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("shard_words", [20_000, 40])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    rng = random.Random(7)
    stems = ["".join(rng.choices("abénst", k=rng.randint(6, 10))) for _ in range(12)]
    words = []
    for _ in range(400):
        word = list(rng.choice(stems))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choices("abénst", k=rng.randint(0, 1))
        words += ["".join(word)] * rng.choice([1, 2, 2, 3, 25, 300])
    words += ["zimmermann"] * 400 + ["zimmermanm"] * 30 + ["zimmernanm"] * 2  # forms lead from the last to the first
    long_ = "ab" * 400
    texts = [" ".join(words), None, "", "123 -- !", f"{long_} {long_} {long_}x {long_}x", "Strasse STRASSE strassen"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = by_word(spelling_variants(docs, ratio=10).collect())
    want = expected(texts, 10)
    assert got == want
    assert any(form for form, *_ in want.values()) and any(root != form for form, root, *_ in want.values() if form)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []


def test_one_letter_apart():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(2))
        assert one_letter_apart(a.encode(), b.encode()) == (edits(a, b) == 1), (a, b)
