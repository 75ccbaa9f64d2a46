"""Lines similar to an earlier one, against brute force on made-up documents."""

from __future__ import annotations

import random

from tidemark.llm import similar_lines
from tidemark.llm.shared import noting_folders, stored
from tidemark.llm.similar_lines import repeated_lines, without_lines


def made_up_documents() -> list[tuple]:
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 3, 4, 5, 9, 20, 45]))] for _ in range(60)]
    docs = []
    for i in range(50):
        lines = []
        for _ in range(rng.randrange(8)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(4)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(rng.choice([" ", "\t", "  "]).join(line))
        docs.append((i, "\n".join(lines), [1], "x"))
    docs += [(100, None, [1], "x"), (101, "", [1], "x"), (102, "\n \n\n", [1], "x"), (103, docs[3][1], [1], "x"), (None, "a b c d e f\na b c d e f", [1], "x")]
    return docs


def test_similar_lines_equal_brute_force(spark):
    rows = made_up_documents()
    expected, seen = {}, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        lines, removed = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            own = set(line.split())
            if own:
                if any(5 * len(own & other) >= 4 * len(own | other) for other in seen):
                    removed.append(i)
                seen.append(own)
        expected[doc_id] = (len(lines), removed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed array<int>, token string")
    result = repeated_lines(docs)
    found = {r.doc_id: (r.n_lines, r.removed) for r in result.collect()}
    assert found == expected
    assert sum(len(removed) for _, removed in expected.values()) > 50
    texts = {r.doc_id: r.text for r in without_lines(docs, result).collect()}
    for doc_id, text, *_ in rows:
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in expected[doc_id][1])
        assert texts[doc_id] == kept


def test_long_lines_are_compared_only_if_nearly_similar(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(600)]
    lines = [rng.sample(words, rng.choice([70, 80, 130, 160, 200, 220])) for _ in range(80)]
    for line in lines[:40]:
        changed = line[rng.randrange(len(line) // 8) :]
        for i in rng.sample(range(len(changed)), len(line) // rng.choice([9, 12, 20])):
            changed[i] = rng.choice(words)
        lines.append(changed)
    sets = [set(line) for line in lines]
    similar = [any(5 * len(own & other) >= 4 * len(own | other) for other in sets[:i]) for i, own in enumerate(sets)]
    assert 10 < sum(similar) < 40

    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    folders: list[str] = []
    with noting_folders(folders):
        found = {r.doc_id: r.n_removed for r in repeated_lines(docs).collect()}
    assert found == {i: int(gone) for i, gone in enumerate(similar)}
    pairs = [spark.read.parquet(folder).count() for folder in folders if "/line-pairs-" in folder]
    assert sum(pairs) < 150


def test_texts_are_not_shuffled_to_compare_few_lines(spark, monkeypatch, capsys):
    plans = {}

    def noting_plans(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return stored(df, name)

    monkeypatch.setattr(similar_lines, "stored", noting_plans)
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, removed array<int>, token string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated_lines(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans["line-words"]
    assert "SortMergeJoin" not in plans["line-words"]


def test_no_documents(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
