"""The prefix trie of conversations against a plain dictionary of all beginnings, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from tidemark.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(turns: list[tuple], extra: list[int] = ()) -> Counter:
    talks = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    starts = {c: tuple(x[2:] for x in sorted(talk)) for c, talk in talks.items()} | {c: () for c in extra if c not in talks}
    members = defaultdict(list)
    for c in sorted(starts):
        for depth in range(len(starts[c]) + 1):
            members[starts[c][:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    rows = Counter()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(starts[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows[ids[0], len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def test_equals_dictionary_of_beginnings(spark):
    rng = random.Random(5)
    turns = []
    for conv_id in range(300):  # a third of them start alike, and some are the same to the end
        lines = ["hello"] * (conv_id % 3 == 0) + rng.choices(["a", "bb", "ccc", "", None], k=rng.randint(1, 6))
        turns += [(conv_id, None if i == 0 else i, rng.choice(["user", None]) if i else "user", text, "x") for i, text in enumerate(lines)]
    turns += [(1000, i, "user", f"long {i}", "x") for i in range(500)] + [(None, 1, "user", "nobody's", "x")]
    rng.shuffle(turns)
    got = Counter(map(tuple, prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()))
    assert got == expected(turns)


def test_conversations_without_turns_and_repeated_turns(spark):
    turns = [(7, 1, "user", "a", None), (7, 1, "user", "a", None), (9, 2, "user", "a", None)]
    ids = spark.createDataFrame([(7,), (8,), (None,), (3,)], "conv_id long")
    got = Counter(map(tuple, prefix_trie(spark.createDataFrame(turns, SCHEMA), ids).collect()))
    assert got == expected(turns, [7, 8, 3])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_returns_messages_in_order_through_files():
    rng = random.Random(1)
    queue, numbers = SpillingQueue(most=50), [rng.randrange(200) for _ in range(3000)]
    for i, number in enumerate(numbers):
        queue.push((number, i))
    taken = [list(queue.take((number,))) for number in range(200)]
    assert [m for some in taken for m in some] == sorted((number, i) for i, number in enumerate(numbers))
