"""Finding token strings of a given length that occur more than once, by refining buckets.

A suffix array sorts all positions by what follows them; positions that share their next
``length`` tokens then lie side by side. Bucket-pointer refinement gets there by first
putting positions with the same short gram into one bucket and then splitting buckets by
what is known of later offsets, using results again. Here

* only some positions go into the first buckets: each string of ``length`` tokens is filed
  under the one of its grams that a hash puts first, which is the same wherever the string
  occurs, so that neighbouring strings are filed as one run;
* a bucket's name is a fingerprint of its content, so that the name of a longer stretch
  follows from what is known of its later offsets, without another sort;
* buckets of one run are dropped, runs of equal surroundings are settled as a whole, and
  only what is left of the others is refined down to single strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import map_arrays, map_rows, stored
from tidemark.llm.windows import WindowHashes, mixed

# Tokens of a text that are filed at once; long texts are taken in pieces.
PIECE = 1 << 20
PLACE_BITS = 21
# Buckets of up to so many different surroundings are refined in one place, which takes
# about 100 MB at most; the strings of larger ones are grouped as rows, each of which
# moves more bytes than its share of a text.
TOGETHER = 10_000
RUNS = "gram long, name long, at long, strings long, id long, mark long"
DOC = ["id", "mark"]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from those of half as wide ones."""
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def runs(numbers: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` tokens that are filed under the same gram.

    As arrays: the gram's hash, a hash of all the tokens that the strings cover, the first
    string's start and the number of strings. A run ends with its piece of the text.
    """
    found = []
    for begin in range(0, len(numbers) - length + 1, PIECE):
        hashes = WindowHashes(numbers[begin : begin + PIECE + length - 1])
        grams = hashes.all(gram)
        order = mixed(grams) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
        order |= np.arange(len(order), dtype=np.uint64)
        chosen = sliding_minimum(order, length - gram + 1) & np.uint64((1 << PLACE_BITS) - 1)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        count = np.diff(np.append(first, len(chosen)))
        names = hashes.of(first, first + count - 1 + length)
        found.append((grams[chosen[first].astype(np.int64)].view(np.int64), names.view(np.int64), first + begin, count))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def flagged(names: list[np.ndarray], ids: list[int], settled: list[bool], later_only: bool) -> list[np.ndarray]:
    """Which of each member's strings are repeats, given the strings' names."""
    sizes = [len(n) for n in names]
    owner = np.repeat(np.array(ids), sizes)
    _, place, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    if later_only:
        low = np.full(len(count), np.iinfo(np.int64).max)
        np.minimum.at(low, place, owner)
        hit = owner > low[place]
    else:
        hit = (count[place] > 1) & ~np.repeat(np.array(settled), sizes)
    return np.split(hit, np.cumsum(sizes)[:-1])


def repeated_spans(
    texts: DataFrame,
    filed: DataFrame,
    length: int,
    tokens: Callable[[bytes], np.ndarray],
    numbers: Callable[[np.ndarray], np.ndarray],
    later_only: bool,
) -> DataFrame:
    """``id, mark, start, end`` of stretches whose strings of ``length`` tokens are repeats.

    ``texts`` has ``id, mark, text``, where ``mark`` tells texts of the same id apart, and
    ``filed`` the stored ``runs`` of each. A string is a repeat if it also starts anywhere
    else, or, with ``later_only``, if it starts in a text with a smaller id. ``tokens``
    cuts a text into an array and ``numbers`` gives the tokens' random numbers.

    However often a run occurs, one of each kind is refined. With ``later_only`` that is one
    in the text with the smallest id, and what is found holds for the run wherever else it
    occurs under that id. Buckets of many kinds are refined by grouping their strings, all
    others as a row each.
    """
    kinds = filed.groupBy("gram", "name").agg(F.count("*").alias("n"), F.min(F.struct(*DOC, "at", "strings")).alias("one"))
    crowds = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("n > 1").drop("n")
    shared = stored(kinds.join(crowds, "gram"), "shared-runs")
    several = shared.where("n > 1").select("gram", "name", F.col("one.id").alias("low"))
    whole = filed.join(several, ["gram", "name"]).where(F.col("id") > F.col("low") if later_only else F.lit(True))
    spans = whole.select(*DOC, F.col("at").alias("start"), (F.col("at") + F.col("strings") - 1 + length).alias("end"))

    open_runs = shared.where("kinds > 1").select("gram", "name", "kinds", "one.*", (F.col("n") > 1).alias("settled"))
    listed = open_runs.groupBy(*DOC).agg(F.collect_list(F.struct("gram", "name", "kinds", "settled", "at", "strings")).alias("runs"))
    kind = tokens(b"").dtype

    def with_tokens(id_: int, mark: int, text: bytes, runs_: list[dict]) -> Iterator[tuple]:
        found = tokens(text)
        for run in runs_:
            covered = found[run["at"] : run["at"] + run["strings"] - 1 + length]
            yield run["gram"], run["name"], run["kinds"], run["settled"], id_, mark, run["at"], covered.tobytes()

    def names_of(covered: bytes) -> np.ndarray:
        return WindowHashes(numbers(np.frombuffer(covered, kind))).all(length).view(np.int64)

    def refined(members: list[dict]) -> Iterator[tuple]:
        names = [names_of(m["tokens"]) for m in members]
        hits = flagged(names, [m["id"] for m in members], [m["settled"] for m in members], later_only)
        for member, hit in zip(members, hits, strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
            for start, end in edges.reshape(-1, 2).tolist():
                yield member["gram"], member["name"], member["id"], member["mark"], member["at"], start, end - 1 + length

    def strings(gram: int, name: int, settled: bool, id_: int, mark: int, at: int, covered: bytes) -> tuple:
        names = names_of(covered)
        same = (np.full(len(names), value) for value in (gram, name, settled, id_, mark, at))
        return names, np.arange(len(names)), *same

    columns = "gram long, name long, kinds long, settled boolean, id long, mark long, at long, tokens binary"
    members = stored(map_rows(texts.join(listed, DOC).select(*DOC, "text", "runs"), with_tokens, columns), "open-runs")
    small = members.where(F.col("kinds") <= TOGETHER).groupBy("gram")
    small = small.agg(F.collect_list(F.struct("gram", "name", "settled", *DOC, "at", "tokens")).alias("members")).select("members")
    large = members.where(F.col("kinds") > TOGETHER).select("gram", "name", "settled", *DOC, "at", "tokens")
    run = "gram long, name long, settled boolean, id long, mark long, at long"
    single = stored(map_arrays(large, strings, f"string long, start long, {run}"), "strings")
    known = single.groupBy("gram", "string").agg(F.count("*").alias("n"), F.min("id").alias("low")).where("n > 1")
    repeat = F.col("id") > F.col("low") if later_only else ~F.col("settled")
    place = ["gram", "name", *DOC, "at", "start"]
    alone = single.join(known, ["gram", "string"]).where(repeat).select(*place, (F.col("start") + length).alias("end"))
    found = map_rows(small, refined, "gram long, name long, id long, mark long, at long, start long, end long").union(alone)
    if later_only:
        same = ["gram", "name", "id"]
        hits = found.groupBy(*same).agg(F.collect_set(F.struct("start", "end")).alias("hits"))
        found = filed.join(hits, same).select(*DOC, "at", F.inline("hits"))
    return spans.union(found.select(*DOC, F.col("at") + F.col("start"), F.col("at") + F.col("end")))


def stretches(spans: list[dict] | None) -> Iterator[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    last = None
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if last is None or start > last[1]:
            if last:
                yield last
            last = (start, end)
        else:
            last = (last[0], max(last[1], end))
    if last:
        yield last
