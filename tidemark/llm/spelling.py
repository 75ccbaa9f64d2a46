"""Grouping spelling variants: rare words that differ in one letter from a much more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

# Letters from the most to the less frequent in European texts; each of these has a count
# of its own, and all other letters share OTHERS counts.
FREQUENT = b"enaitrsoludcmh"
OTHERS = 4
GROUPS = len(FREQUENT) + OTHERS
_group = np.array([FREQUENT.find(c) if c in FREQUENT else len(FREQUENT) + c % OTHERS for c in range(256)])

SHARD_WORDS = 20_000
BUCKET = 32  # words below a trie node that are compared directly
WIDE = 64  # letters of the words that are compared as rows of an array
PAIRS = 250_000


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches put together into tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts, A-Z lower-cased, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(RUN.findall(text.as_py()))
                if len(found) > 100_000:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        words = [word.translate(_LOWER) for word in found]
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(found.values(), pa.int64())})

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row for each word: how many letters of each group it has."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * GROUPS + _group[letters], minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _key(counts: np.ndarray) -> list[bytes]:
    """The counts as bytes that sort like them; counts above 255 share a byte."""
    return [row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8)]


def _steps(values: np.ndarray, asked: np.ndarray, spent: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Children of a trie node that the queries can afford.

    ``values`` are the sorted counts of the words below the node. Yields each child's
    range of words, the queries that go there, and what they have spent by then: 1 for a
    letter more than the query has, 2 for one less, 3 for both.
    """
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    start = 0
    for end in ends.tolist():
        more = values[start] - asked
        cost = np.where(more > 0, 1, 2) * (more != 0)
        go = np.flatnonzero((np.abs(more) <= 1) & (spent & cost == 0))
        if len(go):
            yield start, end, go, spent[go] | cost[go]
        start = end


class Shard:
    """Words in the order of their letter counts, which is the order of a trie's leaves."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts, self.n = counts[order], n[order]
        self.words = [words[i] for i in order.tolist()]
        self.rank = np.argsort(np.argsort(np.array(self.words, dtype=object), kind="stable"), kind="stable")
        self.rows = _Rows(self.words)

    def near(self, queries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that differ in exactly one letter, as positions."""
        asked, rows = letter_counts(queries), _Rows(queries)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def verify() -> None:
            nonlocal size
            if held:
                of_query, of_word = (np.concatenate(x) for x in zip(*held, strict=True))
                close = rows.one_letter_apart(of_query, self.rows, of_word)
                found.append((of_query[close], of_word[close]))
            held.clear()
            size = 0

        def search(level: int, low: int, high: int, who: np.ndarray, spent: np.ndarray) -> None:
            nonlocal size
            if level < GROUPS and high - low > BUCKET:
                for start, end, go, cost in _steps(self.counts[low:high, level], asked[who, level], spent):
                    search(level + 1, low + start, low + end, who[go], cost)
                return
            for at in range(0, len(who), max(1, PAIRS // (high - low))):
                some = who[at : at + max(1, PAIRS // (high - low))]
                ends_match = (rows.head[some, None] == self.rows.head[low:high]) | (rows.tail[some, None] == self.rows.tail[low:high])
                q, w = np.nonzero(ends_match)
                held.append((some[q], w + low))
                size += len(q)
                if size > PAIRS:
                    verify()

        if self.words and queries:
            search(0, 0, len(self.words), np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64))
        verify()
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        of_query, of_word = (np.concatenate(x) for x in zip(*found, strict=True))
        return of_query, of_word


class _Rows:
    """Words as rows of bytes, from the left and from the right."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.length = np.array([len(w) for w in words], dtype=np.int64)
        short = [w if len(w) <= WIDE else b"" for w in words]
        width = max(map(len, short), default=0) + 1
        self.left = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in short), np.uint8).reshape(-1, width)
        self.right = np.frombuffer(b"".join(w.rjust(width, b"\0")[::-1] for w in short), np.uint8).reshape(-1, width)
        self.head = np.array([int.from_bytes(w[:3]) for w in words], dtype=np.int64)
        self.tail = np.array([int.from_bytes(w[-3:]) for w in words], dtype=np.int64)

    def one_letter_apart(self, mine: np.ndarray, other: _Rows, theirs: np.ndarray) -> np.ndarray:
        """Positions of pairs whose equal beginning and end leave no more than one letter."""
        a, b = self.length[mine], other.length[theirs]
        longest = np.maximum(a, b)
        fits = np.abs(a - b) <= 1
        short = np.flatnonzero(fits & (longest <= WIDE))
        x, y = mine[short], theirs[short]
        width = min(self.left.shape[1], other.left.shape[1])
        from_left = self.left[x, :width] != other.left[y, :width]
        from_right = self.right[x, :width] != other.right[y, :width]
        equal = from_left.argmax(axis=1) + from_right.argmax(axis=1)
        close = short[from_left.any(axis=1) & (equal >= longest[short] - 1)]
        long_ = [i for i in np.flatnonzero(fits & (longest > WIDE)).tolist() if one_letter_apart(self.words[mine[i]], other.words[theirs[i]])]
        return np.concatenate((close, np.array(long_, dtype=np.int64)))


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word of the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    low, high = 0, len(a)
    while low < high:  # the length of the equal beginning, by halving
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)) :] == b[low + 1 :]


def reachable(first: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shards that can hold a word near each query, as pairs of positions.

    ``first`` has the letter counts at which each shard starts, in order. They make the
    top of the trie; where a query leaves it, one shard has all that lies there.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def search(level: int, low: int, high: int, who: np.ndarray, spent: np.ndarray) -> None:
        if level == GROUPS or low == high:  # shards low-1 to high-1 have words with these counts
            found.extend((who, np.full(len(who), max(0, shard))) for shard in range(low - 1, max(high, low)))
            return
        values = first[low:high, level]
        for more, cost in ((0, 0), (1, 1), (-1, 2)):
            go = np.flatnonzero(spent & cost == 0) if cost else np.arange(len(who))
            wanted = asked[who[go], level] + more
            for count in np.flatnonzero(np.bincount(wanted[wanted >= 0])):
                here = go[wanted == count]
                start, end = np.searchsorted(values, count, "left"), np.searchsorted(values, count, "right")
                search(level + 1, low + start, low + end, who[here], spent[here] | cost)

    search(0, 0, len(first), np.arange(len(asked)), np.zeros(len(asked), dtype=np.int64))
    of_query, shards = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.divmod(np.unique(of_query * len(first) + shards), len(first))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` of each of ``words`` that has near words.

    ``words`` has distinct ``word, n``. Near words differ in exactly one letter; ``form``
    is the most frequent of them, the first one of several.

    Each word stands in a trie of its letter counts, one level for each group of letters.
    A near word has at most one letter more of one group and one less of another, so a
    search from the root may spend one of each; the words it meets are compared. The trie
    is cut into shards of about SHARD_WORDS neighbouring words, and a word is sent to the
    shards where its search leads. Only where each shard starts goes to all tasks.
    """
    spark = words.sparkSession

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _key(letter_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["word", "n", "key"])

    shards = 1 + words.count() // SHARD_WORDS
    keyed = words.select("word", "n").mapInArrow(with_key, "word string, n long, key binary")
    dealt = stored(keyed.repartitionByRange(shards, "key", "word").withColumn("part", F.spark_partition_id()), "words")
    starts = dealt.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()
    parts = np.array([row.part for row in starts])
    first = np.frombuffer(b"".join(bytes(row.key) for row in starts), np.uint8).reshape(-1, GROUPS).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, 50_000):  # a search costs little more for many words than for few
            asked = np.minimum(letter_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()]), 255)
            who, shard = reachable(first, asked)
            sent = pa.table([batch.column(0).take(pa.array(who)), pa.array(parts[shard], pa.int32())], names=["word", "part"])
            yield from sent.combine_chunks().to_batches(max_chunksize=100_000)

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        shard = Shard([w.encode("latin-1") for w in held["word"].to_pylist()], held["n"].to_numpy())
        some = (asked["word"].slice(at, 50_000).to_pylist() for at in range(0, max(1, asked.num_rows), 50_000))
        return pa.concat_tables([best_of(shard, queries) for queries in some])

    def best_of(shard: Shard, queries: list[str]) -> pa.Table:
        who, found = shard.near([w.encode("latin-1") for w in queries])
        best = np.lexsort((shard.rank[found], -shard.n[found], who))
        who, found = who[best], found[best]
        one, at, times = np.unique(who, return_index=True, return_counts=True)
        found = found[at]
        return pa.table(
            {
                "word": pa.array([queries[i] for i in one.tolist()], pa.string()),
                "n_near": pa.array(times, pa.int64()),
                "form_n": pa.array(shard.n[found], pa.int64()),
                "form": pa.array([shard.words[i].decode("latin-1") for i in found.tolist()], pa.string()),
            }
        )

    if not starts:
        return spark.createDataFrame([], "word string, n_near long, form_n long, form string")
    queries = dealt.select("word").mapInArrow(send, "word string, part int")
    met = dealt.groupBy("part").cogroup(queries.groupBy("part")).applyInArrow(search, "word string, n_near long, form_n long, form string")
    best = F.min_by(F.struct("form_n", "form"), F.struct(-F.col("form_n"), "form"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead that start at each word of ``forms`` (``word, form``).

    Each round follows twice as many forms as the one before.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word of ``docs`` with enough letters and occurrences.

    A word is a run of Latin letters, A-Z lower-cased; those of at least ``letters``
    letters that occur ``least`` times or more in all texts are compared. ``n_near`` is
    how many of them differ from the word in exactly one inserted, deleted or replaced
    letter. The most frequent of these (of several the first) is the word's ``form`` if
    it occurs ``ratio`` times as often, so that a word much rarer than its neighbour
    counts as a misspelling; otherwise ``form`` is null. ``root`` is where the forms
    lead in the end, or the word itself.

    Null and empty texts have no words; repeated rows count each time; a word may be of
    any length. Other columns don't matter. A table without words gives no rows.
    """
    if letters < 7:
        raise ValueError("words need at least 7 letters, as near ones must agree in the first or last three")
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often")
    words = stored(word_counts(docs).where((F.length("word") >= letters) & (F.col("n") >= least)), "vocabulary")
    near = stored(near_words(words), "near")
    judged = words.join(near, "word", "left").withColumn("clear", F.col("form_n") >= ratio * F.col("n"))
    formed = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(F.col("clear"), F.col(c)).alias(c) for c in ("form", "form_n")))
    formed = stored(formed, "forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
