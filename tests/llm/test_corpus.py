"""Token files, piece counts, mixing, quality, benchmark passages and url rules, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tidemark.llm.decontamination import find_passages, tile
from tidemark.llm.mixing import mix, share_out
from tidemark.llm.quality import judged, learn_accuracies
from tidemark.llm.token_counts import PieceCounter, counter_of_model, token_counts
from tidemark.llm.token_files import Encoder, crc32_of_ids, read_token_files, write_token_files
from tidemark.llm.url_rules import mine_rules, url_verdicts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " \n\t", "Don't STOP's 'S it’s x--y", "é Éa e\u0301x a \u0301b", "<|endoftext|>a <|endoftext|>", "ΑΣ ΑΣ. İstanbul ß ÿ µ ª º × ÷ ¼²",
    "a b\u0085c d\x1ce\x1ff", "1234 5,6 ½", "日本語 テスト", "\x00\x01 a\x7fb", "👩‍👩‍👧 🇩🇪", "ﬁ Å \u212b", "word " * 3000, "x" * 5000,
]


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(tokenizers, name):
    path = os.path.join(tokenizers, name)
    whole, own = Tokenizer.from_file(path), Encoder(path)
    for text in ODD_TEXTS[1:]:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own(text.encode()), own.kind).tolist() == expected, text


def test_token_files_round_trip(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i * 7 % 15, text, "x") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    folder = write_token_files(docs, path, end_id=1)
    found = {r.doc_id: r for r in read_token_files(spark, folder, crc32_of_ids, "crc long").collect()}
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found
    repeated = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    places = read_token_files(spark, write_token_files(repeated, path), crc32_of_ids, "crc long").collect()
    assert sorted((r.doc_id or 0, r.start, r.n_tokens) for r in places) == [(0, 0, 2), (1, 2, 2), (1, 4, 2)]
    assert read_token_files(spark, write_token_files(docs.limit(0), path), crc32_of_ids, "crc long").count() == 0


def test_piece_counts_equal_the_greedy_model(spark, tokenizers):
    rng = random.Random(8)
    vocabulary = {"".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(40)}
    for start, inner in (("", ""), ("_", ""), ("", "##")):
        pieces = [*vocabulary, *(f"_{p}" for p in sorted(vocabulary)[::2]), *(f"##{p}" for p in sorted(vocabulary)[::3])]
        pieces = pieces if inner else [p for p in pieces if "#" not in p]
        model = models.WordPiece({p: i for i, p in enumerate(["?", *dict.fromkeys(pieces)])}, unk_token="?", continuing_subword_prefix=inner, max_input_chars_per_word=10**6)
        own = PieceCounter(pieces, start=start, inner=inner)
        for _ in range(2000):
            word = "".join(rng.choices("abcd", weights=[9, 9, 9, 1], k=rng.randrange(1, 25)))
            assert own[word.encode()] == len(model.tokenize(start + word)), word
    counter = counter_of_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "a b", 1)], "doc_id long, text string, n_words int")
    for row in token_counts(docs, lambda: counter).collect():
        words = WORDS.findall((ODD_TEXTS[row.doc_id] if row.doc_id is not None else "a b") or "")
        assert row.n_words == len(words) <= row.n_tokens


def test_unknown_characters_count_as_their_bytes(tokenizers):
    rng = random.Random(13)
    vocabulary = {"".join(rng.choices("abcé", k=rng.randrange(2, 6))) for _ in range(60)} | {"a", "b"}

    def greedy(word: str) -> int:
        number = 0
        while word:
            fitting = max((len(p) for p in vocabulary if word.startswith(p)), default=0)
            number += 1 if fitting else len(word[0].encode())
            word = word[fitting or 1 :]
        return number

    own = PieceCounter(vocabulary, by_bytes=True)
    for _ in range(2000):
        word = "".join(rng.choices("abcé日", weights=[9, 9, 9, 3, 1], k=rng.randrange(1, 25)))
        assert own[word.encode()] == greedy(word), word
    counter = counter_of_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert counter["a\u0378b".encode()] == 4  # "▁a", two bytes, "b"


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * int(rng.paretovariate(1) * 10 % 900), 1) for i in range(3000)]
    rows += [(5000 + i, "small", "w " * 10, 1) for i in range(3)] + [(6000, "empty", None, 1), (None, "b", "w", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    found = mix(docs).collect()
    sizes, targets, taken, longest = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    source = {doc_id: source for doc_id, source, *_ in rows}
    for r in found:
        of = source[r.doc_id]
        assert 0 <= r.copies <= 2
        sizes[of] += r.size
        taken[of] += r.copies * r.size
        longest[of] = max(longest[of], r.size)
        targets[of] = r.target
    assert len(found) == len(rows)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for of, target in targets.items():
        assert target <= 2 * sizes[of]
        assert abs(taken[of] - target) <= longest[of]
    assert Counter(mix(docs).collect()) == Counter(found)
    assert mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_are_mixed_one_by_one_whatever_their_ids(spark, doc_id):
    from corpus_pipeline import mix_sources

    rows = [(doc_id, "ab"[i % 2], f"t{i} " * (10 + i % 50)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets = {r.source_size: r.target for r in mix(docs).select("source_size", "target").distinct().collect()}
    taken = mix_sources(spark, docs, "").collect()
    for of in "ab":
        size = sum(len(text.split()) for _, source, text in rows if source == of)
        assert abs(sum(len(r.text.split()) for r in taken if r.source == of) - targets[size]) <= 59
    assert Counter(mix_sources(spark, docs.repartition(3), "").collect()) == Counter(taken)


def test_excess_is_shared_until_no_source_is_above():
    assert share_out([100, 10, 1], [1, 1, 1], 60, 2) == [38, 20, 2]
    assert share_out([0, 0], [5, 2], 0, 2) == [0, 0]


def measures(text: str | None) -> tuple:
    words = WORDS.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(10)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 10))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    good = [prose(120) + "\n" + prose(60) for _ in range(200)]
    bad = ["### ".join(rng.choices(vocabulary, k=90)) for _ in range(20)] + [prose(90).upper() + " *%$" * 20 for _ in range(20)]
    other = [*ODD_TEXTS, "a b a b a b c a b", "one line\n\none line\none line", prose(49)]
    texts = [*good, *bad, *other]
    docs = spark.createDataFrame([(i, t, "v", [0]) for i, t in enumerate(texts)], "doc_id long, text string, votes string, windows array<int>")
    rows = {r.doc_id: r for r in judged(docs).select("row.doc_id", "row.votes", "*").drop("votes").collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        found = measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == found, text
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
    assert all(rows[i].kept for i in range(200))
    assert not any(rows[i].kept for i in range(200, len(texts)))
    assert judged(docs.limit(0)).count() == 0


def test_accuracies_of_known_rules_are_learned():
    rng = random.Random(11)
    right = [(0.95, 0.9), (0.9, 0.8), (0.85, 0.9), (0.97, 0.6)]
    patterns: Counter = Counter()
    for _ in range(40_000):
        kind = 1 if rng.random() < 0.8 else -1
        patterns[tuple(0 if rng.random() < 0.2 else kind if rng.random() < r[kind < 0] else -kind for r in right)] += 1
    share, learned = learn_accuracies(sorted(patterns.items()), rounds=300)
    assert share == pytest.approx(0.8, abs=0.03)
    for found, known in zip(learned, right, strict=True):
        assert found == pytest.approx(known, abs=0.06)


def test_tiles_are_the_longest_matches():
    passage, text = np.arange(1, 31, dtype=np.uint64), np.array([9, 9, *range(16, 31), 0, *range(1, 16), 4, 5, 6], dtype=np.uint64)
    assert sorted(tile(passage, text, 5)) == [(0, 18, 15), (15, 2, 15)]
    assert tile(passage, text[:6], 5) == [] and tile(passage[:3], text, 5) == []


def test_passages_are_found_in_any_order(spark):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [words(40) for _ in range(30)]
    benchmark = [(i, " ".join(item), 0.5) for i, item in enumerate(items)] + [(90, None, 0.0), (91, "w1 w2", 0.0), (None, " ".join(items[0]), 0.0)]
    docs = [(i, " ".join(words(200))) for i in range(50)]
    docs += [(100 + i, " ".join([*words(30), *item, *words(30)])) for i, item in enumerate(items)]
    docs += [(200, " ".join([*items[3][20:], *words(10), *items[3][:20]]).upper().replace(" ", ", "))]
    docs += [(201, " ".join(items[4][:12])), (202, None), (203, ""), (None, " ".join(items[5]))]
    found = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string, coverage double")
    ).collect()
    expected = {(100 + i, i) for i in range(30)} | {(200, 3), (None, 5), (100, None)}
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert next(r.tiles for r in found if r.doc_id == 200) == 2
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(spark.createDataFrame(docs, "doc_id long, text string"), nothing).count() == 0


def test_url_rules_listed_and_mined(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    cases = {
        "http://a.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://É.Example.com/de/x#y://z": ("É.example.com", "/de/x", "example.com/de/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://win.casino.com/page/9": ("win.casino.com", "/page/9", None, "block"),
        "http://win.other.com/page/9": ("win.other.com", "/page/9", None, "allow"),
    }
    labelled = [(f"http://{a}.casino.com/page/{i}", a == "win") for i in range(60) for a in ("win", "news")]
    labelled += [(f"http://win.shop{i % 3}.com/page/{i}", False) for i in range(60)] + [(None, True), ("http://x.y", None)]
    pages = spark.createDataFrame([(i, url, "v") for i, url in enumerate(cases)], "page_id long, url string, verdict string")
    found = url_verdicts(pages, rules, spark.createDataFrame(labelled, "url string, bad boolean")).collect()
    assert {list(cases)[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    no_labels = spark.createDataFrame([], "url string, bad boolean")
    assert url_verdicts(pages, rules, no_labels).where("verdict = 'block'").count() == 2
    assert url_verdicts(pages.limit(0), rules, no_labels).count() == 0


def test_rules_need_as_many_pages_in_large_tables(spark):
    url = F.when(F.col("id") < 20, "http://win.rare.org/").when(F.col("id") < 39, "http://win.rarer.org/").otherwise("http://news.org/")
    labelled = spark.range(40_000).select(url.alias("url"), (F.col("id") < 39).alias("bad"))
    rules, items = mine_rules(labelled)
    item = {r.token: r.item for r in items.collect()}
    assert (item["rare"],) in {tuple(r.items) for r in rules.collect()}
    assert "rarer" not in item
    assert mine_rules(labelled.where("id < 19"))[0].count() == 0


def test_mined_rules_equal_a_plain_search_over_all_token_sets(spark):
    rng = random.Random(4)
    names = "abcdefg"
    pages = [(set(rng.sample(names, rng.randint(1, 4))), rng.random()) for _ in range(400)]
    pages = [(tokens | ({"h"} if "g" in tokens else set()), chance < (0.95 if {"a", "b"} <= tokens or "h" in tokens else 0.2)) for tokens, chance in pages]
    url = lambda tokens: f"x://{'.'.join(sorted(tokens))}/"
    rules = []
    for size in range(1, 6):
        for some in map(set, combinations(names + "h", size)):
            labels = [bad for tokens, bad in pages if some <= tokens]
            if sum(labels) >= 20 and sum(labels) >= 0.8 * len(labels):
                rules.append(some)
    asked = [set(some) for size in range(1, 5) for some in combinations(names + "h", size)]
    table = spark.createDataFrame([(i, url(tokens)) for i, tokens in enumerate(asked)], "page_id long, url string")
    found = url_verdicts(table, [], spark.createDataFrame([(url(tokens), bad) for tokens, bad in pages], "url string, bad boolean"))
    want = {i for i, tokens in enumerate(asked) if any(rule <= tokens for rule in rules)}
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == want and 0 < len(want) < len(asked)


def test_many_equal_urls_of_many_tokens(spark):
    long_url = "http://" + "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    labelled = spark.createDataFrame([(long_url, True)] * 20 + [("http://news.org/", False)] * 30, "url string, bad boolean")
    rules, items = mine_rules(labelled)
    assert rules.count() == 1 and items.count() == 40


def test_tiling_of_repeated_words():
    passage, text = np.ones(100, dtype=np.uint64), np.ones(20_000, dtype=np.uint64)
    assert tile(passage, text, 5) == [(0, 0, 100)]
    mixed = np.array([1, 2] * 50 + [3] * 100, dtype=np.uint64)
    assert sum(length for *_, length in tile(mixed, np.concatenate((text, mixed[::-1])), 5)) == 199


def test_clean_texts_are_kept(spark, medium):
    """All documents labelled good that pass the base check, and those with made-up phone and card numbers."""
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    text = " ".join(f"Please call number {i} of our list, the office is open today." for i in "abcdefgh")
    numbers = spark.createDataFrame([(-1, f"{text} +49 30 1234567, 4111 1111 1111 1111, 4000 0000 0000 0002.")], docs.schema)
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = judged(docs.union(numbers), keep=["doc_id"]).where("not base_failed").select("row.doc_id", "kept")
    found = {(r.quality, r.kept) for r in rows.join(labels, "doc_id", "left").where("quality is not null or doc_id = -1").distinct().collect()}
    assert (1, False) not in found and (None, False) not in found and (0, True) not in found


def test_stages_keep_the_columns_of_documents(spark, medium, tokenizers):
    import corpus_pipeline

    docs = spark.read.parquet(f"{medium}/documents.parquet")
    extra = docs.withColumn("kept", F.lit("v")).withColumn("component_id", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, extra, medium)
        assert rest.columns == extra.columns
        assert 0 < rest.count()
        assert stage(spark, extra.limit(0), medium).count() == 0
    assert {"doc_id", "start", "n_tokens"} <= set(corpus_pipeline.run(spark, medium).columns)
