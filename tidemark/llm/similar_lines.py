"""Removing lines that are equal or similar to an earlier one: an exact set-similarity join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

# Tokens are counted in so many groups by their hash, so the table of how common they are
# has the same size for any corpus.
GROUPS = 1 << 16
LINE = ["doc_id", "line"]
# Up to so many lines to compare are sent to all tasks (about 50 MB), so that the texts of the
# other lines aren't shuffled.
FEW = 500_000
# Lines of more tokens have sketches of twice and four times as many bits.
LONG, LONGER = 72, 144
SKETCHES = ["sketch", "half", "quarter", "quarter_of_half"]


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, text`` of every line; lines are numbered from 0."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line", "text"))


def tokens_of(text: str) -> Column:
    """Distinct words of a line."""
    line = F.col(text)
    plain = F.when(line.rlike(r"[\t\x0B\f\r]"), F.translate(line, "\t\x0b\x0c\r", "    ")).otherwise(line)
    return F.array_remove(F.array_distinct(F.split(plain, " ")), "")


def _commonness(lines: DataFrame) -> Column:
    """An array that tells for each group of tokens its place from the rarest to the most common."""
    words = lines.select(F.explode(F.split("text", " ")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(GROUPS - 1)).alias("group")).count().collect()
    place = [0] * GROUPS
    for i, row in enumerate(sorted(counts, key=lambda row: (row["count"], row.group))):
        place[row.group] = i // 2  # fits 15 bits
    return F.split(F.lit(",".join(map(str, place))), ",").cast("array<bigint>")


def sketched(lines: DataFrame, similarity: float) -> DataFrame:
    """Each line's number of tokens, a name and a sketch of its set of tokens, and its prefix.

    The prefix has the line's rarest tokens, as many as it takes for two similar lines to
    share one. The sketch has 64 bits, each telling whether an odd number of tokens fall
    on it: lines differ in at least as many tokens as sketches differ in bits. Many tokens
    fill 64 bits with noise, so long lines also have a sketch of half of their tokens, and
    longer ones of a quarter on either side; those of the other parts follow from them.
    """
    places = _commonness(lines)
    text = F.col("text")
    plain = F.when(text.rlike(r"[\t\x0B\f\r]"), F.translate(text, "\t\x0b\x0c\r", "    ")).otherwise(text)
    words = F.array_distinct(F.transform(F.split(plain, " "), lambda word: F.xxhash64(word)))
    hashed = lines.select("doc_id", "line", F.array_remove(words, F.xxhash64(F.lit(""))).alias("tokens"))
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(F.lit(63)).cast("int"))
    sketch = lambda tokens: F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(bit(t)))
    part = lambda mask, value: sketch(F.filter("tokens", lambda t: t.bitwiseAND(F.lit(mask)) == F.lit(value)))
    none = F.lit(0).cast("long")
    n = F.size("tokens")
    keyed = F.transform(
        "tokens", lambda t: F.shiftleft(F.get(places, t.bitwiseAND(F.lit(GROUPS - 1))), 48).bitwiseOR(F.shiftrightunsigned(t, 16))
    )
    marks = hashed.select(
        "doc_id", "line", n.alias("n"), sketch("tokens").alias("sketch"),
        F.when(n > LONG, part(64, 64)).otherwise(none).alias("half"),
        F.when(n > LONGER, part(192, 128)).otherwise(none).alias("quarter"),
        F.when(n > LONGER, part(192, 192)).otherwise(none).alias("quarter_of_half"),
        F.sort_array(keyed).alias("keyed"),
    )
    length = (F.col("n") - F.ceil(F.col("n") * F.lit(similarity) - F.lit(1e-9)) + 1).cast("int")
    prefix = F.transform(F.slice("keyed", F.lit(1), length), lambda t: t.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    return marks.select("doc_id", "line", "n", F.xxhash64("keyed").alias("name"), *SKETCHES, prefix.alias("prefix"))


def _differing_bits() -> Column:
    """Bits in which the largest sketches that ``own`` and ``other`` both have differ."""
    whole, half, quarter, of_half = (F.col(f"own.{name}").bitwiseXOR(F.col(f"other.{name}")) for name in SKETCHES)
    rest = whole.bitwiseXOR(half)
    in_four = sum(map(F.bit_count, [of_half, half.bitwiseXOR(of_half), quarter, rest.bitwiseXOR(quarter)]), F.lit(0))
    shorter = F.least("own.n", "other.n")
    return F.when(shorter <= LONG, F.bit_count(whole)).when(shorter <= LONGER, F.bit_count(half) + F.bit_count(rest)).otherwise(in_four)


def _candidates(own: DataFrame, other: DataFrame, similarity: float) -> DataFrame:
    """Pairs of an unsettled line and an earlier one, ``at, before``, with a common token.

    Left out are pairs whose lengths, the places of the common token, or sketches tell that
    they differ in more tokens than similar lines do. Both sides use the same columns, so
    an index that is joined with itself is shuffled once.
    """
    own, other = own.alias("own"), other.alias("other")
    most = (F.col("own.n") + F.col("other.n")) * F.lit((1 - similarity) / (1 + similarity)) + F.lit(1e-9)
    left, right = F.col("own.place"), F.col("other.place")
    by_place = F.abs(left - right) + F.abs(F.col("own.n") - left - F.col("other.n") + right)
    same_document = F.col("other.doc_id").eqNullSafe(F.col("own.doc_id")) & (F.col("other.line") < F.col("own.line"))
    null_first = F.col("other.doc_id").isNull() & F.col("own.doc_id").isNotNull()
    later = F.coalesce(F.col("other.doc_id") < F.col("own.doc_id"), F.lit(False)) | same_document | null_first
    settled = F.when(later, F.col("own.settled")).otherwise(F.col("other.settled"))
    fits = (F.col("own.token") == F.col("other.token")) & (by_place <= most) & (_differing_bits() <= most) & later & ~settled
    at, before = (F.struct(*(F.col(f"{side}.{name}") for name in LINE)) for side in ("own", "other"))
    return own.join(other, fits).select(at.alias("at"), before.alias("before"))


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``id`` of the lines whose words are similar to those of an earlier line of ``pairs``."""
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = stored(pairs.select(F.explode(F.array("at", "before")).alias("id")).distinct(), "compared-lines")
    if wanted.count() <= FEW:
        wanted = F.broadcast(wanted)
    words = stored(lines.select(F.struct(*LINE).alias("id"), "text").join(wanted, "id").select("id", tokens_of("text").alias("words")), "line-words")
    both = pairs.join(words.select(F.col("id").alias("at"), F.col("words").alias("own")), "at").join(
        words.select(F.col("id").alias("before"), F.col("words").alias("other")), "before"
    )
    common = F.size(F.array_intersect("own", "other"))
    all_words = F.size("own") + F.size("other") - common
    return both.where(common >= F.lit(similarity) * all_words - F.lit(1e-9)).select(F.col("at").alias("id")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_lines, n_removed, removed`` for each document id.

    ``removed`` lists the lines, numbered from 0, for which an earlier line has the same
    words or, as sets, words of a Jaccard similarity of at least ``similarity``. Earlier is
    a line of a smaller doc_id or one before it in the same document. Lines without a
    word stay. ``without_lines`` applies the result to the documents.

    Lines of equal words are grouped; of each group the first takes part in a join on the
    tokens of its prefix. Before that it is compared with the earliest line of the two most
    common of these tokens, which settles what is near many others. So a group of similar
    lines makes pairs in proportion to its size. All candidates are verified on their words.

    Null texts have one empty line. A null doc_id comes before all others, and rows of one
    doc_id are counted together. An empty table gives no rows.
    """
    lines = split_lines(docs)
    marks = stored(sketched(lines, similarity), "line-marks").where("n > 0").withColumn("id", F.struct(*LINE))
    same = ["name", "n", *SKETCHES]
    first = stored(marks.groupBy(*same).agg(F.min("id").alias("id"), F.any_value("prefix").alias("prefix")), "line-groups")
    equal = marks.join(first.select("name", "n", "sketch", F.col("id").alias("first")), ["name", "n", "sketch"]).where("id > first").select("id")

    # Shorter lines are similar to none but equal ones: one word more or less is too much.
    open_lines = first.where(F.col("n") + 1 >= 1 / (1 - similarity) - 1e-9)
    columns = ["id.doc_id", "id.line", "n", *SKETCHES]
    common = open_lines.select(*columns, F.lit(False).alias("settled"), F.size("prefix").alias("length"), F.posexplode("prefix").alias("place", "token"))
    common = common.where("place >= length - 2").drop("length")
    earliest = common.groupBy("token").agg(F.min(F.struct(*LINE, "n", *SKETCHES, "settled", "place")).alias("e")).select("token", "e.*")
    similar = stored(_similar(_candidates(common, earliest, similarity), lines, similarity), "similar-lines")
    known = open_lines.join(similar.withColumn("found", F.lit(True)), "id", "left").withColumn("settled", F.coalesce("found", F.lit(False)))
    index = known.select(*columns, "settled", F.posexplode("prefix").alias("place", "token"))
    others = _similar(_candidates(index, index, similarity), lines, similarity)

    gone = equal.union(similar).union(others).select("id.*").groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed"))
    count = F.size(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")).cast("long")
    sizes = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.sum(count).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    joined = sizes.alias("s").join(gone.alias("g"), F.col("s.doc_id").eqNullSafe(F.col("g.doc_id")), "left")
    return joined.select("s.doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``removed`` lists for their doc_id."""
    gone = removed.select(F.col("doc_id").alias("__id"), F.col("removed").alias("__removed"))
    found = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")), "left").withColumn("__lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__removed")
    text = F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n")
    return found.withColumn("text", F.when(F.size("__removed") > 0, text).otherwise(F.col("text"))).select(docs.columns)
