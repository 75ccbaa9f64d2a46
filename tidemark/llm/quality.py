"""Quality of texts by weak supervision: rules vote or abstain, their accuracies are learned."""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import WORD, stored

LEAST_WORDS = 50
MOST_REPEATED = 0.5
SYMBOLS = "#*$%&|<>"
WINDOW = 3


# For each rule what it measures, up to where it votes to keep, and from where to reject.
# In between it abstains, and so it does where the measure is null.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.05, 0.1),
    "capitals": ("if(n_letters >= 50, n_capitals / n_letters, null)", 0.15, 0.4),
    "other_characters": ("1 - (n_letters + n_digits) / word_chars", 0.08, 0.1),
    "word_length": ("abs(word_chars / n_words - 6.5)", 2.5, 3.5),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "repeated_lines": ("if(n_lines >= 4, n_dup_lines / n_lines, null)", 0.1, 0.3),
}


def with_measures(docs: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` as the struct ``row`` beside what the rules need to know of its text.

    ``n_words``; ``word_chars``, the characters in words; ``n_letters``, ``n_digits``,
    ``n_capitals``;
    ``n_symbols`` of SYMBOLS; ``n_lines`` with a word, and ``n_dup_lines`` that equal an
    earlier one; ``n_repeat_words``, the words in windows of three words that occur
    twice or more in the text, the first occurrence included. All are long.
    """

    def count_of(kind: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{kind}]+", ""))

    parts = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "row",
        "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    starts = F.expr(f"slice(words, 1, greatest(size(words) - {WINDOW - 1}, 0))")
    window = F.transform(
        starts,
        lambda _, i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))).alias("hash"), i.alias("at")),
    )
    counted = parts.select(
        "row",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        count_of(r"\p{L}").alias("n_letters"),
        count_of(r"\p{N}").alias("n_digits"),
        count_of(r"\p{Lu}").alias("n_capitals"),
        count_of(SYMBOLS).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(window).alias("windows"),
    )
    twice = F.filter(
        "windows",
        lambda w, i: (w.hash == F.get("windows", i - 1).hash) | (w.hash == F.get("windows", i + 1).hash),
    )
    placed = counted.withColumn("starts", F.sort_array(F.transform(twice, lambda w: w.at))).drop("windows")
    new_words = F.transform(
        "starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))
    )
    repeated = F.aggregate(new_words, F.lit(0), lambda total, n: total + n)
    longs = [F.col(c).cast("long").alias(c) for c in placed.columns if c not in ("row", "starts")]
    return placed.select("row", *longs, repeated.cast("long").alias("n_repeat_words"))


def votes() -> list[Column]:
    """Each rule's vote on a row of ``with_measures``: 1 keep, -1 reject, 0 abstain."""
    measured = [(F.when(F.col("n_words") > 0, F.expr(measure)), keep, reject) for measure, keep, reject in RULES.values()]
    return [F.when(value <= keep, 1).when(value >= reject, -1).otherwise(0) for value, keep, reject in measured]


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Share of good texts, and how often each rule votes right on good and on bad ones.

    Expectation-maximisation over the distinct patterns of votes and their numbers of
    texts, for rules that err independently. Texts start as good to the degree that
    votes say so, a rejection weighing most; one count of each outcome is added, so
    that no accuracy becomes 0 or 1.
    """
    good = [1 / (1 + 9 ** (2 * vote.count(-1) - 1)) for vote, _ in patterns]
    share, right = 0.5, []
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (1 + sum(g * n for g, (_, n) in zip(good, patterns, strict=True))) / (2 + total)
        right = []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            tally = {(vote, kind): 1.0 for vote in (1, -1) for kind in (1, -1)}
            for g, (vote, n) in zip(good, patterns, strict=True):
                if vote[rule]:
                    tally[vote[rule], 1] += g * n
                    tally[vote[rule], -1] += (1 - g) * n
            right.append(tuple(tally[kind, kind] / (tally[1, kind] + tally[-1, kind]) for kind in (1, -1)))
        good = [1 / (1 + exp(min(500.0, -_log_odds(share, right, vote)))) for vote, _ in patterns]
    return share, right


def _weights(right: tuple[float, float]) -> dict[int, float]:
    """What a rule's vote adds to the log-odds that a text is good."""
    on_good, on_bad = right
    return {1: log(on_good / (1 - on_bad)), -1: log((1 - on_good) / on_bad), 0: 0.0}


def _log_odds(share: float, right: list[tuple[float, float]], vote: tuple[int, ...]) -> float:
    return log(share / (1 - share)) + sum(_weights(r)[v] for r, v in zip(right, vote, strict=True))


def judged(docs: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` as the struct ``row`` with measures of the text, ``base_failed``, ``p_good`` and ``kept``.

    A text fails the base check with under 50 words, or with over half of its words in
    repeated windows. All others are kept if the votes of RULES make it more likely
    than not that they are good. How far a vote is to be trusted is learned from the
    votes on all texts: the numbers of texts for each pattern of votes, at most
    three to the power of the number of rules, reach the Spark driver.

    ``docs`` may have any columns; those with names used here stay apart within ``row``.
    Null texts count as empty and fail the base check. Repeated rows are judged alike.
    An empty table gives no rows. Measures and ``row`` are written to the shared folder.
    """
    measured = with_measures(docs, keep)
    marked = stored(measured.withColumn("votes", F.array(*votes())), "judged")
    patterns = [(tuple(row.votes), row["count"]) for row in marked.groupBy("votes").count().collect()]
    share, right = learn_accuracies(sorted(patterns))
    log_odds = F.lit(log(share / (1 - share)))
    for i, accuracy in enumerate(right):
        weight, vote = _weights(accuracy), F.get("votes", F.lit(i))
        log_odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    p_good = 1 / (1 + F.exp(-log_odds))
    return marked.withColumns({"base_failed": base_failed, "p_good": p_good}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") > 0.5)
    )
