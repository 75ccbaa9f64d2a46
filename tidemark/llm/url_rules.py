"""Filtering pages by url: a list of host and path rules, and rules mined from labels."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

BAD = "!bad"  # no token of a url, as those are letters and digits


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """A url's host, its letters A-Z lower-cased, and its path; empty without ``://``."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def listed_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """Of ``(verdict, host, path)`` rules the longest that fits, as ``rule, verdict``, or null.

    A rule fits its host and all hosts below it where the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    cases = [
        F.when(
            ((host == of) | F.endswith(host, F.lit(f".{of}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, of, start in longest_first
    ]
    return F.coalesce(*cases, F.lit(None)) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: str | Column) -> Column:
    """Distinct words of a url's host and path; numbers say nothing of other pages."""
    host, path = host_and_path(url)
    words = F.regexp_extract_all(F.concat_ws("/", host, F.lower(path)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.filter(words, lambda word: word.rlike(r"\p{L}")))


def token_items(words: DataFrame, least_pages: int) -> DataFrame:
    """``token, item`` of the tokens that at least ``least_pages`` bad pages have.

    Tokens that the same pages have are one item, named after the first of them. So many
    pages of one form, whose urls share any number of tokens, are a single item to mine,
    not all subsets of these tokens.
    """
    pages = {"x": F.bit_xor(F.xxhash64("page")), "y": F.bit_xor(F.xxhash64(F.lit(1), "page")), "n": F.count("*"), "bad": F.count_if("bad")}
    often = words.groupBy("token").agg(*(value.alias(name) for name, value in pages.items())).where(F.col("bad") >= least_pages)
    items = often.groupBy(*pages).agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return items.select(F.explode("tokens").alias("token"), "item")


def mine_rules(labelled: DataFrame, least_pages: int = 20, confidence: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Sets of items that go with bad pages (``key, items, confidence``), and ``token, item``.

    ``labelled`` has ``url`` and ``bad``. FP-growth finds the sets of items that at
    least ``least_pages`` have together with the label, however many pages are labelled;
    a set becomes a rule if ``confidence`` of all pages that have it are bad. A url has an
    item if it has one of its tokens, as each of them alone would make the same rule.
    ``key`` is the rule's rarest item, under which it is indexed.
    """
    known = labelled.where("url is not null and bad is not null")
    pages = stored(known.select(F.monotonically_increasing_id().alias("page"), "bad", url_tokens("url").alias("tokens")), "labelled")
    words = pages.select("page", "bad", F.explode("tokens").alias("token"))
    items = stored(token_items(words, least_pages), "url-items")
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())
    baskets = words.join(items, "token").groupBy("page", "bad").agg(F.collect_set("item").alias("items"))
    baskets = stored(baskets.select(F.concat("items", label).alias("items")), "baskets")
    # The share is rounded up to a number of pages; half a page less keeps it from being one more.
    support = (least_pages - 0.5) / max(baskets.count(), least_pages)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.sort_array("antecedent").alias("items"), "confidence"
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rare = rules.select("items", F.explode("items").alias("item")).join(single, "item")
    keys = rare.groupBy("items").agg(F.min_by("item", F.struct("freq", "item")).alias("key"))
    return rules.join(keys, "items").select("key", "items", "confidence"), items


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]], labelled: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    The longest listed rule that fits decides. Urls that none fits are blocked if they
    have all items of a mined rule, and allowed otherwise. Mined rules are found by an
    inverted index: a url's items are joined to the rules' rarest ones, and only rules
    that are met there are compared in full.

    A null url has an empty host and path, fits nothing and is allowed. Null page_ids
    and repeated rows are judged like any other. Without labels nothing is mined. An
    empty table gives no rows.
    """
    host, path = host_and_path("url")
    judged = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
    judged = judged.withColumn("listed", listed_rule(rules, F.col("host"), F.col("path")))
    rules_mined, items = mine_rules(labelled)
    mined = stored(rules_mined, "url-rules").select("key", F.col("items").alias("needed"))
    open_urls = judged.where("listed is null and url is not null").select("url").distinct()
    tokens = open_urls.select("url", F.explode(url_tokens("url")).alias("token")).join(items, "token")
    held = tokens.groupBy("url").agg(F.collect_set("item").alias("items")).select("url", "items", F.explode("items").alias("key"))
    blocked = held.join(mined, "key").where(F.size(F.array_except("needed", "items")) == 0).select("url").distinct()
    found = judged.join(blocked.withColumn("mined", F.lit("block")), "url", "left")
    verdict = F.coalesce("listed.verdict", "mined", F.lit("allow"))
    return found.select("page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))
