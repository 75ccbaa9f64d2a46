"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_passages
from tidemark.llm.main_text import main_texts
from tidemark.llm.mixing import mix
from tidemark.llm.quality import judged
from tidemark.llm.repeated_bytes import without_repeated_bytes
from tidemark.llm.repeated_passages import without_repeated_passages
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.similar_lines import repeated_lines
from tidemark.llm.token_counts import counter_of_model, token_counts
from tidemark.llm.token_files import crc32_of_ids, read_token_files, write_token_files
from tidemark.llm.url_rules import url_verdicts
from tidemark.sources.tables import read_table

# Hosts and paths whose pages are always blocked or always allowed.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in, by SimHash of three-word shingles."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    model = tokenizer_path("piece_bpe_32k.model")
    return token_counts(read_table(spark, folder, "documents"), partial(counter_of_model, model))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier one has."""
    rest = without_repeated_passages(read_table(spark, folder, "documents"), length=50)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur twice or more."""
    rest = without_repeated_bytes(read_table(spark, folder, "documents"), length=400)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's words they hold."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that are equal or similar to an earlier line."""
    return repeated_lines(read_table(spark, folder, "documents"), similarity=0.8)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the corpus's token files."""
    docs = read_table(spark, folder, "documents")
    files = write_token_files(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, files, crc32_of_ids, "ids_crc32 long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes of each document."""
    mixed = mix(read_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of each document by rules whose accuracies are learned."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = judged(read_table(spark, folder, "documents"), keep=["doc_id"])
    return rows.select("row.doc_id", *measures, "base_failed", "kept", "p_good")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked, by listed rules and by those mined from labels.

    A page is labelled if the document of its id is: as bad if that is poor or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", "bad")
    return url_verdicts(pages, URL_RULES, labelled)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
