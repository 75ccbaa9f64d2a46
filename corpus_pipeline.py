"""From raw documents to a training corpus in token files, in five stages.

Each stage gets the documents that the stage before it kept and returns those that it
keeps, with the same columns; the last one returns the place of each document in the
token files. A stage's result is written as Parquet to the shared folder and read again.

Null and empty texts fail the quality rules, so later stages see none from ``run``; called
on their own, they take them as documents without words. An empty table stays one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_passages
from tidemark.llm.jobs import tokenizer_path
from tidemark.llm.mixing import mix
from tidemark.llm.quality import judged
from tidemark.llm.shared import free_folders, noting_folders, stored
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.token_files import crc32_of_ids, read_token_files, write_token_files
from tidemark.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_behind: list[str] = []  # folders that the results of earlier stages are computed from


def stage(function: Stage) -> Stage:
    """A stage that first deletes what earlier ones stored on their way, unless ``docs`` is read from it.

    So the result of a stage must be written, or be what the next one gets, before another starts.
    """

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        free_folders(spark, _behind, needed=docs)
        with noting_folders(_behind):
            return function(spark, docs, folder)

    return run_stage


@stage
def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judged(docs).where("kept").select("row.*")


@stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows without an id stay, as nothing tells them apart; rows that share an id stay or go
    together.
    """
    groups = near_duplicate_groups(docs, shingle=3, distance=3)
    copies = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows without an id stay."""
    held = find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them.

    Each row is drawn for itself, also without an id or with one that others have. Its
    place in the stored files tells it from others, so ``docs`` may not repeat rows after
    reading them; rows that don't come from files are stored first. Those of equal size
    and id are drawn in the order of their texts' hashes.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index").alias("__row")
    try:
        placed = docs.select("*", place)
    except AnalysisException:
        placed = stored(docs, "rows").select("*", place)
    marked = placed.withColumn("__text", F.xxhash64("text"))
    copies = mix(marked, keep=["__text", "__row"]).where("copies > 0").select("__row", F.col("copies").alias("__copies"))
    taken = placed.join(copies, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return taken.select(docs.columns)


@stage
def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the token files, and the checksum of its ids."""
    files = write_token_files(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, files, crc32_of_ids, "ids_crc32 long")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        kept = apply(spark, docs, folder)
        with noting_folders(_behind):  # deleted when the stage after the next one starts
            docs = stored(kept, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
