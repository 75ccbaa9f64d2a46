"""Session settings and the shared folder that managed tables live in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on: adaptive execution re-plans joins from real
# shuffle statistics, splits skewed partitions and coalesces small ones.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# How much a task reads. Narrow rows take ten to thirty times as much memory as in files and
# shuffles, where they are compressed, and an aggregate over keys that hardly repeat holds
# all rows of its task. By Spark's own defaults that is gigabytes.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Set the SQL settings the jobs depend on (all are session-level and safe to repeat).

    Task sizes that the session was given stay as they are.
    """
    for key, value in RUNTIME_DEFAULTS.items():
        spark.conf.set(key, value)
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    It is the ``spark.checkpoint.dir`` setting, or the checkpoint directory set on the
    SparkContext. On a cluster there is deliberately no fallback to a machine-local
    folder: every executor must see the same files. Only a local-mode session (one
    machine) without either setting gets a fresh temporary folder, which is then set
    as its checkpoint directory.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    ctx_dir = context.getCheckpointDir() if context is not None else None
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if context is not None and context.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidemark-")
        context.setCheckpointDir(folder)
        return context.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a location every executor can reach."
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Steps that build on each other read the files instead of computing everything
    before them again; they survive the loss of executors.
    """
    path = f"{shared_root(df.sparkSession)}/tidemark-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
