"""Streaming jobs of the warehouse: orders kept current, request windows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.intervals import HOUR_MS
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.maintain import late_window_result, late_window_stream, upsert_stream, with_window_bounds


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as Spark's own file system for it sees it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.getFileStatus(found).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` (``<name>.parquet``, or a
    folder of that name holding files in arrival order)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_order_upsert(
    spark: SparkSession, sf_dir: str, wh: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders read as a stream, merged per micro-batch: newest delivery per id wins.

    Restartable: the stream's checkpoint and the applied batch ids live in the
    warehouse folder, and replaying a batch changes nothing.
    """
    wh = wh or Warehouse.scratch(spark)
    stream = table_stream(spark, sf_dir, "dine_orders", max_files_per_trigger)
    upsert_stream(wh, stream, "orders_current", ["id"], ["loaded_at"]).awaitTermination()
    return wh.read("orders_current").select(*stream.columns)


def stream_request_windows(
    spark: SparkSession, sf_dir: str, wh: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests and server errors per hourly event-time window, one hour of lateness allowed."""
    wh = wh or Warehouse.scratch(spark)
    stream = table_stream(spark, sf_dir, "request_log", max_files_per_trigger)
    late_window_stream(wh, stream, "request_windows", HOUR_MS, HOUR_MS).awaitTermination()
    return with_window_bounds(late_window_result(wh, "request_windows"), HOUR_MS)
