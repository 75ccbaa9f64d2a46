"""Raw tables as the loaders deliver them: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import apply_runtime_defaults


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    The scan is lazy: filters and column selections applied later reach the Parquet
    reader as pushed filters and a pruned read schema.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy accessor for the raw tables of one folder: ``Sources(spark, folder).dine_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_runtime_defaults(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def external_scan(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read an unmanaged table: a catalog name, or a path in the given format."""
    if "/" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def schema_rows(schema: StructType) -> list[tuple[int, str, str, bool]]:
    """(position, column_name, data_type, nullable) for each top-level field, 1-based."""
    return [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(schema.fields)
    ]


def capture_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The columns of ``df`` as a table: position, column_name, data_type, nullable.

    Only the schema (metadata) is read; no data is scanned.
    """
    return spark.createDataFrame(
        schema_rows(df.schema),
        "position int, column_name string, data_type string, nullable boolean",
    )
