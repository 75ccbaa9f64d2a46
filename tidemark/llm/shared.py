"""What the text operators share: word boundaries, tables in the shared folder, Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tidemark.session import shared_root

# A word is a run of anything but the blank and the five control characters from tab to
# carriage return. ``bytes.split()`` without arguments cuts at exactly the same bytes.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that no other run uses."""
    return f"{shared_root(spark)}/tidemark-llm/{name}-{uuid.uuid4().hex}"


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_folders(folders: list[str]) -> Iterator[None]:
    """Add the folders that ``stored`` writes meanwhile to ``folders``."""
    token = _noted.set(folders)
    try:
        yield
    finally:
        _noted.reset(token)


def free_folders(spark: SparkSession, folders: list[str], needed: DataFrame) -> None:
    """Delete the noted ``folders`` that ``needed`` isn't read from, and take them off the list."""
    read = needed.inputFiles()
    for folder in list(folders):
        name = folder.rsplit("/", 1)[-1]
        if not any(f"/{name}/" in file for file in read):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            folders.remove(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the files instead of computing the rows again, and the loss of an
    executor costs no more than the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that the generator ``function`` makes of each row of ``df``, as Arrow batches.

    ``function`` gets the values of a row in column order, one row at a time, so a task
    holds one batch and one document's working arrays.
    """
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[tuple] = []
            size = 0
            for i in range(batch.num_rows):
                for row in function(*(column[i].as_py() for column in batch.columns)):
                    made.append(row)
                    size += sum(len(x) for x in row if hasattr(x, "__len__"))
                if size > 4_000_000 or len(made) > 50_000:
                    yield to_batch(made)
                    made, size = [], 0
            if made:
                yield to_batch(made)

    def to_batch(made: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, type=field.type) for values, field in zip(zip(*made, strict=True), arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_arrays(df: DataFrame, function: Callable[..., tuple | None], schema: str) -> DataFrame:
    """Rows that ``function`` makes of each row of ``df``, as one array for each column.

    For functions that make many rows of numbers; None stands for no row.
    """
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        size = 0
        for batch in batches:
            for i in range(batch.num_rows):
                arrays = function(*(column[i].as_py() for column in batch.columns))
                if arrays is not None and len(arrays[0]):
                    made.append(arrays)
                    size += len(arrays[0])
                if size > 100_000:
                    yield from joined(made)
                    made, size = [], 0
        if made:
            yield from joined(made)

    def joined(made: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(arrays) for arrays in zip(*made, strict=True)]
        table = pa.table([pa.array(x, type=f.type) for x, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema)
        yield from table.to_batches(max_chunksize=100_000)

    return df.mapInArrow(run, spark_schema)


def text_bytes(column: str = "text"):
    """The column's UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))
