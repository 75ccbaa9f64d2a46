"""Managed tables: the one place that writes.

Tables live in a catalog database whose files sit in the cluster's shared folder.
Every write follows the same pattern, so a lost executor or a failed job never leaves
a half-written table behind:

1. the new rows are written to a folder of their own (this also cuts the lineage, so a
   retried task re-reads Parquet instead of recomputing a long plan);
2. the catalog is pointed at them: each replaced partition moves to its new folder in one
   step, or a view to a new physical version. Nothing is dropped before;
3. partitions that the change empties are dropped, and superseded folders that this
   object wrote are removed.

Only partition lists and table names reach the Spark driver; rows never do.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType, TimestampNTZType, TimestampType

from tidemark.session import apply_runtime_defaults, shared_root

HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Columns of the processed-interval ledger each warehouse keeps; the layout matches the
# interval tables the coverage operators read (epoch milliseconds, end exclusive).
LEDGER_SCHEMA = (
    "id string, created_ts bigint, name string, version string, start_ts bigint, "
    "end_ts bigint, is_dev boolean, is_removed boolean"
)


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties(properties: dict[str, str] | None) -> str:
    if not properties:
        return ""
    return " TBLPROPERTIES (" + ", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in properties.items()) + ")"


class Warehouse:
    """Managed tables of one catalog database.

    ``Warehouse.scratch(spark)`` makes a database with a unique name inside the shared
    folder, so independent runs never collide.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = apply_runtime_defaults(spark)
        self.database = database
        self.location = location
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
        self._last_ts = 0
        self._written: dict[str, list[str]] = {}
        self._lock = threading.Lock()
        self._ledger_lock = threading.Lock()
        self._parts: dict[str, list[str]] = {}
        self._locations: dict[str, str] = {}
        self._folders: dict[tuple, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "tidemark") -> "Warehouse":
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{shared_root(spark)}/{prefix}/{name}")

    # ------------------------------------------------------------------ catalog
    def name(self, table: str) -> str:
        if "." in table:
            return table
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def partition_columns(self, table: str) -> list[str]:
        if table not in self._parts:
            cols = self.spark.catalog.listColumns(f"{self.database}.{table}")
            self._parts[table] = [c.name for c in cols if c.isPartition]
        return self._parts[table]

    def partitions(self, table: str) -> list[dict[str, str | None]]:
        """Partition specs of a table as dicts of text values (NULL partition as None)."""
        if not self.partition_columns(table):
            return []
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
            spec = {}
            for part in row[0].split("/"):
                key, _, value = part.partition("=")
                value = unquote(value)
                spec[unquote(key)] = None if value == HIVE_NULL_PARTITION else value
            out.append(spec)
        return out

    def drop_partitions(self, table: str, specs: Sequence[dict]) -> None:
        if not specs:
            return
        clauses = ", ".join(
            "PARTITION (" + ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items()) + ")"
            for spec in specs
        )
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {clauses}")

    def drop_table(self, table: str) -> None:
        self._parts.pop(table, None)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    # ------------------------------------------------------------------ DDL
    def create_table(
        self,
        table: str,
        schema: StructType | str,
        partitioned_by: Sequence[str] = (),
        fmt: str = "parquet",
        clustered_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
        buckets: int | None = None,
        comment: str | None = None,
        properties: dict[str, str] | None = None,
        if_not_exists: bool = True,
    ) -> None:
        """CREATE TABLE with a declared schema and layout (partitions, buckets, sort)."""
        schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
        bucket = ""
        if clustered_by:
            bucket = f" CLUSTERED BY ({', '.join(f'`{c}`' for c in clustered_by)})"
            if sorted_by:
                bucket += f" SORTED BY ({', '.join(f'`{c}`' for c in sorted_by)})"
            bucket += f" INTO {buckets or 8} BUCKETS"
        cmt = f" COMMENT {_sql_literal(comment)}" if comment else ""
        ine = "IF NOT EXISTS " if if_not_exists else ""
        self.spark.sql(
            f"CREATE TABLE {ine}{self.name(table)} ({_ddl_columns(schema)}) USING {fmt}{parts}{bucket}{cmt}{_properties(properties)}"
        )

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add the columns of ``schema`` that ``table`` lacks; stored rows have NULL there and aren't rewritten."""
        missing = StructType([field for field in schema.fields if field.name not in self.columns(table)])
        if missing.fields:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_ddl_columns(missing)})")

    def _stage(self, df: DataFrame, partitioned_by: Sequence[str] = ()) -> str:
        stage = f"_stage_{uuid.uuid4().hex[:12]}"
        if partitioned_by:
            # one output task per partition value, split by adaptive execution when a
            # value is large: few files per partition instead of one per task
            writer = df.hint("rebalance", *partitioned_by).write.format("parquet").partitionBy(*partitioned_by)
        else:
            writer = df.write.format("parquet")
        writer.saveAsTable(self.name(stage))
        return stage

    # ------------------------------------------------------------------ writes
    def append(self, table: str, df: DataFrame, partitioned_by: Sequence[str] = ()) -> None:
        """Append rows without deduplication (creating the table on first use)."""
        if not self.exists(table):
            self.create_table(table, df.schema, partitioned_by)
        rows = df.select(*[F.col(f"`{c}`") for c in self.columns(table)])
        parts = self.partition_columns(table)
        if parts:  # few files for each partition instead of one from every task
            rows = rows.hint("rebalance", *parts)
        rows.write.insertInto(self.name(table))

    def table_location(self, table: str) -> str:
        """Storage location of a table (from the catalog)."""
        if table not in self._locations:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
            self._locations[table] = next(r[1] for r in rows if r[0] == "Location").rstrip("/")
        return self._locations[table]

    def overwrite_from(
        self,
        table: str,
        df: DataFrame,
        partitioned_by: Sequence[str] = (),
        scope: Callable[[dict], bool] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Make ``table`` hold exactly ``df`` within ``scope``.

        ``df`` is written once, to a new folder inside the table's location, so it may
        read ``table`` itself. ``audit`` is called with the written rows before anything
        is published and may raise to abort. For a partitioned table, publishing points
        each written partition at its new folder; partitions inside ``scope`` (a
        predicate on partition specs; default all) that the new rows leave empty are
        dropped last. A job that stops in between has lost nothing and can be run again.
        An unpartitioned or bucketed table is replaced by an INSERT OVERWRITE.
        """
        if not self.exists(table):
            self.create_table(table, df.schema, partitioned_by)
        parts = self.partition_columns(table)
        cols = self.columns(table)
        rows = df.select(*[F.col(f"`{c}`") for c in cols])
        if not parts:
            self._overwrite_by_copy(table, rows, audit)
            return
        folder, staged = self.write_partitions(table, rows)
        written = self.spark.read.schema(self.read(table).schema).parquet(folder)
        if audit is not None:
            audit(written)
        if self._bucketed(table) or any(v is None for spec, _ in staged for v in spec.values()):
            # bucketed files are laid out by the insert, and a NULL partition value has no
            # literal form in partition DDL
            self._insert_partitions(table, written, self.partitions(table), {_spec_key(spec) for spec, _ in staged}, scope)
        else:
            self.publish_partitions(table, staged, scope)

    def write_partitions(
        self, table: str, rows: DataFrame, by: Sequence[str] | None = None
    ) -> tuple[str, list[tuple[dict, str]]]:
        """Write ``rows`` to a new folder of ``table`` without publishing them.

        Returns the folder, and the spec and folder of each partition in it. Rows are
        divided ``by`` the table's partition columns, or by further ones before them.
        """
        parts = list(by or self.partition_columns(table))
        folder = f"{self.table_location(table)}/_v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(folder)
        return folder, self._partition_folders(folder, parts)

    def publish_partitions(self, table: str, staged: Sequence[tuple[dict, str]], scope: Callable[[dict], bool] | None = None) -> None:
        """Point partitions at their written folders, then drop those of ``scope`` not among them."""
        before = self.partitions(table)
        existing, keep = {_spec_key(spec) for spec in before}, {_spec_key(spec) for spec, _ in staged}
        clause = lambda spec: "PARTITION (" + ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items()) + ")"
        superseded = []
        for spec, path in staged:
            if _spec_key(spec) in existing:
                self.spark.sql(f"ALTER TABLE {self.name(table)} {clause(spec)} SET LOCATION {_sql_literal(path)}")
                superseded.append(self._folders.get((table, *_spec_key(spec))))
            self._folders[table, *_spec_key(spec)] = path
        added = " ".join(f"{clause(spec)} LOCATION {_sql_literal(path)}" for spec, path in staged if _spec_key(spec) not in existing)
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {added}")
        self.drop_partitions(table, [s for s in before if _spec_key(s) not in keep and (scope is None or scope(s))])
        self.spark.catalog.refreshTable(self.name(table))
        for path in filter(None, superseded):
            self._path(path)[0].delete(self._path(path)[1], True)

    def _bucketed(self, table: str) -> bool:
        return any(c.isBucket for c in self.spark.catalog.listColumns(f"{self.database}.{table}"))

    def _path(self, path: str):
        """Spark's file system for a path, and the path as an object of it."""
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), found

    def _partition_folders(self, folder: str, parts: Sequence[str]) -> list[tuple[dict, str]]:
        """(partition spec, partition folder) of every partition written under ``folder``.

        Only folders are listed. Spark escapes special characters in their names once.
        """
        store, _ = self._path(folder)
        _, pattern = self._path("/".join([folder, *["*=*"] * len(parts)]))
        out = []
        for status in store.globStatus(pattern) or ():
            names = status.getPath().toString().split("/")[-len(parts) :]
            pairs = (name.split("=", 1) for name in names)
            spec = {unquote(key): None if value == HIVE_NULL_PARTITION else unquote(value) for key, value in pairs}
            out.append((spec, "/".join([folder, *names])))
        return out

    def _insert_partitions(self, table, written: DataFrame, before, keep, scope) -> None:
        # dynamic partition overwrite: replaces exactly the partitions present in ``written``
        written.write.insertInto(self.name(table), overwrite=True)
        self.drop_partitions(table, [s for s in before if _spec_key(s) not in keep and (scope is None or scope(s))])

    def _overwrite_by_copy(self, table: str, rows: DataFrame, audit) -> None:
        stage = self._stage(rows)
        try:
            if audit is not None:
                audit(self.read(stage))
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} SELECT * FROM {self.name(stage)}")
        finally:
            self.drop_table(stage)

    def replace_partitions(self, table: str, df: DataFrame, partitioned_by: Sequence[str]) -> None:
        """Replace exactly the partitions that ``df`` has rows for; the rest stay."""
        self.overwrite_from(table, df, partitioned_by, scope=lambda spec: False)

    def replace_range(
        self,
        table: str,
        df: DataFrame,
        time_column: str,
        start,
        end,
        partitioned_by: Sequence[str] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the rows whose ``time_column`` lies in ``[start, end]`` (inclusive).

        The batch is filtered to the range too, so rows with stray or NULL times are
        dropped. When the table is partitioned by the time column only the partitions
        of the range are touched, including ones the batch leaves empty; otherwise the
        rows outside the range are carried over and the table is rewritten.
        """
        parts = list(partitioned_by) if partitioned_by is not None else [time_column]
        batch = df.filter(F.col(time_column).between(F.lit(start), F.lit(end)))
        if not self.exists(table):
            self.create_table(table, df.schema, parts)
        parts = self.partition_columns(table)
        if parts == [time_column]:
            dtype = self.read(table).schema[time_column].dataType
            lo, hi = _partition_bound(start, dtype), _partition_bound(end, dtype)

            def in_range(spec: dict) -> bool:
                value = spec[time_column]
                return value is not None and lo <= _partition_bound(value, dtype) <= hi

            self.overwrite_from(table, batch, scope=in_range, audit=audit)
        else:
            t = F.col(time_column)
            keep = self.read(table).filter(~F.coalesce(t.between(F.lit(start), F.lit(end)), F.lit(False)))
            self.overwrite_from(table, keep.unionByName(batch), audit=audit)

    def upsert_partitions(
        self, table: str, batch: DataFrame, unique_key: Sequence[str], partition_col: str
    ) -> None:
        """Upsert by key, rewriting only the partitions the batch touches.

        Touched partitions are those of the batch rows and those currently holding a
        batch key (found by a semi-join on the key and partition columns only). Their
        new content is the stored rows whose key is not in the batch plus the batch;
        every other partition is left alone. Only the list of touched partition values
        reaches the Spark driver.
        """
        if not self.exists(table):
            self.create_table(table, batch.schema, [partition_col])
        target = self.read(table)
        keys = batch.select(*unique_key).distinct()
        located = target.select(*unique_key, partition_col).join(keys, list(unique_key), "left_semi")
        touched = [
            r[0] for r in located.select(partition_col).union(batch.select(partition_col)).distinct().collect()
        ]
        values = [v for v in touched if v is not None]
        in_touched = F.col(partition_col).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            in_touched = in_touched | F.col(partition_col).isNull()
        kept = target.filter(in_touched).join(keys, list(unique_key), "left_anti")
        dtype = target.schema[partition_col].dataType
        bounds = {_partition_bound(v, dtype) for v in values}

        null_touched = len(values) < len(touched)

        def scope(spec: dict) -> bool:
            value = spec[partition_col]
            if value is None:
                return null_touched
            return _partition_bound(value, dtype) in bounds

        self.overwrite_from(table, kept.unionByName(batch.select(*target.columns)), scope=scope)

    # ------------------------------------------------------------------ versions & views
    def _versions(self, table: str) -> list[int]:
        prefix = f"{table}__v"
        out = []
        for t in self.spark.catalog.listTables(self.database):
            if t.name.startswith(prefix) and t.name[len(prefix):].isdigit():
                out.append(int(t.name[len(prefix):]))
        return sorted(out)

    def replace_versioned(
        self,
        table: str,
        df: DataFrame,
        partitioned_by: Sequence[str] = (),
        keep_versions: int | None = None,
        properties: dict[str, str] | None = None,
    ) -> str:
        """Full refresh: write a new physical version, then repoint the ``table`` view.

        Readers see the old version or the new one, never a partial table, and ``df``
        may read the current version of ``table`` (a self-reference). With
        ``keep_versions`` only that many of the newest versions written by this
        warehouse object are kept; older ones it wrote are dropped. ``properties`` are set
        on the view in the same step that repoints it.
        """
        versions = self._versions(table)
        physical = f"{table}__v{(versions[-1] + 1) if versions else 1}"
        rows = df.hint("rebalance", *partitioned_by) if partitioned_by else df
        writer = rows.write.format("parquet")
        if partitioned_by:
            writer = writer.partitionBy(*partitioned_by)
        writer.saveAsTable(self.name(physical))
        self.publish(table, physical, properties=properties)
        written = self._written.setdefault(table, [])
        written.append(physical)
        if keep_versions is not None:
            while len(written) > keep_versions:
                self.drop_table(written.pop(0))
        return physical

    def publish(
        self, view: str, physical: str, database: str | None = None, properties: dict[str, str] | None = None
    ) -> None:
        """Point view ``view`` (in ``database``, default this one) at a physical table."""
        db = database or self.database
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{db}`.`{view}`{_properties(properties)} AS SELECT * FROM {self.name(physical)}"
        )

    def property(self, table: str, key: str) -> str | None:
        """A property of a table or view, or None."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect() if self.exists(table) else []
        return next((r["value"] for r in rows if r["key"] == key), None)

    def current_version(self, table: str) -> str | None:
        versions = self._versions(table)
        return f"{table}__v{versions[-1]}" if versions else None

    def promote(self, table: str, environment: str) -> str:
        """Expose ``table`` under ``environment`` as a view; no data is copied."""
        target = self.current_version(table) or table
        self.publish(table, target, database=environment)
        return f"`{environment}`.`{table}`"

    def demote(self, table: str, environment: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS `{environment}`.`{table}`")

    def clone(self, target: str, source: str, with_data: bool = True) -> None:
        """Independent copy of ``source``: schema and rows (deep copy), or schema only."""
        src = self.read(source)
        parts = self.partition_columns(source) if "." not in source else []
        if with_data:
            writer = (src.hint("rebalance", *parts) if parts else src).write.format("parquet")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.saveAsTable(self.name(target))
        else:
            self.create_table(target, src.schema, parts)

    # ------------------------------------------------------------------ row DML
    def delete_where(self, table: str, predicate: F.Column) -> None:
        """Remove rows where ``predicate`` is true; false or NULL rows stay."""
        keep = self.read(table).filter(~F.coalesce(predicate, F.lit(False)))
        self._rewrite(table, keep)

    def update_where(self, table: str, values: dict[str, F.Column], predicate: F.Column) -> None:
        """Assign ``values`` on rows where ``predicate`` is true; other rows unchanged."""
        df = self.read(table)
        hit = F.coalesce(predicate, F.lit(False))
        updated = df.select(
            *[
                (F.when(hit, values[c]).otherwise(F.col(f"`{c}`")).cast(df.schema[c].dataType).alias(c)
                 if c in values else F.col(f"`{c}`"))
                for c in df.columns
            ]
        )
        self._rewrite(table, updated)

    def _rewrite(self, table: str, df: DataFrame) -> None:
        if self._versions(table):
            self.replace_versioned(table, df)
        else:
            self.overwrite_from(table, df)

    # ------------------------------------------------------------------ interval ledger
    def _now_ms(self) -> int:
        with self._lock:
            now = int(time.time() * 1000)
            self._last_ts = max(now, self._last_ts + 1)
            return self._last_ts

    def record_interval(
        self, model: str, start_ms: int, end_ms: int, removed: bool = False, version: str = "1"
    ) -> None:
        """Append one processed (or, with ``removed``, restated) range to the ledger."""
        self.record_intervals(model, [(start_ms, end_ms)], removed, version)

    def record_intervals(
        self, model: str, ranges: Sequence[tuple[int, int]], removed: bool = False, version: str = "1"
    ) -> None:
        """Append a record for each of several ranges, in their order."""
        rows = ", ".join(
            "(" + ", ".join(
                _sql_literal(v)
                for v in (str(uuid.uuid4()), self._now_ms(), model, version, int(start), int(end), False, removed)
            ) + ")"
            for start, end in ranges
        )
        # appends to one unpartitioned table share the committer's temporary folder,
        # so concurrent batches record their intervals one at a time
        with self._ledger_lock:
            if not self.exists("_intervals"):
                self.create_table("_intervals", LEDGER_SCHEMA)
            self.spark.sql(f"INSERT INTO {self.name('_intervals')} VALUES {rows}")

    def ledger(self) -> DataFrame:
        if not self.exists("_intervals"):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.read("_intervals")


def _spec_key(spec: dict) -> tuple:
    return tuple(sorted(spec.items()))


def _partition_bound(value, dtype):
    """Comparable form of a range bound or partition text for a partition column type."""
    if isinstance(dtype, DateType):
        if isinstance(value, dt.datetime):
            return value.date()
        if isinstance(value, dt.date):
            return value
        return dt.date.fromisoformat(str(value))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        if isinstance(value, dt.datetime):
            return value
        if isinstance(value, dt.date):
            return dt.datetime.combine(value, dt.time())
        return dt.datetime.fromisoformat(str(value))
    if isinstance(dtype, (IntegerType, LongType)):
        return int(value)
    return str(value)


def date_batches(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive inclusive date ranges of at most ``days`` days covering [start, end]."""
    out = []
    cur = start
    while cur <= end:
        last = min(cur + dt.timedelta(days=days - 1), end)
        out.append((cur, last))
        cur = last + dt.timedelta(days=1)
    return out


def date_to_epoch_ms(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000
