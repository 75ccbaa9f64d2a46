"""Schema tools: conform a batch to a target, diff two schemas, evolve a stored table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
)

log = logging.getLogger(__name__)

POLICIES = ("error", "warn", "allow", "ignore")


def _as_struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _conform_value(value: Column, source: DataType | None, target: DataType, renew: bool = False) -> Column:
    """Cast ``value`` (of type ``source``) to ``target``, recursing into structs and arrays
    so nested fields are reordered, cast, padded with NULL or dropped by name. With
    ``renew`` a value whose type doesn't widen to the target's becomes NULL, as if its
    column had been dropped and added."""
    if source is None:
        return F.lit(None).cast(target)
    if isinstance(target, StructType) and isinstance(source, StructType):
        have = {f.name.lower(): f for f in source.fields}
        fields = []
        for f in target.fields:
            sf = have.get(f.name.lower())
            inner = value.getField(sf.name) if sf is not None else None
            fields.append(_conform_value(inner, sf.dataType if sf is not None else None, f.dataType, renew).alias(f.name))
        return F.when(value.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, ArrayType) and isinstance(source, ArrayType):
        if source.elementType == target.elementType:
            return value
        return F.transform(value, lambda x: _conform_value(x, source.elementType, target.elementType, renew))
    if isinstance(target, MapType) and isinstance(source, MapType) and target.keyType == source.keyType:
        return F.transform_values(value, lambda _, x: _conform_value(x, source.valueType, target.valueType, renew))
    if source == target:
        return value
    if renew and not _widens(source, target):
        return F.lit(None).cast(target)
    return value.cast(target)


def conform(df: DataFrame, schema: StructType | str, renew: bool = False) -> DataFrame:
    """Order and cast ``df`` to ``schema``; absent columns (and nested fields) become typed
    NULLs, extra ones go. With ``renew`` so do values of incompatible types."""
    schema = _as_struct(schema)
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        value = _conform_value(F.col(f"`{src.name}`") if src else None, src.dataType if src else None, f.dataType, renew)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def schema_diff(
    spark: SparkSession, source: StructType, target: StructType, ignore_case: bool = True
) -> DataFrame:
    """Columns added (only in target), removed (only in source) or retyped (both, other type)."""

    def key(name: str) -> str:
        return name.lower() if ignore_case else name

    s = {key(f.name): f.dataType for f in source.fields}
    t = {key(f.name): f.dataType for f in target.fields}
    rows = []
    for name, dtype in t.items():
        if name not in s:
            rows.append((name, "added", None, dtype.simpleString()))
    for name, dtype in s.items():
        if name not in t:
            rows.append((name, "removed", dtype.simpleString(), None))
        elif t[name] != dtype:
            rows.append((name, "retyped", dtype.simpleString(), t[name].simpleString()))
    return spark.createDataFrame(
        rows, "column_name string, change string, source_type string, target_type string"
    )


# Lossless widenings: a stored column of the key type may take a batch of a listed type
# by widening the stored column, which is an additive change.
_WIDER = {
    ByteType: (ShortType, IntegerType, LongType, DecimalType, FloatType, DoubleType),
    ShortType: (IntegerType, LongType, DecimalType, FloatType, DoubleType),
    IntegerType: (LongType, DecimalType, DoubleType),
    LongType: (DecimalType,),
    FloatType: (DoubleType,),
}


# Digits that the values of an integer type can have.
_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def _widens(old: DataType, new: DataType) -> bool:
    if isinstance(new, DecimalType) and type(old) in _DIGITS:
        return new.precision - new.scale >= _DIGITS[type(old)]
    return any(isinstance(new, t) for t in _WIDER.get(type(old), ()))


@dataclass(frozen=True)
class SchemaChange:
    column: str
    kind: str  # add, drop, widen, retype
    old_type: str | None
    new_type: str | None

    @property
    def destructive(self) -> bool:
        return self.kind in ("drop", "retype")


def plan_schema_change(current: StructType, new: StructType, prefix: str = "") -> list[SchemaChange]:
    """Changes that turn ``current`` into ``new``; an incompatible retype is drop + add.

    Nested types are compared part by part, at any depth: a field added to or dropped
    from a struct is reported with its dotted path (``address.zip``), also where the
    struct is the element of a list (``lines.element.day``) or the value of a map.
    """
    cur = {f.name.lower(): f for f in current.fields}
    nxt = {f.name.lower(): f for f in new.fields}
    changes = []
    for name, f in cur.items():
        path = prefix + f.name
        if name not in nxt:
            changes.append(SchemaChange(path, "drop", f.dataType.simpleString(), None))
        else:
            changes.extend(_type_changes(f.dataType, nxt[name].dataType, path))
    for name, f in nxt.items():
        if name not in cur:
            changes.append(SchemaChange(prefix + f.name, "add", None, f.dataType.simpleString()))
    return changes


def _parts(old: DataType, new: DataType) -> tuple[str, DataType, DataType] | None:
    """What two lists, or two maps with equal keys, consist of, and its name."""
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return "element", old.elementType, new.elementType
    if isinstance(old, MapType) and isinstance(new, MapType) and old.keyType == new.keyType:
        return "value", old.valueType, new.valueType
    return None


def _type_changes(old: DataType, new: DataType, path: str) -> list[SchemaChange]:
    if isinstance(old, StructType) and isinstance(new, StructType):
        return plan_schema_change(old, new, path + ".")
    if parts := _parts(old, new):
        return _type_changes(parts[1], parts[2], f"{path}.{parts[0]}")
    if old == new:
        return []
    return [SchemaChange(path, "widen" if _widens(old, new) else "retype", old.simpleString(), new.simpleString())]


class SchemaChangeError(RuntimeError):
    pass


def _check(policy: str, changes: list[SchemaChange], label: str) -> bool:
    """Whether to apply ``changes`` under ``policy``; raises for ``error``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    if not changes:
        return True
    if policy == "error":
        raise SchemaChangeError(f"{label} schema changes not allowed: {changes}")
    if policy == "warn":
        log.warning("applying %s schema changes: %s", label, changes)
    return policy != "ignore"


def evolved_schema(
    current: StructType,
    new: StructType,
    on_destructive: str = "error",
    on_additive: str = "allow",
) -> StructType:
    """Target schema after enforcing the additive and destructive policies.

    Stored columns keep their order (dropped ones removed, widened ones retyped);
    added columns follow in batch order; nested structs evolve the same way field by
    field. ``ignore`` leaves that class of change out.
    """
    changes = plan_schema_change(current, new)
    apply_destructive = _check(on_destructive, [c for c in changes if c.destructive], "destructive")
    apply_additive = _check(on_additive, [c for c in changes if not c.destructive], "additive")
    return _merge_struct(current, new, apply_destructive, apply_additive)


def _merge_struct(current: StructType, new: StructType, destructive: bool, additive: bool) -> StructType:
    nxt = {f.name.lower(): f for f in new.fields}
    fields = []
    for f in current.fields:
        n = nxt.get(f.name.lower())
        if n is None:
            if not destructive:
                fields.append(f)
        else:
            fields.append(StructField(f.name, _merge_type(f.dataType, n.dataType, destructive, additive), True))
    if additive:
        have = {f.name.lower() for f in current.fields}
        fields.extend(f for f in new.fields if f.name.lower() not in have)
    return StructType(fields)


def _merge_type(old: DataType, new: DataType, destructive: bool, additive: bool) -> DataType:
    if isinstance(old, StructType) and isinstance(new, StructType):
        return _merge_struct(old, new, destructive, additive)
    if parts := _parts(old, new):
        merged = _merge_type(parts[1], parts[2], destructive, additive)
        return ArrayType(merged, True) if isinstance(old, ArrayType) else MapType(old.keyType, merged, True)
    return new if (additive if _widens(old, new) else destructive) else old


def evolve_and_append(
    stored: DataFrame,
    batch: DataFrame,
    on_destructive: str = "error",
    on_additive: str = "allow",
) -> DataFrame:
    """Stored rows plus batch rows under the evolved schema (policies enforced first).

    Stored values of an incompatible type are NULL in the result: such a change drops the
    column and adds it anew. The result is what the table holds after the change; write it with the warehouse
    (``replace_versioned``) so readers switch atomically.
    """
    target = evolved_schema(stored.schema, batch.schema, on_destructive, on_additive)
    return conform(stored, target, renew=True).unionByName(conform(batch, target))
