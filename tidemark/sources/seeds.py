"""Seed files: small CSV tables checked into a project, loaded with declared types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

# Texts read as boolean true / false when a seed column is declared boolean.
TRUE_TEXTS = ("true", "1", "t", "yes", "y")
FALSE_TEXTS = ("false", "0", "f", "no", "n")


def seed_csv(
    spark: SparkSession,
    path: str,
    columns: StructType | str,
    *,
    delimiter: str = ",",
    quote: str = '"',
    escape: str | None = None,
    skip_leading_space: bool = False,
    line_sep: str | None = None,
    encoding: str = "UTF-8",
    na_values: Sequence[str] | Mapping[str, Sequence[str]] | None = None,
    keep_default_na: bool = True,
) -> DataFrame:
    """Load a CSV seed with a declared schema.

    Malformed lines fail the load (FAILFAST); declared columns missing from the header
    fail too. Values listed in ``na_values`` (globally, or per column when a mapping is
    given) become NULL. Booleans and dates are coerced from their usual text forms.
    """
    schema = columns if isinstance(columns, StructType) else StructType.fromDDL(columns)
    reader = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("sep", delimiter)
        .option("quote", quote)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", skip_leading_space)
    )
    if escape is not None:
        reader = reader.option("escape", escape)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"seed {path} lacks declared columns: {missing}")

    default_na = ("", "NA", "N/A", "NULL", "NaN", "nan", "null") if keep_default_na else ()

    def na_list(col: str) -> list[str]:
        if na_values is None:
            return list(default_na)
        if isinstance(na_values, Mapping):
            return list(default_na) + list(na_values.get(col, ()))
        return list(default_na) + list(na_values)

    out = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        nas = na_list(field.name)
        text = F.when(c.isin(nas), F.lit(None)).otherwise(c) if nas else c
        if isinstance(field.dataType, BooleanType):
            low = F.lower(F.trim(text))
            value = (
                F.when(low.isin(list(TRUE_TEXTS)), F.lit(True))
                .when(low.isin(list(FALSE_TEXTS)), F.lit(False))
                .otherwise(F.lit(None).cast("boolean"))
            )
        elif isinstance(field.dataType, DateType):
            value = F.to_date(text)
        else:
            value = text.cast(field.dataType)
        out.append(value.alias(field.name))
    return raw.select(*out)


def seed_column_hashes(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint per column: the sum of CRC-32 of each value's text.

    NULL contributes 0. The sum is commutative, so reordering rows keeps every
    fingerprint; one aggregate pass computes all columns (partial aggregation, no
    shuffle of rows). The sum is taken as a wide decimal and folded modulo 2^63, so
    it never overflows however many rows the seed has.
    """
    aggs = [
        F.pmod(
            F.sum(F.coalesce(F.crc32(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("decimal(38,0)")),
            F.lit(str(2**63)).cast("decimal(38,0)"),
        ).cast("bigint").alias(c)
        for c in df.columns
    ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, fingerprint)")
