"""Seeds, schema tools and time variables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tidemark.functions.timevars import time_vars, typed_bound
from tidemark.operators.audits import chi_square_critical_value
from tidemark.sources import schema as S
from tidemark.sources.seeds import seed_column_hashes, seed_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tidemark-seed-")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_seed_csv_types_and_na_values(spark):
    # made-up seed rows for the test
    path = _write("id;name;active;since\n1;Ana;yes;2024-01-02\n2;N/A;0;\n3; Bo ;true;2024-02-29\n")
    df = seed_csv(spark, path, "id bigint, name string, active boolean, since date", delimiter=";", na_values={"name": ["-"]})
    got = [tuple(r) for r in df.orderBy("id").collect()]
    assert got[0] == (1, "Ana", True, dt.date(2024, 1, 2))
    assert got[1][1] is None and got[1][2] is False and got[1][3] is None
    assert got[2][1] == " Bo " and got[2][3] == dt.date(2024, 2, 29)
    # a deliberately impossible date, made up for the test
    bad = _write("id,since\n1,2024-02-30\n")
    with pytest.raises(PySparkException):
        seed_csv(spark, bad, "id bigint, since date").collect()


def test_seed_csv_missing_column_fails(spark):
    path = _write("id,name\n1,a\n")
    with pytest.raises(ValueError):
        seed_csv(spark, path, "id bigint, name string, extra string")


def test_seed_csv_bad_line_fails(spark):
    # a deliberately malformed line, made up for the test
    path = _write("id,n\n1,2\nx,3\n")
    with pytest.raises(PySparkException):
        seed_csv(spark, path, "id bigint, n bigint").collect()


def test_seed_hashes_ignore_row_order(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "id long, v string")
    b = spark.createDataFrame([(2, None), (1, "x")], "id long, v string")
    c = spark.createDataFrame([(2, None), (1, "y")], "id long, v string")
    ha, hb, hc = (dict((r[0], r[1]) for r in seed_column_hashes(d).collect()) for d in (a, b, c))
    assert ha == hb and ha["id"] == hc["id"] and ha["v"] != hc["v"]


def test_conform_orders_casts_and_pads(spark):
    df = spark.createDataFrame([(1, "5", "x")], "a int, b string, extra string")
    out = S.conform(df, "b int, a bigint, c string")
    assert out.columns == ["b", "a", "c"] and tuple(out.first()) == (5, 1, None)


def test_schema_change_policies(spark):
    cur = StructType.fromDDL("id bigint, name string, n int, gone string")
    new = StructType.fromDDL("id bigint, name int, n bigint, added double")
    kinds = {c.column: c.kind for c in S.plan_schema_change(cur, new)}
    assert kinds == {"name": "retype", "n": "widen", "gone": "drop", "added": "add"}
    with pytest.raises(S.SchemaChangeError):
        S.evolved_schema(cur, new, on_destructive="error")
    kept = S.evolved_schema(cur, new, on_destructive="ignore", on_additive="allow")
    assert [f.name for f in kept.fields] == ["id", "name", "n", "gone", "added"]
    assert kept["n"].dataType.simpleString() == "bigint" and kept["name"].dataType.simpleString() == "string"
    full = S.evolved_schema(cur, new, on_destructive="allow", on_additive="ignore")
    assert [f.name for f in full.fields] == ["id", "name", "n"]


def test_time_vars_and_bounds():
    v = time_vars(dt.date(2024, 1, 1), dt.date(2024, 1, 10))
    assert v["start_ds"] == "2024-01-01" and v["end_ds"] == "2024-01-10"
    assert v["end_dt"] == dt.datetime(2024, 1, 10, 23, 59, 59, 999999)
    assert v["latest_ds"] == v["execution_ds"] == "2024-01-10"
    assert v["start_millis"] == 1_704_067_200_000
    assert typed_bound(dt.date(2024, 1, 2), "string") == "2024-01-02"
    assert typed_bound(dt.date(2024, 1, 2), "bigint") == 1_704_153_600_000


def test_chi_square_critical_value_close_to_table():
    assert abs(chi_square_critical_value(4) - 9.48773) < 0.05


def test_nested_fields_evolve(spark):
    stored = spark.createDataFrame([(1, (10, "a"))], "id int, addr struct<no:int, street:string>")
    batch = spark.createDataFrame([(2, ("b", "12345"))], "id int, addr struct<street:string, zip:string>")
    changes = {(c.column, c.kind) for c in S.plan_schema_change(stored.schema, batch.schema)}
    assert changes == {("addr.no", "drop"), ("addr.zip", "add")}
    with pytest.raises(S.SchemaChangeError):
        S.evolve_and_append(stored, batch)
    out = S.evolve_and_append(stored, batch, on_destructive="allow")
    assert out.schema.simpleString() == "struct<id:int,addr:struct<street:string,zip:string>>"
    assert sorted((r["id"], tuple(r["addr"])) for r in out.collect()) == [(1, ("a", None)), (2, ("b", "12345"))]


def test_incompatible_retype_drops_and_adds(spark):
    stored = spark.createDataFrame([(1, "not a number", [("x", 1)])], "id int, v string, items array<struct<a:string,b:int>>")
    batch = spark.createDataFrame([(2**40, 5, [(7, 2)])], "id long, v int, items array<struct<a:int,b:int>>")
    with pytest.raises(S.SchemaChangeError):
        S.evolve_and_append(stored, batch)
    out = S.evolve_and_append(stored, batch, on_destructive="allow").orderBy("id").collect()
    assert [(r.id, r.v, [tuple(i) for i in r["items"]]) for r in out] == [(1, None, [(None, 1)]), (2**40, 5, [(7, 2)])]
    assert not S._widens(S.LongType(), S.DecimalType(10, 2)) and S._widens(S.LongType(), S.DecimalType(21, 2))
