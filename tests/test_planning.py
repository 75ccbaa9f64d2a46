"""Dependent models, calendar units, join paths, nested schema changes, derived partitions, recent events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import intervals as V
from tidemark.operators.join_paths import JoinPathError, Relation, join_path, with_dimensions
from tidemark.operators.recent import recent_events
from tidemark.plans import preview_jobs
from tidemark.sources.derived import DerivedPartitions
from tidemark.sources.schema import SchemaChangeError, conform, evolved_schema, plan_schema_change
from tidemark.sources.tables import Sources
from tidemark.sources.warehouse import Warehouse

MS = 86_400_000


def ms(*day: int) -> int:
    return (dt.date(*day) - dt.date(1970, 1, 1)).days * MS


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# ---------------------------------------------------------------- calendar units
def test_months_and_years(spark):
    ranges = spark.createDataFrame([(1, ms(2023, 12, 15), ms(2024, 2, 29)), (2, ms(2024, 3, 1), ms(2024, 3, 1))], "k int, start_ts long, end_ts long")
    cuts = [ms(2023, 12, 15), ms(2024, 1, 1), ms(2024, 2, 1), ms(2024, 2, 29)]
    assert rows(V.expand_range(ranges, "month", carry=["k"])) == [(1, a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = spark.createDataFrame([(1,), (3,)], "k int")
    covered = spark.createDataFrame([(1, ms(2024, 1, 31), ms(2024, 4, 1))], "k int, start_ts long, end_ts long")
    missing = V.missing_intervals(covered, keys, ["k"], ms(2024, 1, 1), ms(2024, 5, 1), "month")
    months = [ms(2024, m, 1) for m in range(1, 6)]
    assert rows(missing) == sorted([(1, *months[:2]), (1, *months[3:]), *((3, a, b) for a, b in zip(months, months[1:], strict=False))], key=str)
    assert rows(V.batch_intervals(missing, ["k"], "month", 3)) == sorted(
        [(1, *months[:2], 1), (1, *months[3:], 1), (3, months[0], months[3], 3), (3, *months[3:], 1)], key=str
    )


def test_align_to_calendar_units():
    days = dt.date(2024, 3, 20), dt.date(2024, 4, 10)
    assert V.align_interval(*days, "month") == (ms(2024, 3, 1), ms(2024, 4, 1))
    assert V.align_interval(*days, "month", expand=True) == (ms(2024, 3, 1), ms(2024, 5, 1))
    assert V.align_interval(*days, "year", expand=True) == (ms(2024, 1, 1), ms(2025, 1, 1))
    assert V.align_interval(dt.date(2024, 4, 1), dt.date(2024, 4, 30), "month", expand=True) == (ms(2024, 4, 1), ms(2024, 5, 1))


# ---------------------------------------------------------------- join paths
def test_join_paths(spark):
    def table(columns: str, *values):
        return spark.createDataFrame(list(values), columns)

    relations = {
        "items": Relation(table("order_id int, n int", (1, 2), (1, 2), (9, 1), (None, 1)), references={"order": "order_id"}),
        "orders": Relation(table("id int, who int", (1, 7), (2, None)), {"order": "id"}, {"person": "who"}),
        "people": Relation(table("id int, city int", (7, 70)), {"person": "id"}, {"city": "city"}),
        "cities": Relation(table("id int, country string", (70, "x")), {"city": "id"}),
        "visits": Relation(table("person int, page string", (7, "a"), (7, "b")), references={"person": "person"}),
    }
    assert [step.table for step in join_path(relations, "items", "city")] == ["orders", "people"]
    assert rows(with_dimensions(relations, "items", ["city", "who"])) == sorted([(1, 2, 70, 7), (1, 2, 70, 7), (9, 1, None, None), (None, 1, None, None)], key=str)
    with pytest.raises(JoinPathError, match="more than 3 tables"):
        join_path(relations, "items", "country")
    with pytest.raises(JoinPathError, match="many rows to many"):
        join_path(relations, "orders", "page")
    with pytest.raises(JoinPathError, match="no table has both"):
        join_path(relations, "orders", "colour")


# ---------------------------------------------------------------- schema changes within lists and maps
def test_changes_inside_lists_and_maps(spark):
    old = spark.createDataFrame([(1, [(1, "5"), (2, None)], {"k": (1,)}), (2, None, {})], "id int, l array<struct<a:int,b:string>>, m map<string,struct<a:int>>")
    new = spark.createDataFrame([], "id int, l array<struct<a:bigint,b:int,c:string>>, m map<string,struct<a:int,z:int>>").schema
    kinds = {(c.column, c.kind) for c in plan_schema_change(old.schema, new)}
    assert kinds == {("l.element.a", "widen"), ("l.element.b", "retype"), ("l.element.c", "add"), ("m.value.z", "add")}
    with pytest.raises(SchemaChangeError):
        evolved_schema(old.schema, new)
    target = evolved_schema(old.schema, new, on_destructive="allow")
    got = [r.asDict(recursive=True) for r in conform(old, target, renew=True).orderBy("id").collect()]
    assert got == [
        {"id": 1, "l": [{"a": 1, "b": None, "c": None}, {"a": 2, "b": None, "c": None}], "m": {"k": {"a": 1, "z": None}}},
        {"id": 2, "l": None, "m": {}},
    ]


def test_field_added_in_a_list_needs_no_permission(spark):
    old, new = (spark.createDataFrame([], f"l array<struct<a:int{more}>>").schema for more in ("", ",b:int"))
    assert evolved_schema(old, new).simpleString() == new.simpleString()


# ---------------------------------------------------------------- derived partitions
def test_derived_partitions_hold_any_value(spark):
    wh = Warehouse.scratch(spark)
    names = ["", None, "a/b=c %20", "A/B=C %20", "x" * 400, "null"]
    first = spark.createDataFrame([(i, name, i % 2) for i, name in enumerate(names)], "id int, name string, n int")
    table = DerivedPartitions(wh, "archive", first.schema, {"by_name": F.col("name")})
    assert table.merge(first, ["id"]) == len(names)
    more = spark.createDataFrame([(10, "", 1), (0, "", 0), (10, "", 1)], first.schema)
    for _ in range(2):  # the second time changes nothing
        assert table.merge(more, ["id"]) == 1
        assert rows(table.read()) == sorted([*map(tuple, first.collect()), (10, "", 1)], key=str)
    assert rows(table.read(by_name="")) == [(0, "", 0), (10, "", 1)]
    assert table.merge(more.limit(0), ["id"]) == 0


# ---------------------------------------------------------------- recent events
def test_recent_events_equal_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    moments = [(i, rng.choice([1, 1, 1, 2, None]), rng.randrange(500)) for i in range(300)]
    events = [(rng.choice([1, 1, 1, 3, None]), rng.randrange(-50, 500)) for _ in range(400)]
    want = []
    for i, who, at in moments:
        seen = [t for k, t in events if k is not None and k == who and at - 30 <= t <= at]
        want += [(i, len(seen), max(seen))] if seen else []
    m, e = spark.createDataFrame(moments, "id long, who int, at long"), spark.createDataFrame(events, "who int, at long")
    assert rows(recent_events(m, e, "who", 30, bucket=17)) == sorted(want, key=str)


# ---------------------------------------------------------------- preview of a change
def test_promotion_exposes_the_built_version(spark, small):
    wh = Warehouse.scratch(spark)
    preview_jobs.build_versions(wh, Sources(spark, small))
    before, changed = rows(wh.read(preview_jobs.TABLE)), rows(wh.read(preview_jobs.CHANGED))
    assert before != changed
    preview_jobs.promote_changed(wh)
    assert rows(wh.read(preview_jobs.TABLE)) == changed
