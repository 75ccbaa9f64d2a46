"""Operator units on small hand-built rows, including NULLs, repeats and edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions import macros as M
from tidemark.operators import audits as A
from tidemark.operators import diff as D
from tidemark.operators import incremental as I

T = dt.datetime


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_row_audits_ignore_null_predicates(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (None, ""), (4, "ab")], "id int, s string")
    assert rows(A.not_null(df, ["id"])) == Counter([(None, "")])
    assert rows(A.accepted_values(df, "s", ["a", ""])) == Counter([(4, "ab")])
    assert rows(A.not_empty_string(df, "s")) == Counter([(None, "")])
    assert rows(A.string_length_between(df, "s", 1, 1)) == Counter([(None, ""), (4, "ab")])
    assert rows(A.accepted_range(df, "id", 2, 3, condition=F.col("s").isNotNull())) == Counter([(1, "a"), (4, "ab")])
    assert rows(A.forall(df, [F.col("id") < 3])) == Counter([(4, "ab")])


def test_unique_values_returns_ranks_beyond_first(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id int")
    assert rows(A.unique_values(df, ["id"])) == Counter([(2,), (3,), (2,)])


def test_sequential_values_with_repeats_and_gaps(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 2, 3, 6, 7, 7, 7, 20, None]], "id long")
    assert rows(A.sequential_values(df, "id")) == Counter([(2, 2), (6, 3), (7, 7), (7, 7), (20, 7)])


def test_mutually_exclusive_ranges(spark):
    df = spark.createDataFrame(
        [("a", 0, 10), ("a", 10, 20), ("a", 15, 30), ("a", 40, 35), ("b", 0, 5), ("b", 0, 5)],
        "k string, lo long, hi long",
    )
    got = rows(A.mutually_exclusive_ranges(df, "lo", "hi", ["k"], bucket_width=7))
    assert got == Counter([("a", 10, 20, 15), ("a", 40, 35, None), ("b", 0, 5, 0)])


def test_statistic_audits(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (None,)], "x double")
    assert A.z_score(df, "x", 1).count() == 0
    assert rows(A.number_of_rows(df, 4)) == Counter([(4,)])
    assert A.number_of_rows(df, 3).count() == 0
    assert rows(A.not_constant(df, "x")) == Counter([(1,)])
    assert A.at_least_one(df.filter("x IS NULL"), "x").count() == 1
    assert A.at_least_one(df.filter("x > 5"), "x").count() == 0
    assert rows(A.not_null_proportion(df, "x", 0.9)) == Counter([(4, 3, 1)])


def test_chi_square_and_kl(spark):
    dep = spark.createDataFrame([("a", 1)] * 20 + [("b", 2)] * 20, "a string, b int")
    assert A.chi_square(dep, "a", "b", 3.84, dependent=True).count() == 0
    assert rows(A.chi_square(dep, "a", "b", 3.84, dependent=False).select("degrees_of_freedom")) == Counter([(1,)])
    same = spark.createDataFrame([(1, 1), (2, 2)], "s int, t int")
    assert A.kl_divergence(same, "s", "t", 0.0).count() == 0


def test_audit_report_fuses_and_enforces(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (2, 7)], "id int, v int")
    report = A.audit_report(df, [A.row_audit("v_null", F.col("v").isNull(), blocking=False), A.duplicate_rows_audit("dup", "id")])
    assert rows(report) == Counter([("v_null", False, 1), ("dup", True, 1)])
    with pytest.raises(A.BlockingAuditError):
        A.enforce(report)


def test_diff_precision_golden(spark):
    s = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.1233)], "key long, value double")
    t = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.1234321)], "key long, value double")
    three = D.diff_summary(D.row_diff(s, t, ["key"], decimals=3)).first()
    four = D.diff_summary(D.row_diff(s, t, ["key"], decimals=4)).first()
    assert (three["full_match_count"], three["partial_match_count"]) == (3, 0)
    assert (four["full_match_count"], four["partial_match_count"]) == (2, 1)


def test_diff_composite_null_keys_golden(spark):
    schema = "key_1 int, key_2 int, value int"
    src = [(1, 1, 1), (7, 4, 2), (None, 3, 3), (None, None, 3), (1, 2, 2), (4, None, 3), (2, 3, 2)]
    tgt = src + [(1, 6, 1), (1, 5, 3), (None, 2, 3)]
    d = D.row_diff(spark.createDataFrame(src, schema), spark.createDataFrame(tgt, schema), ["key_1", "key_2"])
    summary = D.diff_summary(d).first()
    assert (summary["source_count"], summary["target_count"], summary["full_match_count"]) == (7, 10, 7)
    grains = rows(D.grain_check(spark.createDataFrame(src, schema), "key_1", "source"))
    assert grains == Counter([("source", 7, 4, 2, 1)])


def test_diff_with_itself_is_clean(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    d = D.row_diff(df, df, ["k"])
    assert D.diff_summary(d).first()["match_pct"] == 100.0
    assert D.diff_samples(d).count() == 0


def test_result_diff_counts_multiset_surplus(spark):
    e = spark.createDataFrame([(1,), (1,), (1,), (2,)], "x int")
    a = spark.createDataFrame([(1,), (3,), (3,)], "x int")
    assert rows(D.result_diff(e, a)) == Counter([("missing", 1), ("missing", 1), ("missing", 2), ("unexpected", 3), ("unexpected", 3)])


def test_normalized_key_formats(spark):
    df = spark.createDataFrame([(7, dt.date(2024, 1, 2), None), (1, None, 4.5)], "id long, d date, p double")
    got = [r[0] for r in df.select(D.normalized_key(df, ["id", "d", "p"])).collect()]
    assert got == ["7,2024-01-02,", "1,,4.500"]


def test_merge_by_unique_key_golden(spark):
    schema = "id int, ds string"
    target = spark.createDataFrame([(1, "2022-01-01"), (2, "2022-01-02"), (3, "2022-01-03")], schema)
    batch = spark.createDataFrame([(2, "2022-01-10"), (4, "2022-01-04"), (5, "2022-01-05")], schema)
    assert rows(I.by_unique_key(target, batch, ["id"])) == Counter(
        [(1, "2022-01-01"), (2, "2022-01-10"), (3, "2022-01-03"), (4, "2022-01-04"), (5, "2022-01-05")]
    )
    nulls = spark.createDataFrame([(None, "x")], schema)
    assert I.by_unique_key(nulls, nulls, ["id"]).count() == 2


def test_merge_clauses_and_filter(spark):
    schema = "id int, a int, b int"
    t = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 3)], schema)
    s = spark.createDataFrame([(1, 10, None), (2, 20, 20), (4, 40, 40)], schema)
    out = I.merge(t, s, ["id"], when_matched=[
        I.WhenMatched(condition=I.s("b").isNull()),
        I.WhenMatched(update={"a": I.s("a")}),
    ])
    assert rows(out) == Counter([(1, 1, 1), (2, 20, 2), (3, 3, 3), (4, 40, 40)])
    filtered = I.merge(t, s, ["id"], merge_filter=I.t("id") > 1)
    assert rows(filtered) == Counter([(1, 1, 1), (1, 10, None), (2, 20, 20), (3, 3, 3), (4, 40, 40)])


def test_partition_and_range_kinds(spark):
    schema = "id int, d string"
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], schema)
    b = spark.createDataFrame([(9, "b"), (8, None)], schema)
    assert rows(I.by_partition(t, b, ["d"])) == Counter([(1, "a"), (9, "b"), (8, None)])
    r = I.by_time_range(t, spark.createDataFrame([(7, "a"), (6, "c"), (5, None)], schema), "d", "a", "b")
    assert rows(r) == Counter([(3, None), (7, "a")])


def test_macros(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    got = df.select(M.safe_add("a", "b", "c"), M.safe_sub("a", "b", "c"), M.safe_div("a", "b")).collect()
    assert [tuple(r) for r in got] == [(4, -2, None), (None, None, None)]
    k1 = df.select(M.surrogate_key("a", "b")).collect()
    k2 = df.select(M.surrogate_key("b", "a")).collect()
    assert k1 != k2
    spine = M.date_spine(spark, "month", "2024-01-15", "2024-03-01")
    assert [r[0] for r in spine.collect()] == [dt.date(2024, 1, 15), dt.date(2024, 2, 15)]
    with pytest.raises(ValueError):
        M.date_spine(spark, "day", "2024-02-01", "2024-01-01")
    u = M.union_common(
        spark.createDataFrame([(1, "x")], "id int, s string"), spark.createDataFrame([("y", 2)], "s string, id long")
    )
    assert u.columns == ["s"]
    assert M.all_of() is not None and M.any_of(None) is not None


def test_latest_and_earliest_by(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 5, "e"), (1, None, "n"), (2, 1, "a")], "k int, t int, v string")
    assert rows(M.latest_by(df, ["k"], ["t"])) == Counter([(1, 5, "e"), (2, 1, "a")])
    assert rows(M.deduplicate(df, ["k"], [F.col("t").asc_nulls_last()])) == Counter([(1, 3, "c"), (2, 1, "a")])


def test_pivot_absent_values_are_zero(spark):
    df = spark.createDataFrame([("d1", 1), ("d1", 1), ("d2", 2)], "d string, item int")
    got = rows(df.groupBy("d").agg(*M.pivot_columns("item", [1, 2, 3], prefix="item_")))
    assert got == Counter([("d1", 2, 0, 0), ("d2", 0, 1, 0)])


def test_patterns_end_with_the_text(spark):
    df = spark.createDataFrame([("http://a.b/c\n", "a@b.cd\n", "123e4567-e89b-12d3-a456-426614174000\n")], "url string, email string, uuid string")
    assert A.valid_url(df, "url").count() == A.valid_email(df, "email").count() == A.valid_uuid(df, "uuid").count() == 1


def test_chi_square_of_billions_of_rows(spark, monkeypatch):
    cells = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", "p"), ("y", "q")], "a string, b string")
    monkeypatch.setattr(F, "count", lambda _: F.sum(F.lit(3 * 10**9)))  # each row stands for so many
    assert A.chi_square(cells, "a", "b", 1.0, dependent=False).count() == 0


def test_repeats_of_a_hot_value_are_expanded_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(A, "RANKS_PER_ROW", 3)
    df = spark.createDataFrame([(v,) for v in [1] * 8 + [2, 2, 3, None, None]], "v int")
    assert sorted(r[0] for r in A.unique_values(df, ["v"]).collect()) == [2, 2, 2, 3, 4, 5, 6, 7, 8]
