"""DataFrame operators on small rows built here, including NULLs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates, columns, quality, sorting, upsert


def test_filter_above_is_strict(spark):
    df = spark.createDataFrame([(149,), (150,), (151,), (None,)], "c long")
    assert [r[0] for r in columns.filter_above(df, "c", 150).collect()] == [151]


def test_conform_to_schema(spark):
    df = spark.createDataFrame([(1, "b", "a")], "count int, ORIGIN string, DEST string")
    out = columns.conform_to_schema(df, "DEST string, ORIGIN string, count bigint")
    assert out.columns == ["DEST", "ORIGIN", "count"] and out.schema["count"].dataType.simpleString() == "bigint"
    with pytest.raises(ValueError):
        columns.conform_to_schema(df, "missing string")


def test_drop_and_rename_refuse_unknown(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        columns.drop_columns(df, "b")
    with pytest.raises(ValueError):
        columns.rename_columns(df, {"b": "c"})


def test_null_profiles_ignore_nan_and_empty(spark):
    df = spark.createDataFrame([(float("nan"), "", None), (1.0, " ", 3)], "x double, s string, n int")
    counts = quality.null_counts(df).first().asDict()
    assert counts == {"x": 0, "s": 0, "n": 1}
    assert quality.drop_null_rows(df).count() == 1
    assert [r["null_cells"] for r in quality.nulls_per_row(df).collect()] == [1, 0]


def test_fill_text_only(spark):
    df = spark.createDataFrame([(None, None)], "s string, n int")
    assert tuple(quality.fill_nulls(df, "0").first()) == ("0", None)


def test_count_nulls_in_refuses_unknown(spark):
    df = spark.createDataFrame([(None,)], "a string")
    assert tuple(quality.count_nulls_in(df, "a").first()) == ("a", 1)
    with pytest.raises(ValueError):
        quality.count_nulls_in(df, "b")


def test_validate_numeric_and_non_empty(spark):
    vals = ["5", "55", "5.5", "5.", ".5", "-55", "1e5", "M", "", " ", None, "5\n"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert tuple(quality.validate_numeric(df, ["s"]).first()) == ("s", 3, 8, 1)
    assert tuple(quality.validate_non_empty(df, ["s"]).first()) == ("s", 1, 1, 10)
    with pytest.raises(TypeError):
        quality.validate_numeric(spark.createDataFrame([(1,)], "n int"), ["n"])


def test_replace_values_exact(spark):
    df = spark.createDataFrame([("M", "Multi"), ("m", None), ("XL", "Black")], "Size string, Color string")
    out = quality.replace_values(df, {"Size": {"M": "Medium", "XL": "Extra Large"},
                                      "Color": {"Multi": "Multicolour"}})
    assert [tuple(r) for r in out.collect()] == [("Medium", "Multicolour"), ("m", None),
                                                 ("Extra Large", "Black")]


def test_column_max_guards(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "n int, s string")
    assert tuple(aggregates.column_max(df, "n").first()) == ("n", 1)
    with pytest.raises(TypeError):
        aggregates.column_max(df, "s")
    with pytest.raises(ValueError):
        aggregates.column_max(df, "zz")


def test_aggregate_forms_agree(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (1, None, 5.0), (None, 1.0, 1.0)], "k int, c double, p double")
    a = aggregates.aggregate_by(df, ["k"], F.min("c").alias("c"), F.avg("p").alias("p"))
    b = aggregates.aggregate_by_spec(df, ["k"], {"c": "min", "p": "avg"}, {"c": "c", "p": "p"})
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_fold_sum_and_collect_sorted(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", -1.0), ("a", 2.0), ("b", 5.0)], "k string, v double")
    out = aggregates.collect_sorted(df, ["k"], "v", "vs").select("k", "vs", aggregates.fold_sum("vs").alias("t"))
    got = {r["k"]: (r["vs"], r["t"]) for r in out.collect()}
    assert got == {"a": ([-1.0, 2.0, 2.0], 3.0), "b": ([5.0], 5.0)}


def test_collect_ordered_ties_by_value(spark):
    df = spark.createDataFrame([("t", 2, "Mr. B"), ("t", 1, "Ms. Z"), ("t", 2, "Mr. A"), ("t", 2, "Mr. A")],
                               "k string, o int, v string")
    out = aggregates.collect_ordered(df, ["k"], ["o"], "v", "labels").first()
    assert out["labels"] == ["Ms. Z", "Mr. A", "Mr. A", "Mr. B"]


def test_top_k_and_sort(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "s string")
    assert [r[0] for r in sorting.sort_ascending(df, "s").collect()] == [None, "B", "a", "b"]
    assert [r[0] for r in sorting.top_k(df, ["s"], 2).collect()] == [None, "B"]
    assert [r[0] for r in sorting.sort_descending(df, "s").collect()] == ["b", "a", "B", None]


def test_upsert_semantics(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (None, "z")], "k int, v string")
    merged = upsert.upsert(target, source, "k", ["v"])
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        [(1, "x"), (1, "x"), (2, None), (None, "d"), (3, "y"), (None, "z")], key=repr)


def test_upsert_ambiguous_key(spark):
    target = spark.createDataFrame([(1, "a"), (4, "q")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "x"), (5, "n"), (5, "n")], "k int, v string")
    conflicts = upsert.upsert_conflicts(target, source, "k")
    assert [tuple(r) for r in conflicts.collect()] == [(1, 2, 1)]
    with pytest.raises(ValueError):
        upsert.upsert(target, source, "k", ["v"])
    result = upsert.merge(target, source, "k", ["v"])
    assert result.rejected.count() == 2
    assert sorted(map(tuple, result.merged.collect()), key=repr) == sorted(
        [(1, "a"), (4, "q"), (5, "n"), (5, "n")], key=repr)


def test_upsert_without_broadcast_matches(spark):
    target = spark.createDataFrame([(1, "a"), (None, "d"), (2, "c")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    small = upsert.merge(target, source, "k", ["v"]).merged
    big = upsert.merge(target, source, "k", ["v"], max_broadcast_rows=0).merged
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, big.collect()), key=repr)


def test_apply_correction_reaches_all_days(spark):
    df = spark.createDataFrame([("Open", 1, "d1", 7), ("Open", 2, "d2", 7), ("Open", 3, "d1", 8),
                                ("Open", 4, "d1", 7)], "action string, t int, day string, dev int")
    out = upsert.apply_correction(df, (F.col("dev") == 7) & (F.col("day") == "d1"), {"action": "Close"}, "dev")
    assert sorted(tuple(r) for r in out.collect()) == [("Close", 1, "d1", 7), ("Close", 2, "d2", 7),
                                                       ("Close", 4, "d1", 7), ("Open", 3, "d1", 8)]
    none = upsert.apply_correction(df, F.col("day") == "zz", {"action": "Close"}, "dev")
    assert sorted(tuple(r) for r in none.collect()) == sorted(tuple(r) for r in df.collect())


def test_enrich_keeps_unmatched(spark):
    facts = spark.createDataFrame([("A",), (None,), ("null",), ("zz",)], "code string")
    dim = spark.createDataFrame([("A", "Alpha"), ("null", "Bad")], "code3 string, country string")
    dim = dim.where(F.col("code3") != "null")
    out = upsert.enrich_with_dimension(facts, dim, "code", "code3", ["country"])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("A", "Alpha"), (None, None), ("null", None), ("zz", None)], key=repr)


def test_top_k_large_k_path_is_exact(spark):
    rows = [(f"t{i % 97:03d}", i % 5 if i % 11 else None) for i in range(3000)] + [(None, 1), (None, None)]
    df = spark.createDataFrame(rows, "t string, s int")
    expected = [tuple(r) for r in df.orderBy(F.col("t").asc_nulls_first(), F.col("s").asc_nulls_first())
                .limit(1200).collect()]
    got = [tuple(r) for r in sorting.top_k(df, ["t", "s"], 1200, heap_rows=10).collect()]
    assert got == expected
    assert sorting.top_k(df, ["t", "s"], 5000, heap_rows=10).count() == 3002


def test_small_column_helpers(spark):
    df = spark.createDataFrame([(1, "2", None), (2, "x", 3.5)], "a int, b string, c double")
    assert columns.project_sql(df, "a * 2 AS d").collect()[1]["d"] == 4
    assert columns.set_columns(df, {"e": 7, "a": F.col("a") + 1}).select("a", "e").first() == (2, 7)
    assert [r[0] for r in columns.cast_columns(df, {"b": "int"}).select("b").collect()] == [2, None]
    assert columns.filter_all(df, "a > 0", F.col("c").isNotNull()).count() == 1
    assert columns.filter_equals(df, "b", "x").count() == 1
    assert columns.rename_columns(df, {"a": "z"}).columns == ["z", "b", "c"]


def test_small_aggregates(spark):
    df = spark.createDataFrame([("s", 1, 2.0), ("s", None, 1.0), ("t", 3, None)], "k string, n int, x double")
    assert aggregates.count_rows(df).first()["rows"] == 3
    assert aggregates.count_rows(df, "n IS NOT NULL").first()["rows"] == 2
    assert aggregates.summarize(df, ["n"]).first().asDict() == {"sum_n": 4.0, "avg_n": 2.0, "min_n": 1.0}
    sums = {r["k"]: (r["sum(n)"], r["sum(x)"]) for r in aggregates.sum_numeric_by(df, "k").collect()}
    assert sums == {"s": (1, 3.0), "t": (3, None)}
    assert aggregates.distinct_rows(df.union(df)).count() == 3
    assert sorted(tuple(r) for r in aggregates.count_by(df, "k").collect()) == [("s", 2), ("t", 1)]
