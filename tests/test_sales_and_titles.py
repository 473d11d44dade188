"""Frequent pairs, customer scores, version changes and the film table against brute force."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import snapshots
from tidemark.operators.baskets import frequent_pairs
from tidemark.operators.ranking import score_starts
from tidemark.operators.sorting import top_k
from tidemark.plans import titles


@pytest.mark.parametrize("support, broadcast_rows", [(0.1, 1000), ("0.3", 0), (Fraction(1, 3), 1000), (1, 1000)])
def test_frequent_pairs(spark, support, broadcast_rows):
    pick = random.Random(3)
    lines = [(f"b{b}", f"i{min(pick.randrange(9), pick.randrange(9))}") for b in range(30) for _ in range(pick.randrange(1, 12))]
    lines += [("huge", f"i{i}") for i in range(400)] + [("huge", None), (None, "i1"), ("b1", "I1")]
    found = {r[:2]: r[2:] for r in map(tuple, frequent_pairs(spark.createDataFrame(lines, "b string, i string"), "b", "i", support, broadcast_rows).collect())}
    baskets = {}
    for b, i in lines:
        if b and i:
            baskets.setdefault(b, set()).add(i)
    n, has = len(baskets), lambda *items: sum(set(items) <= held for held in baskets.values())
    expected = {}
    for a, b in permutations({i for held in baskets.values() for i in held if has(i) >= Fraction(str(support)) * n}, 2):
        if has(a, b) >= Fraction(str(support)) * n:
            expected[a, b] = (has(a, b), has(a, b) / n, pytest.approx(has(a, b) / has(a)), pytest.approx(has(a, b) * n / has(a) / has(b)))
    assert found == expected
    with pytest.raises(ValueError):
        frequent_pairs(spark.createDataFrame(lines, "b string, i string"), "b", "i", 0)


def test_scores_of_ties(spark):
    values = [1] * 7 + [2] * 2 + [3] * 4 + [9]
    starts = score_starts(spark.createDataFrame([(v,) for v in values], "v int").repartition(5), "v", 5)
    score = lambda v: max(s for s, least in starts if v >= least)
    assert [score(v) for v in values] == [1 + 5 * sum(o < v for o in values) // len(values) for v in values]


def test_changes_between_versions(spark):
    rows = [[("a", 1.5, None), ("a", 1.5, None), ("b", 0.0, 1)], [("a", 1.5, None), ("b", 0.0, 1), ("c", None, 2), ("c", None, 2)]]
    for i, state in enumerate(rows):
        snapshots.append_snapshot(spark.createDataFrame(state, "k string, price double, n int"), "versions_compared", i, "2026-04-01 00:00", "WRITE")
    found = lambda a, b: sorted(map(tuple, snapshots.snapshot_changes(spark, "versions_compared", a, b).collect()))
    assert found(0, 1) == [("a", 1.5, None, "removed", 1), ("c", None, 2, "added", 2)]
    assert found(1, 0) == [("a", 1.5, None, "added", 1), ("c", None, 2, "removed", 2)]
    assert found(1, 1) == []
    with pytest.raises(ValueError):
        found(0, 7)


def test_versions_are_dealt_out_before_rows_are_counted(spark):
    state = lambda zero, last: spark.createDataFrame(
        [(i, zero, {"a": 1, "b": i}) for i in range(99)] + [(last, 1.5, None)] * 3, "n int, price double, tags map<string, int>")
    for i, rows in enumerate([state(0.0, -1), state(-0.0, -2)]):
        snapshots.append_snapshot(rows, "versions_dealt_out", i, "2026-04-01 00:00", "WRITE")
    changed = snapshots.snapshot_changes(spark, "versions_dealt_out", 0, 1)
    assert sorted(map(tuple, changed.collect())) == [(-2, 1.5, None, "added", 3), (-1, 1.5, None, "removed", 3)]
    changed.createOrReplaceTempView("changes_of_versions")
    plan = spark.sql("EXPLAIN SELECT * FROM changes_of_versions").first()[0]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_title_mart(spark):
    film = "imdb_title_id string, title string, year string, genre string, duration int"
    made = spark.createDataFrame([("t1", "One", "TV Movie 2005", " Drama ,, War", 90), ("t2", "Two", "198", "Drama", 80), ("t3", "Three", "1999", "", None)], film)
    ratings = spark.createDataFrame([("t1", 6.5, 10)] * 2, "imdb_title_id string, weighted_average_vote double, total_votes long")
    people = spark.createDataFrame([("p1", "Ann"), ("p2", "Bo"), ("p3", "Bo")], "imdb_name_id string, name string")
    credits = [("t1", 3, "p1", "director"), ("t1", 2, "p2", "director"), ("t1", 1, "p1", "actress"), ("t1", 2, "p3", "director"), ("t1", 9, "p2", "director"),
               ("t1", 5, "p1", "actor"), ("t1", 4, "gone", "actor"), ("t1", 4, "gone", "director"), ("t2", 1, "p1", "writer"), (None, 1, "p1", "actor")]
    credits = spark.createDataFrame(credits * 2, "imdb_title_id string, ordering int, imdb_name_id string, category string")
    found = {r[0]: r[1:] for r in map(tuple, titles.build_title_mart(made, ratings, credits, people, "titles_made").collect())}
    assert found == {"t1": ("One", 2005, ["Drama", "War"], 90, 6.5, 10, ["Bo", "Bo", "Ann"], 1),
                     "t2": ("Two", None, ["Drama"], 80, None, None, [], 0), "t3": ("Three", 1999, [], None, None, None, [], 0)}


@pytest.fixture
def small_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_large_top_k_stays_in_several_partitions(spark, small_partitions):
    df = spark.range(0, 20_000, 1, 6).select((F.col("id") * 7919 % 5_003).alias("v"), "id")
    first = top_k(df, ["v", "id"], 9_000, heap_rows=100)
    rows = list(map(tuple, first.collect()))
    assert rows == sorted((i * 7919 % 5_003, i) for i in range(20_000))[:9_000]
    assert first.select(F.spark_partition_id()).distinct().count() > 1
