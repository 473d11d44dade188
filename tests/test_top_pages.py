"""Daily top pages and the SQL tables of the hops, with late, repeated and broken messages."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from tidemark.operators.ranking import rows_below, running_total, top_positions
from tidemark.plans import edits
from tidemark.streaming import medallion as m
from pyspark.sql import functions as F

NOON = dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc)


def _messages(n=400, seed=2):
    """Made-up broker messages: few pages with many ties, some redelivered, some days late."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        day = pick.randrange(3)
        payload = {"namespace": pick.choice(["article", "article", "talk", None]), "wikipedia": pick.choice(["a", "b", None]),
                   "page": pick.choice(["P", "p", "P ", "Q", "R", "S", "é", "é", None]), "isAnonymous": True,
                   "timestamp": (NOON - dt.timedelta(days=day, milliseconds=i)).isoformat().replace("+00:00", "Z")}
        value = pick.choice([json.dumps(payload)] * 9 + ["{broken"]).encode()
        rows.append((None, value, "edits", i % 3, i, NOON, 0))
    return rows + pick.sample(rows, 60)


def _expected(rows, k):
    counts = Counter()
    for value in {r[2:5]: r[1] for r in rows}.values():
        if value != b"{broken":
            e = json.loads(value)
            if e["namespace"] == "article" and e["wikipedia"] and e["page"]:
                counts[dt.date.fromisoformat(e["timestamp"][:10]), e["wikipedia"], e["page"]] += 1
    ranked = {(*p, n, 1 + sum(o > n for q, o in counts.items() if q[0] == p[0])) for p, n in counts.items()}
    return {r for r in ranked if r[4] <= k}


@pytest.mark.parametrize("copies_within", [None, "1 hour"])
def test_top_pages_after_restarts(spark, tmp_path, copies_within):
    rows = _messages()
    random.Random(7).shuffle(rows)
    source, table, seen = str(tmp_path / "messages"), f"top_{copies_within and 'bounded'}", []
    for start in range(0, len(rows), 120):
        for half in (rows[start:start + 60], rows[start + 60:start + 120]):
            spark.createDataFrame(half, m.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            seen += half
        found = edits.keep_top_pages(spark, source, table, str(tmp_path / "checkpoint"), 4, copies_within, max_files_per_trigger=1)
        assert set(map(tuple, found.collect())) == _expected(seen, 4) and found.count() == len(_expected(seen, 4))


def test_later_batches_show_under_both_names(spark, tmp_path):
    source, root = str(tmp_path / "edit_messages.parquet"), str(tmp_path / "hops")
    rows = _messages(100)
    spark.createDataFrame(rows[:70], m.MESSAGE_SCHEMA).write.parquet(source)
    total = lambda: {r["table_name"]: r["n"] for r in edits.hop_tables_audit(
        spark, str(tmp_path), root, "raw_edits", "refined_edits").groupBy("table_name").agg(F.sum("edits").alias("n")).collect()}
    assert total() == {"raw_edits": 70, "refined_edits": 70}
    spark.createDataFrame(rows[70:], m.MESSAGE_SCHEMA).write.mode("append").parquet(source)
    m.run_bronze(spark, source, f"{root}/bronze", f"{root}/_checkpoints/bronze")
    assert spark.table("raw_edits").count() == len(rows) and spark.table("refined_edits").count() == 70
    m.run_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/_checkpoints/silver")
    assert spark.table("refined_edits").count() == len(rows)


def test_names_exist_before_the_first_batch(spark, tmp_path):
    m.register_stream_table(spark, "no_edits", str(tmp_path / "none"), m.BRONZE_SCHEMA)
    assert spark.table("no_edits").columns == m.BRONZE_SCHEMA.names and spark.table("no_edits").count() == 0


def test_gold_stays_readable_while_a_newer_one_is_written(spark, tmp_path):
    write, path = m._persist_totals(str(tmp_path / "gold")), str(tmp_path / "gold")
    for batch in range(6):
        write(spark.createDataFrame([("AAA", batch + 1)], "countryCode string, total long"), batch)
        before = m.read_gold(spark, path)
        write(spark.createDataFrame([("AAA", batch + 2)], "countryCode string, total long"), batch + 1)
        assert [tuple(r) for r in before.collect()] == [("AAA", batch + 1)]
        assert [tuple(r) for r in m.read_gold(spark, path).collect()] == [("AAA", batch + 2)]


def test_ranks_from_counts(spark):
    pick = random.Random(1)
    values = [pick.choice([None, *range(40)]) for _ in range(500)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, v int").repartition(7)
    key = lambda v: -1 if v is None else v
    assert {r["v"]: r["below"] for r in rows_below(df, "v").collect()} == {v: sum(key(o) < key(v) for o in values) for v in set(values)}
    numbered = running_total(df, [F.col("v")], F.lit(1), "n").collect()
    assert sorted(r["n"] for r in numbered) == list(range(500)) and [r["v"] for r in sorted(numbered, key=lambda r: r["n"])] == sorted(values, key=key)
    for broadcast_rows in (0, 1000):
        found = {tuple(r) for r in top_positions(df, "g", "v", 3, broadcast_rows).collect()}
        ranked = {(g, v, 1 + sum(key(o) > key(v) for o in values[g::3])) for g in range(3) for v in values[g::3]}
        assert found == {r for r in ranked if r[2] <= 3}
