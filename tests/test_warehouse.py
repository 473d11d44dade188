"""Refund matching against a step-by-step version, and what reloads and erasure leave in storage."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.operators import snapshots
from tidemark.operators.matching import first_in_first_out
from tidemark.plans import warehouse
from tidemark.sources.writers import replace_partitions, write_partitioned


def settled(entries):
    """Rows (group, taker, giver, units), by taking unit after unit."""
    found = Counter()
    for group in {e[0] for e in entries}:
        givers = sorted([at, tie, n] for g, at, tie, n, taking in entries if g == group and not taking)
        for at, tie, n in sorted((at, tie, n) for g, at, tie, n, taking in entries if g == group and taking):
            for _ in range(n):
                giver = next((x for x in givers if x[2] and x[0] <= at), None)
                if giver:
                    giver[2] -= 1
                found[group, (tie, at), giver and (giver[1], giver[0])] += 1
    return sorted(((*k, n) for k, n in found.items()), key=repr)


def test_takers_take_from_the_oldest_givers(spark):
    pick = random.Random(8)
    entries = {(pick.randrange(12), pick.randrange(8), f"i{pick.randrange(30)}", pick.random() < 0.45): pick.randrange(1, 7) for _ in range(300)}
    entries = [(g, at, tie + "C" * taking, n, taking) for (g, at, tie, taking), n in entries.items()]
    entries += [(99, 1, "C1", 4, True), (98, 1, "1", 4, False)]
    df = spark.createDataFrame(entries, "g int, at int, tie string, n long, taking boolean")
    found = first_in_first_out(df, ["g"], "at", "tie", "n", "taking").collect()
    assert sorted(((r.g, tuple(r.taker), r.giver and tuple(r.giver), r.units) for r in found), key=repr) == settled(entries)


def test_rows_of_a_return_add_up_to_its_units(spark, sf001, odd):
    for folder in (sf001, odd):
        found = warehouse.returns_matched(spark, folder).groupBy("CustomerID", "StockCode", "return_invoice", "returned_at").agg(F.sum("units").alias("n"))
        lines = spark.read.parquet(f"{folder}/invoice_lines.parquet").where("CustomerID is not null and Quantity < 0 and InvoiceNo like 'C%'")
        lines = lines.where(F.try_to_timestamp("InvoiceDate", F.lit("M/d/yyyy H:mm")).isNotNull())
        assert found.agg(F.sum("n")).first()[0] == lines.agg(-F.sum("Quantity")).first()[0]


def test_reload_replaces_whole_days_only(spark, tmp_path):
    path, schema = f"{tmp_path}/days", "x int, day string"
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], schema), path, ["day"])
    files = lambda day: {f.name for f in Path(path).glob(f"day={day}/*.parquet")}
    rows = lambda: sorted(map(tuple, spark.read.schema(schema).parquet(path).collect()), key=repr)
    kept = files("b")
    delivery = spark.createDataFrame([(9, "a"), (8, None), (8, None)], schema)
    for df in (delivery, delivery, delivery.limit(0)):
        replace_partitions(df, path, ["day"])
        assert rows() == sorted([(9, "a"), (3, "b"), (8, None), (8, None)], key=repr)
    assert files("b") == kept


def test_erased_from_every_state(spark):
    table = "erasure_tested"
    for i, state in enumerate([[(1, "a"), (2, "b"), (None, "c")], [(1, "a"), (1, "a")], [(2, "b")]]):
        snapshots.append_snapshot(spark.createDataFrame(state, "id int, v string"), table, i, "2026-04-01 00:00", "WRITE")
    erase = lambda *ids: sorted((r.snapshot_id, r.rows_removed, r.rows) for r in snapshots.erase_from_snapshots(
        spark, table, spark.createDataFrame([(i,) for i in ids], "id int"), "id").collect())
    assert erase(7, None) == [(0, 0, 3), (1, 0, 2), (2, 0, 1)]
    assert erase(1, 1) == [(0, 1, 2), (1, 2, 0), (2, 0, 1)]
    assert erase(1) == [(0, 0, 2), (2, 0, 1)]
    assert [snapshots.read_as_of(spark, table, i).where("id = 1").count() for i in range(3)] == [0, 0, 0]
    spark.sql(f"DROP TABLE {table}")
