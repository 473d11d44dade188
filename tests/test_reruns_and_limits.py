"""Jobs run twice, sides too wide to broadcast, and values that only look well-formed."""

import pytest
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import nested
from tidemark.operators import snapshots, upsert
from tidemark.plans import devices, edits, invoices
from tidemark.sources import readers


def test_json_schema_covers_fields_of_later_values(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('[{"a": 2, "b": "x"}]',), (None,)], "j string").coalesce(1)
    assert sorted(tuple(r) for r in nested.parse_json_records(df, "j").where("a is not null").collect()) == [(1, None), (2, "x")]


def test_only_one_complete_json_object_parses(spark):
    values = ['{"p": "P"}', '{"p": "P"} trailing', '{"p": "P"}{"p": "Q"}', '{"p": "P"},{"p": "Q"}', '[{"p": "P"}]', "", "x", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(nested.parse_json_column("v", "p string").getField("p")).collect()
    assert [r[0] for r in rows] == ["P"] + [None] * 7


def test_wide_side_is_not_broadcast(spark, monkeypatch):
    df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("s"), F.array(F.lit("y")).alias("a"))
    assert session.is_small(df, 10) and not session.is_small(df, 9) and not session.is_small(df, 10, max_bytes=5000)


def test_merge_by_shuffle_join_keeps_rows_without_a_key(spark):
    target = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "c"), (2, "d"), (None, "e")], "k int, v string")
    merged = [sorted(map(tuple, upsert.upsert(target, source, "k", ["v"], max_broadcast_rows=n).collect()), key=repr) for n in (0, 100)]
    assert merged[0] == merged[1] == sorted([(1, "c"), (None, "b"), (2, "d"), (None, "e")], key=repr)


def test_lambda_totals_hold_on_a_second_run_and_another_cutoff(spark, sf0001, tmp_path):
    gold = [tuple(r) for r in edits.gold_country_totals(spark, sf0001).collect()]
    for cutoff in ("2026-03-16 00:00", "2026-03-16 00:00", "2026-03-10 00:00"):
        assert [tuple(r) for r in edits.lambda_country_totals(spark, sf0001, cutoff, str(tmp_path / "l")).collect()] == gold


def test_invoice_dates_with_too_many_digits(spark, tmp_path):
    rows = [("1", "3/1/2026 8:26"), ("2", "003/1/2026 8:26"), ("3", "3/1/2026 008:26")]
    spark.createDataFrame(rows, "InvoiceNo string, InvoiceDate string").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    found = invoices.date_parsing(spark, str(tmp_path)).where("invoice_time is not null").collect()
    assert [r["InvoiceNo"] for r in found] == ["1"]


def test_snapshot_ids_are_used_once(spark):
    df = spark.range(3)
    snapshots.append_snapshot(df, "once_only", 5, "2026-04-01 00:00", "WRITE")
    with pytest.raises(ValueError):
        snapshots.append_snapshot(df, "once_only", 5, "2026-04-01 00:00", "WRITE")
    assert spark.table("once_only").count() == 3


def test_earlier_corrections_stay_readable(spark, sf0001):
    first, n = devices.device_correction(spark, sf0001), spark.read.parquet(f"{sf0001}/device_events.parquet").count()
    devices.device_correction(spark, sf0001)
    assert first.count() == n


def test_csv_modes_leave_the_session_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,x\n2\n3,y,z\n")
    key = "spark.sql.csv.parser.columnPruning.enabled"
    before = spark.conf.get(key)
    rows = readers.quarantine_bad_records(spark, str(tmp_path / "a.csv"), "a int, b string", str(tmp_path / "bad"), header=True)
    assert [tuple(r) for r in rows.collect()] == [(1, "x")] and rows.count() == 1
    bad = spark.read.parquet(str(tmp_path / "bad/rejected")).collect()
    assert sorted(tuple(r) for r in bad) == [("a.csv", "2"), ("a.csv", "3,y,z")]
    assert spark.conf.get(key) == before
