"""Readers and writers on small files written by the tests themselves."""

from __future__ import annotations

import json

import pytest

from tidemark.sources import readers, writers

SCHEMA = "k string, v int"
# Made-up CSV lines for the malformed-record modes: well-formed, bad int, too few, too many, empty key.
LINES = ["k,v", "a,1", "b,x", "c", "d,4,5", ",6", ""]


@pytest.fixture
def csv_dir(tmp_path):
    d = tmp_path / "csv"
    d.mkdir()
    (d / "part.csv").write_text("\n".join(LINES) + "\n")
    return str(d)


def test_permissive_keeps_every_line(spark, csv_dir):
    rows = readers.read_csv_permissive(spark, csv_dir, SCHEMA).collect()
    assert len(rows) == 5
    assert [r["_corrupt_record"] for r in rows] == [None, "b,x", "c", "d,4,5", None]


def test_drop_malformed(spark, csv_dir):
    rows = readers.read_csv_drop_malformed(spark, csv_dir, SCHEMA).collect()
    assert [tuple(r) for r in rows] == [("a", 1), (None, 6)]


def test_modes_hold_when_selecting_some_columns(spark, csv_dir):
    assert readers.read_csv_drop_malformed(spark, csv_dir, SCHEMA).select("k").count() == 2
    assert [r[0] for r in readers.read_csv_drop_malformed(spark, csv_dir, SCHEMA).select("k").collect()] \
        == ["a", None]


def test_failfast_raises(spark, csv_dir):
    with pytest.raises(Exception):
        readers.validate_fully(readers.read_csv_failfast(spark, csv_dir, SCHEMA))


def test_quarantine(spark, csv_dir, tmp_path):
    bad = str(tmp_path / "bad")
    good = readers.quarantine_bad_records(spark, csv_dir, SCHEMA, bad)
    assert [tuple(r) for r in good.collect()] == [("a", 1), (None, 6)]
    rejected = spark.read.parquet(bad + "/rejected").collect()
    assert sorted(r["line"] for r in rejected) == ["b,x", "c", "d,4,5"]
    assert all(r["file_name"] == "part.csv" for r in rejected)


def test_csv_round_trip_keeps_commas_and_blanks(spark, tmp_path):
    df = spark.createDataFrame([("Bonaire, Sint Eustatius", "x ", 3), ('say "hi"', " lead", None)],
                               "a string, b string, n bigint")
    out = str(tmp_path / "out")
    writers.write_csv(df, out)
    with pytest.raises(Exception):
        writers.write_csv(df, out)
    back = readers.read_csv_typed(spark, out, "a string, b string, n bigint")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    inferred = readers.read_csv_inferred(spark, out)
    assert inferred.columns == ["a", "b", "n"]


def test_read_json_multiline(spark, tmp_path):
    doc = {"id": 1, "details": {"name": "x", "inner": {"a": 1.5, "b": None}}}
    (tmp_path / "d1.json").write_text(json.dumps(doc, indent=2))
    (tmp_path / "d2.json").write_text(json.dumps([doc, doc], indent=2))
    df = readers.read_json_multiline(spark, str(tmp_path / "*.json"))
    assert df.count() == 3 and df.select("details.inner.a").first()[0] == 1.5


def test_publish_external_partitioned(spark, tmp_path):
    df = spark.createDataFrame([(1, "PL"), (2, None), (3, "Unspecified")], "n int, c string")
    out = writers.publish_external_table(spark, df, "published_t", str(tmp_path / "t"), by=["c"])
    assert out.count() == 3
    assert spark.sql("SELECT n FROM published_t WHERE c IS NULL").first()[0] == 2


def test_parquet_and_table_readers(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    writers.write_parquet(df, str(tmp_path / "p"))
    assert readers.read_table(spark, str(tmp_path / "p")).count() == 1
    writers.save_table(df, "saved_t")
    assert readers.read_table(spark, "saved_t").count() == 1
    assert readers.read_table(spark, "SELECT n FROM saved_t WHERE n = 1").count() == 1
    assert readers.read_parquet(spark, str(tmp_path / "p"), "n int").columns == ["n"]


def test_lines_of_blanks_are_malformed(spark, tmp_path):
    # Made-up lines: two of them hold nothing but blanks, one is empty.
    for name, lines in {"a": ["k,n", "x,1", "   ", "", "y,z"], "b": ["k,n", "\t ", "z,3"], "good": ["k,n", "x,1", "", "z,3"]}.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    schema, dirty = "k string, n int", [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    rows = readers.read_csv_permissive(spark, dirty, schema).collect()
    assert sorted(r["_corrupt_record"] for r in rows if r["_corrupt_record"]) == ["\t ", "   ", "y,z"] and len(rows) == 5
    assert sorted(map(tuple, readers.read_csv_drop_malformed(spark, dirty, schema).collect())) == [("x", 1), ("z", 3)]
    good = readers.quarantine_bad_records(spark, dirty, schema, str(tmp_path / "bad"))
    assert good.count() == 2
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "bad" / "rejected")).collect())) == [("a.csv", "   "), ("a.csv", "y,z"), ("b.csv", "\t ")]
    assert readers.read_csv_failfast(spark, str(tmp_path / "good.csv"), schema).count() == 2
    with pytest.raises(Exception, match="nothing but blanks"):
        readers.read_csv_failfast(spark, dirty[1], schema).collect()
