"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.functions import nested, temporal, text, udfs, votes
from tidemark.functions.text import pascal_case


def test_parse_amount(spark):
    df = spark.createDataFrame([("$ 1,500",), ("EUR 12.50",), ("n/a",), (None,), ("-7",),
                                ("99999999999999999999999",)], "b string")
    got = [r[0] for r in df.select(text.parse_amount("b")).collect()]
    assert got == [1500, 1250, None, None, 7, None]


def test_convert_length(spark):
    r = spark.createDataFrame([(182.88,), (None,)], "h double").select(
        text.convert_length("h", "in").alias("i"), text.convert_length("h", "ft").alias("f")).collect()
    assert math.isclose(r[0]["i"], 72.0) and math.isclose(r[0]["f"], 6.0)
    assert r[1]["i"] is None and r[1]["f"] is None
    with pytest.raises(ValueError):
        text.convert_length("h", "parsec")


def test_pascal_case():
    assert pascal_case("date_of_birth") == "DateOfBirth"
    assert pascal_case("diffAge") == "DiffAge"
    assert pascal_case("imdb_name_id") == "ImdbNameId"


def test_first_token(spark):
    df = spark.createDataFrame([("John Smith",), ("Cher",), (" Lead",), ("jon  x",)], "n string")
    assert [r[0] for r in df.select(text.first_token("n")).collect()] == ["John", "Cher", "", "jon"]


def test_split_token_out_of_range_is_null(spark):
    df = spark.createDataFrame([("a b",), ("a",)], "s string")
    assert [r[0] for r in df.select(text.split_token("s", " ", 1)).collect()] == ["b", None]


def test_age_rules(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), None), (dt.date(2000, 1, 1), dt.date(2020, 9, 1)),
                                (None, None)], "b date, d date")
    ages = [r[0] for r in df.select(temporal.age_in_years("b", "d", F.lit(dt.date(2020, 9, 1)))).collect()]
    assert ages == [21, 20, None]


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2020, 9, 1)), (dt.date(2000, 3, 2), dt.date(2020, 3, 1))],
                               "b date, e date")
    assert [r[0] for r in df.select(temporal.completed_years("b", "e")).collect()] == [20, 19]


def test_parse_date_formats(spark):
    df = spark.createDataFrame([("05.03.1987",), ("1987",), ("1987-03-05",), ("bad",), (None,)], "s string")
    got = [r[0] for r in df.select(temporal.parse_date("s")).collect()]
    assert got == [dt.date(1987, 3, 5), dt.date(1987, 1, 1), None, None, None]


def test_epoch_round_trip(spark):
    df = spark.createDataFrame([(1772366400,)], "t long")
    r = df.select(temporal.from_epoch("t").alias("ts")).select(
        temporal.to_epoch("ts"), temporal.format_datetime("ts", "yyyy-MM-dd HH:mm:ss")).first()
    assert r[0] == 1772366400 and r[1] == "2026-03-01 12:00:00"


def test_parse_epoch_seconds_mismatch_is_null(spark):
    df = spark.createDataFrame([("3/1/2026 12:00",), ("2026-03-01",)], "s string")
    got = [r[0] for r in df.select(temporal.parse_epoch_seconds("s", "M/d/yyyy H:mm")).collect()]
    assert got == [1772366400, None]


def test_local_time_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 10, 12, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    local = temporal.utc_to_local("t", "Europe/Warsaw")
    r = df.select(local.alias("l"), temporal.local_to_utc(local, "Europe/Warsaw").alias("b")).first()
    assert r["l"] == dt.datetime(2026, 3, 10, 13, 0)
    assert r["b"].replace(tzinfo=None) == dt.datetime(2026, 3, 10, 12, 0) or \
        r["b"].astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2026, 3, 10, 12, 0)


def test_vote_mean_and_median(spark):
    cols = ", ".join(f"votes_{k} int" for k in range(1, 11))
    rows = [(2, None, None, 1, None, None, None, None, None, 1), tuple([None] * 10), (0, 0, 1, 0, 0, 0, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, cols)
    got = df.select(votes.vote_mean().alias("m"), votes.vote_median().alias("d")).collect()
    assert (got[0]["m"], got[0]["d"]) == (4.0, 2.5)
    assert (got[1]["m"], got[1]["d"]) == (None, None)
    assert (got[2]["m"], got[2]["d"]) == (3.0, 3.0)


def test_udfs_native_and_arrow_agree(spark):
    df = spark.createDataFrame([(50000, "ÀB"), (None, None), (7, "x")], "id int, s string")
    native = df.select(udfs.square("id"), udfs.halve("id"), udfs.lowercase("s")).collect()
    arrow = df.select(udfs.square_udf("id"), udfs.halve_udf("id"), udfs.lowercase_udf("s")).collect()
    assert [tuple(r) for r in native] == [tuple(r) for r in arrow]
    assert native[0][0] == 2_500_000_000 and native[1] == (None, None, None)


def test_drop_nested_fields(spark):
    df = spark.createDataFrame([((1, 2.0, "a"),), (None,)], "g struct<x:int,y:double,z:string>")
    out = df.select(nested.drop_nested_fields("g", "y", "missing").alias("g"))
    assert out.schema["g"].dataType.simpleString() == "struct<x:int,z:string>"
    assert [tuple(r[0]) if r[0] else None for r in out.collect()] == [(1, "a"), None]
    with pytest.raises(Exception):
        df.select(nested.drop_nested_fields("g", "x", "y", "z")).collect()


def test_parse_json_records_object_and_array(spark):
    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('[{"a": 2, "b": "y"}, {"a": 3, "b": null}]',)],
                               "j string")
    rows = nested.parse_json_records(df, "j", "a bigint, b string").collect()
    assert [tuple(r) for r in rows] == [(1, "x"), (2, "y"), (3, None)]
    inferred = nested.parse_json_records(df, "j").collect()
    assert len(inferred) == 3


def test_expand_struct(spark):
    df = spark.createDataFrame([(1, (2, "a"))], "k int, s struct<p:int,q:string>")
    assert nested.expand_struct(df, "s").columns == ["k", "p", "q"]


def test_run_stamps_and_calendar(spark):
    df = spark.createDataFrame([(1,)], "a int")
    r = temporal.stamp_run_epoch(temporal.stamp_run_time(df, "2026-03-01 12:00"), "2026-03-01 12:00").first()
    assert r["run_date"] == dt.date(2026, 3, 1) and r["run_epoch"] == 1772366400
    live = temporal.stamp_run_time(df).first()
    assert live["run_date"] is not None and live["run_time"] is not None
    cal = temporal.calendar_parts(spark.createDataFrame([(dt.date(2024, 12, 31),)], "d date"), "d").first()
    assert (cal["year"], cal["month"], cal["day_of_year"]) == (2024, 12, 366)


def test_nested_field_and_json_column(spark):
    df = spark.createDataFrame([('{"g": {"c": "PL"}}',), ("not json",)], "v string")
    parsed = df.select(nested.parse_json_column("v", "g struct<c: string>").alias("j"))
    assert [r[0] for r in parsed.select(nested.nested_field("j", "g.c")).collect()] == ["PL", None]


def test_vote_statistics_match_expanded_votes(spark):
    import random
    import statistics
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        rows.append(tuple(None if rng.random() < 0.1 else rng.choice([0, 0, 1, 2, 3, 7, 40]) for _ in range(10)))
    cols = ", ".join(f"votes_{k} int" for k in range(1, 11))
    got = spark.createDataFrame(rows, cols).select(votes.vote_mean().alias("m"),
                                                   votes.vote_median().alias("d")).collect()
    for row, r in zip(rows, got):
        expanded = [k for k, n in zip(range(1, 11), row) for _ in range(n or 0)]
        if not expanded:
            assert (r["m"], r["d"]) == (None, None)
        else:
            assert math.isclose(r["m"], statistics.fmean(expanded))
            assert r["d"] == statistics.median(expanded)


def test_only_one_complete_json_object_is_parsed(spark):
    # Deliberately broken texts: each has something behind its first object.
    broken = ['{"a":1}] x', '{"a":1}],"x":[1', '{"a":1},"whole":true}', '{"a":1} {"a":2}', '{"a":1}}', '{"a":1},{"a":2}', '{"a":1', "[{\"a\":1}]", "null", "1", "", None]
    good = [' {"a":1} ', '{"a":1,"b":"x"}', '{"b":"x"}']
    df = spark.createDataFrame([(t,) for t in broken + good], "t string")
    found = [r[0] for r in df.select(nested.parse_json_column("t", "a int")).collect()]
    assert found[:len(broken)] == [None] * len(broken)
    assert [r["a"] for r in found[len(broken):]] == [1, 1, None]
