"""The edit stream: batch equality, restarts and the gold filters."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import edits
from tidemark.streaming import medallion as m


def _message(offset, payload, ts=dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)):
    value = None if payload is None else (payload if isinstance(payload, str) else json.dumps(payload)).encode()
    return (None, value, "edits", 0, offset, ts, 0)


def _edit(code, anonymous=True, namespace="article", when="2026-03-10T10:00:00.250Z"):
    geo = None if code is ... else {"countryCode3": code, "latitude": 1.0, "longitude": 2.0}
    return {"namespace": namespace, "isAnonymous": anonymous, "geocoding": geo, "page": "P",
            "user": "u", "timestamp": when}


def _rows():
    # Made-up broker messages for the test, including a deliberately truncated payload.
    return [
        _message(0, _edit("AAA")),
        _message(1, '{"namespace": "article", "isAnon'),     # truncated payload
        _message(2, None),
        _message(3, _edit(None)),
        _message(4, _edit("null")),
        _message(5, _edit("AAA", when="2026-03-06T10:00:00.000+01:00")),  # days late
        _message(6, _edit("BBB", anonymous=False)),
        _message(7, _edit("BBB", namespace="talk")),
        _message(8, _edit(...)),
        _message(0, _edit("AAA")),                            # redelivered
    ]


@pytest.fixture
def messages(spark):
    return spark.createDataFrame(_rows(), m.MESSAGE_SCHEMA)


def test_bronze_keeps_every_message(messages):
    bronze = m.to_bronze(messages)
    assert bronze.count() == 10
    rows = bronze.collect()
    assert rows[1]["page"] is None and rows[2]["page"] is None
    assert rows[5]["timestamp"].astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 6, 9, 0, tzinfo=dt.timezone.utc)
    assert rows[4]["geocoding"]["countryCode3"] == "null"


def test_silver_truncates_to_seconds(messages):
    silver = m.to_silver(m.to_bronze(messages))
    assert silver.columns == m.SILVER_COLUMNS
    assert all(r["timestamp"] is None or r["timestamp"].microsecond == 0 for r in silver.collect())


def test_gold_filters(messages):
    got = {r["countryCode"]: r["total"] for r in m.to_gold(m.to_silver(m.to_bronze(messages))).collect()}
    assert got == {"AAA": 3}


def test_three_hops_with_restarts(spark, tmp_path):
    src, root = tmp_path / "messages", str(tmp_path / "pipeline")
    rows = _rows()
    spark.createDataFrame(rows[:5], m.MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "a"))
    ck = f"{root}/_checkpoints"
    m.run_bronze(spark, str(src / "*"), f"{root}/bronze", f"{ck}/bronze")
    m.run_silver(spark, f"{root}/bronze", f"{root}/silver", f"{ck}/silver")
    m.run_gold(spark, f"{root}/silver", f"{root}/gold", f"{ck}/gold")
    first = {r["countryCode"]: r["total"] for r in m.read_gold(spark, f"{root}/gold").collect()}
    assert first == {"AAA": 1}
    # A second arrival, then every hop is restarted, twice over.
    spark.createDataFrame(rows[5:], m.MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "b"))
    for _ in range(2):
        m.run_bronze(spark, str(src / "*"), f"{root}/bronze", f"{ck}/bronze")
        m.run_silver(spark, f"{root}/bronze", f"{root}/silver", f"{ck}/silver")
        m.run_gold(spark, f"{root}/silver", f"{root}/gold", f"{ck}/gold")
    bronze = spark.read.schema(m.BRONZE_SCHEMA).parquet(f"{root}/bronze")
    assert bronze.count() == 10
    assert spark.read.schema(m.SILVER_SCHEMA).parquet(f"{root}/silver").count() == 10
    final = {r["countryCode"]: r["total"] for r in m.read_gold(spark, f"{root}/gold").collect()}
    assert final == {"AAA": 3}


def test_stream_equals_batch_on_tables(spark, sf0001, tmp_path):
    streamed = edits.bronze_ingest(spark, sf0001, str(tmp_path / "e"))
    batch = edits.bronze_batch(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_lambda_equals_gold_for_any_cutoff(spark, sf0001, tmp_path):
    gold = {tuple(r) for r in edits.gold_country_totals(spark, sf0001, str(tmp_path / "g")).collect()}
    for i, cutoff in enumerate(["2020-01-01 00:00", "2026-03-16 00:00", "2030-01-01 00:00"]):
        got = edits.lambda_country_totals(spark, sf0001, cutoff, str(tmp_path / f"l{i}"))
        assert {tuple(r) for r in got.collect()} == gold


def test_enrich_flatten_drop_sample(spark, sf0001):
    silver = edits.silver_batch(spark, sf0001)
    enriched = edits.enrich_with_country(spark, sf0001)
    assert enriched.count() == silver.count()
    assert enriched.where(F.col("countryCode").isNull() & F.col("country_name").isNotNull()).count() == 0
    flat = edits.flatten_geocoding(spark, sf0001)
    assert flat.columns[3:] == ["city", "country", "countryCode2", "countryCode3", "stateProvince",
                                "latitude", "longitude"]
    dropped = edits.drop_geo_coordinates(spark, sf0001)
    assert [f.name for f in dropped.schema["geocoding"].dataType.fields] == [
        "city", "country", "countryCode2", "countryCode3", "stateProvince"]
    sample = edits.bronze_sample(spark, sf0001, 5)
    assert sample.count() == 5
    bronze = edits.bronze_batch(spark, sf0001).select("kafka_timestamp", "page", "user")
    assert sample.exceptAll(bronze).count() == 0
    assert edits.bronze_sample(spark, sf0001, 10**9).count() == bronze.count()
    local = edits.local_time(spark, sf0001)
    assert local.where(F.col("utc_time") != F.col("back_to_utc")).count() == 0
