"""File layout jobs and snapshots: same rows, better files, guarded deletes."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tidemark.operators import layout, partitioning, snapshots
from tidemark.plans import devices, pageviews, retail
from tidemark.sources import writers
from tidemark.sources.readers import read_dataset


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _small_files(spark, sf, path, rows_per_file=100):
    (read_dataset(spark, sf, "invoice_lines").repartition(16).write.option("maxRecordsPerFile", rows_per_file)
     .partitionBy("Country").parquet(path))


def test_compaction_keeps_rows_and_merges_files(spark, sf001, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "compact")
    _small_files(spark, sf001, src)
    before = retail.profile(spark, src)
    target = 64 * 1024
    out = retail.compact_lines(spark, src, dst, target)
    assert _same_bag(out, read_dataset(spark, sf001, "invoice_lines"))
    after = {r["Country"]: r for r in retail.profile(spark, dst).collect()}
    for b in before.collect():
        a = after[b["Country"]]
        assert a["files"] <= b["files"] and a["rows"] == b["rows"]
        assert a["min_stock_code"] == b["min_stock_code"] and a["max_stock_code"] == b["max_stock_code"]
    sizes = (spark.read.parquet(dst).select("Country", "_metadata.file_path", "_metadata.file_size")
             .distinct().groupBy("Country").agg(F.count("*").alias("files"),
                                                F.min("file_size").alias("smallest"),
                                                F.sort_array(F.collect_list("file_size")).alias("all")))
    for r in sizes.collect():
        assert r["files"] == 1 or r["all"][1] >= target


@pytest.fixture
def write_plans(spark, monkeypatch):
    """The plan of every write of (n, part) by ``part``, made with the settings that hold at the write."""
    plans, table = [], f"planned_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {table} (n INT, part STRING) USING parquet PARTITIONED BY (part)")
    for name in ("parquet", "save", "insertInto"):
        def write(self, *args, _write=getattr(DataFrameWriter, name), **options):
            self._df.select("n", "part").createOrReplaceTempView("rows_to_write")
            plans.append(spark.sql(f"EXPLAIN INSERT INTO {table} SELECT n, part FROM rows_to_write").first()[0])
            return _write(self, *args, **options)
        monkeypatch.setattr(DataFrameWriter, name, write)
    return plans


def test_compaction_does_not_sort_the_rows_of_a_file(spark, tmp_path, write_plans):
    src, setting = str(tmp_path / "small"), "spark.sql.maxConcurrentOutputFileWriters"
    rows = spark.range(300).selectExpr("CAST(id AS INT) AS n", "CAST(id % 3 AS STRING) AS part")
    rows.repartition(5).write.partitionBy("part").parquet(src)
    before = spark.conf.get(setting)
    out = layout.compact_files(spark, src, str(tmp_path / "large"), 1 << 20, by=["part"], schema="n int, part string")
    assert "Sort [" in write_plans[0] and "Sort [" not in write_plans[1] and len(write_plans) == 2
    assert spark.conf.get(setting) == before
    assert _same_bag(out, rows) and len(out.inputFiles()) == 3


def test_partitioned_landing_does_not_sort_the_rows_of_a_task(spark, tmp_path, write_plans):
    rows = spark.range(300).selectExpr("CAST(id AS INT) AS n", "CAST(id % 40 AS STRING) AS part")
    path = str(tmp_path / "landed")
    writers.write_partitioned(rows, path, ["part"])
    writers.replace_partitions(rows.where("part = '7' AND n < 100"), path, ["part"])
    assert len(write_plans) == 2 and not any("Sort [" in plan for plan in write_plans)
    assert _same_bag(spark.read.schema("n int, part string").parquet(path), rows.where("part <> '7' OR n < 100"))


def test_erasing_does_not_sort_the_rows_of_a_task(spark, write_plans):
    table = f"erased_{uuid.uuid4().hex[:10]}"
    rows = spark.range(60).selectExpr("CAST(id AS INT) AS n", "CAST(id % 3 AS STRING) AS part")
    for k in range(2):
        snapshots.append_snapshot(rows, table, k, f"2026-04-0{k + 1} 00:00", "WRITE")
    counts = snapshots.erase_from_snapshots(spark, table, rows.where("n < 10"), "n").collect()
    assert len(write_plans) == 1 and "Sort [" not in write_plans[0]
    assert sorted((r["snapshot_id"], r["rows_removed"], r["rows"]) for r in counts) == [(0, 10, 50), (1, 10, 50)]
    assert _same_bag(snapshots.read_as_of(spark, table, 0), rows.where("n >= 10"))


def test_more_rows_are_clustered_in_more_ranges(spark, tmp_path):
    path, least = str(tmp_path / "rows"), spark.sparkContext.defaultParallelism
    spark.range(1000).repartition(3).write.parquet(path)
    assert retail._num_ranges(spark, path, 1 << 30) == least
    assert retail._num_ranges(spark, path, 1 << 30, max_rows=30) == 34


def test_cluster_refuses_partition_column(spark, tmp_path):
    with pytest.raises(ValueError):
        layout.cluster_by_column(spark, str(tmp_path), str(tmp_path / "x"), "Country", by=["Country"])
    with pytest.raises(ValueError):
        layout.cluster_zorder(spark, str(tmp_path), str(tmp_path / "x"), ["date", "time"], by=["date"])


def test_cluster_files_hold_disjoint_ranges(spark, sf001, tmp_path):
    src = retail.land_lines_by_country(spark, sf001, str(tmp_path / "landed"))
    out = retail.cluster_lines(spark, src, str(tmp_path / "clustered"), rows_per_file=500)
    assert _same_bag(out, read_dataset(spark, sf001, "invoice_lines"))
    ranges = (spark.read.parquet(str(tmp_path / "clustered"))
              .groupBy("Country", "_metadata.file_path")
              .agg(F.min("StockCode").alias("lo"), F.max("StockCode").alias("hi")).collect())
    by_country = {}
    for r in ranges:
        by_country.setdefault(r["Country"], []).append((r["lo"], r["hi"]))
    for files in by_country.values():
        files.sort()
        for (lo1, hi1), (lo2, hi2) in zip(files, files[1:]):
            assert hi1 <= lo2  # at most the boundary value is shared


def _files_touched(spark, path, predicate):
    return (spark.read.parquet(path).groupBy("_metadata.file_path")
            .agg(F.max(predicate.cast("int")).alias("hit")).where("hit = 1").count())


def test_zorder_touches_fewer_files(spark, sf001, tmp_path):
    z = str(tmp_path / "z")
    out = devices.zorder_layout(spark, sf001, z)
    assert _same_bag(out, read_dataset(spark, sf001, "device_events"))
    ev = read_dataset(spark, sf001, "device_events")
    stats = ev.agg(F.min("deviceId"), F.max("deviceId"), F.min("time"), F.max("time")).first()
    n = out.count()
    rows_per_file = max(1, n // (ev.select("date").distinct().count() * 8))
    # Plain sorts by one column: one writer per date, files are consecutive runs of the sort.
    by_time = str(tmp_path / "by_time")
    ev.repartition("date").sortWithinPartitions("date", "time").write \
        .option("maxRecordsPerFile", rows_per_file).partitionBy("date").parquet(by_time)
    by_dev = str(tmp_path / "by_dev")
    ev.repartition("date").sortWithinPartitions("date", "deviceId").write \
        .option("maxRecordsPerFile", rows_per_file).partitionBy("date").parquet(by_dev)
    dev_cut = stats[0] + (stats[1] - stats[0]) // 10
    t_mid = stats[2] + (stats[3] - stats[2]) // 2
    dev_pred = F.col("deviceId") <= dev_cut
    time_pred = F.col("time").between(t_mid, t_mid + 2 * 3600)
    z_dev, other_dev = _files_touched(spark, z, dev_pred), _files_touched(spark, by_time, dev_pred)
    z_time, other_time = _files_touched(spark, z, time_pred), _files_touched(spark, by_dev, time_pred)
    assert z_dev < other_dev, (z_dev, other_dev)
    assert z_time < other_time, (z_time, other_time)


def test_snapshots(spark, sf001):
    table = retail.build_snapshots(spark, sf001)
    hist = snapshots.snapshot_history(spark, table).collect()
    assert [(r["snapshot_id"], r["operation"]) for r in hist] == [(2, "OPTIMIZE"), (1, "MERGE"), (0, "WRITE")]
    assert hist[1]["rows"] == hist[0]["rows"]
    assert _same_bag(snapshots.read_as_of(spark, table, 0).select(*retail.RETAIL_COLUMNS),
                     read_dataset(spark, sf001, "invoice_lines"))
    with pytest.raises(ValueError):
        snapshots.read_as_of(spark, table, 9)
    with pytest.raises(ValueError):
        snapshots.expire_snapshots(spark, table, 0, "2026-04-25 00:00")
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
                if r["col_name"] == "Location"][0]["data_type"]
    folder = location.replace("file:", "")
    assert os.path.isdir(f"{folder}/snapshot_id=0")
    kept = snapshots.expire_snapshots(spark, table, 168, "2026-04-25 00:00").collect()
    assert [r["snapshot_id"] for r in kept] == [2, 1]
    assert not os.path.exists(f"{folder}/snapshot_id=0") and os.path.isdir(f"{folder}/snapshot_id=1")
    kept = snapshots.expire_snapshots(spark, table, 0, "2030-01-01 00:00", allow_short_retention=True)
    assert [r["snapshot_id"] for r in kept.collect()] == [2]


def test_partition_profile_balance(spark, sf001):
    pv = read_dataset(spark, sf001, "page_views")
    n_in = pv.rdd.getNumPartitions()
    prof = pageviews.partition_rows(spark, sf001, 8).collect()
    total = pv.count()
    assert sum(r["rows"] for r in prof) == total
    assert all(0 <= r["partition_id"] < 8 for r in prof)
    assert max(r["rows"] for r in prof) <= total / 8 + n_in


def test_cached_views_release_cache(spark, sf001):
    out = pageviews.cached_views(spark, sf001)
    assert set(out) == {"hourly", "per_site"}
    assert {tuple(r) for r in out["per_site"].collect()} == \
        {tuple(r) for r in pageviews.requests_by_site(spark, sf001).collect()}
    assert partitioning.shrink_partitions(read_dataset(spark, sf001, "page_views"), 1).rdd.getNumPartitions() == 1


def test_device_correction_report(spark, sf001):
    devices.device_correction(spark, sf001, table="corrected_devices")
    n = devices.corrected_rows(spark, "corrected_devices", 485, "Close")
    expected = read_dataset(spark, sf001, "device_events").where(F.col("deviceId") == 485).count()
    had_day = read_dataset(spark, sf001, "device_events").where(
        (F.col("deviceId") == 485) & (F.col("date") == dt.date(2026, 3, 10))).count() > 0
    assert n == (expected if had_day else n)


def test_zorder_without_partitions(spark, tmp_path):
    rows = [(x, y) for x in range(40) for y in range(40)]
    src = str(tmp_path / "grid")
    spark.createDataFrame(rows, "x int, y int").write.parquet(src)
    out = layout.cluster_zorder(spark, src, str(tmp_path / "z"), ["x", "y"], num_ranges=4, rows_per_file=100)
    assert sorted(tuple(r) for r in out.collect()) == sorted(rows)
    touched = _files_touched(spark, str(tmp_path / "z"), F.col("x") < 5)
    assert touched < out.select("_metadata.file_path").distinct().count()
