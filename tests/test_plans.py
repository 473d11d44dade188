"""Physical plans: filters reach the scan, columns are pruned, joins and aggregates are planned as intended."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tidemark.functions import udfs
from tidemark.operators import snapshots, upsert
from tidemark.plans import pageviews, retail
from tidemark.sources.readers import read_dataset


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_lookup_filter_is_pushed_to_parquet(spark, sf001):
    plan = plan_text(retail.stock_code_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(StockCode), EqualTo(StockCode,47566)]" in plan


def test_aggregate_reads_only_its_columns_and_pre_aggregates(spark, sf001):
    plan = plan_text(pageviews.requests_by_site(spark, sf001))
    assert "ReadSchema: struct<site:string,requests:int>" in plan
    assert "partial_sum" in plan


def test_partition_pruning_on_country_and_snapshot(spark, sf001, tmp_path):
    landed = retail.land_lines_by_country(spark, sf001, str(tmp_path / "landed"))
    plan = plan_text(retail.lookup(spark.read.parquet(landed).where(F.col("Country") == "Orijoney")))
    assert "PartitionFilters: [isnotnull(Country" in plan
    table = "plan_snapshots"
    snapshots.append_snapshot(read_dataset(spark, sf001, "page_views"), table, 0, "2026-04-01 00:00", "WRITE")
    snapshots.append_snapshot(read_dataset(spark, sf001, "page_views"), table, 1, "2026-04-02 00:00", "WRITE")
    plan = plan_text(snapshots.read_as_of(spark, table, 1))
    assert "PartitionFilters: [isnotnull(snapshot_id" in plan and "(snapshot_id" in plan


def test_upsert_broadcasts_only_small_change_sets(spark, sf001):
    target = read_dataset(spark, sf001, "invoice_lines")
    source = read_dataset(spark, sf001, "invoice_changes")
    small = plan_text(upsert.merge(target, source, "CustomerID", ["StockCode"]).merged, "simple")
    assert "BroadcastHashJoin" in small and "LeftOuter" in small
    # Without the row-count proof, the join is left to Spark's own size estimate;
    # with automatic broadcasting off it must be a shuffle join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan_text(upsert.merge(target, source, "CustomerID", ["StockCode"],
                                       max_broadcast_rows=0).merged, "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large


def test_native_helpers_stay_in_the_jvm(spark, sf001):
    df = read_dataset(spark, sf001, "product_catalog")
    native = plan_text(df.select(udfs.square("ProductID"), udfs.lowercase("Color")), "simple")
    assert "ArrowEvalPython" not in native and "BatchEvalPython" not in native
    arrow = plan_text(df.select(udfs.square_udf("ProductID")), "simple")
    assert "ArrowEvalPython" in arrow


def test_top_k_keeps_a_bounded_heap(spark, sf001):
    plan = plan_text(pageviews.first_views(spark, sf001, 1000), "simple")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_partitioned_landing_rebalances(spark, sf001, tmp_path):
    from tidemark.sources.writers import write_partitioned
    df = read_dataset(spark, sf001, "invoice_lines")
    plan = plan_text(df.hint("rebalance", "Country"), "simple")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    write_partitioned(df, str(tmp_path / "landed"), ["Country"])
    assert spark.read.parquet(str(tmp_path / "landed")).count() == df.count()
