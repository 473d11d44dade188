"""Retail invoices: landing, customer upsert, layout maintenance and snapshots."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.columns import filter_equals
from tidemark.operators.layout import cluster_by_column, compact_files, file_profile
from tidemark.operators.snapshots import (append_snapshot, expire_snapshots, read_as_of,
                                          snapshot_changes, snapshot_history)
from tidemark.operators.upsert import merge, upsert_conflicts
from tidemark.session import work_path
from tidemark.sources.readers import read_csv_typed, read_dataset
from tidemark.sources.writers import publish_external_table, write_partitioned

# Column types of the raw retail files (invoice numbers stay text: 'C' marks cancellations).
RETAIL_SCHEMA = ("InvoiceNo string, StockCode string, Description string, Quantity int, "
                 "InvoiceDate string, UnitPrice double, CustomerID int, Country string")
# The declared schema of the upsert exercise, bound by position; cancellations give NULL numbers.
TYPED_RETAIL_SCHEMA = ("InvoiceNo int, StockCode string, Description string, Quantity int, "
                       "InvoiceDate string, UnitPrice double, CustomerID int, Country string")
RETAIL_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                  "CustomerID", "Country"]
PARTITION_COLUMN = "Country"
log = logging.getLogger(__name__)
HOT_STOCK_CODE = "47566"
# Target size of compacted files.
TARGET_FILE_BYTES = 1 << 30
# Rows that one task sorts when clustering; they take about 250 bytes each in memory.
MAX_SORTED_ROWS = 4_000_000
# Snapshot times of the retail exercise: written, merged ten days later, compacted ten days after.
SNAPSHOT_TIMES = ("2026-04-01 00:00", "2026-04-11 00:00", "2026-04-21 00:00")
EXPIRY_REFERENCE_TIME = "2026-04-25 00:00"


def _unique_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def land_partitioned(spark: SparkSession, csv_path: str, dst: str, table: str) -> DataFrame:
    """Land raw retail CSV as Parquet partitioned by country and register an external table."""
    raw = read_csv_typed(spark, csv_path, RETAIL_SCHEMA)
    return publish_external_table(spark, raw, table, dst, by=[PARTITION_COLUMN]).select(*RETAIL_COLUMNS)



def land_typed(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Land raw retail CSV under the declared schema as an unpartitioned managed table."""
    read_csv_typed(spark, csv_path, TYPED_RETAIL_SCHEMA).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)



def customer_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge change rows into the retail lines on customer id; ambiguous changes are set apart.

    The merged table and the rejected change rows are written to new
    locations; the inputs are left unchanged.  Returns the merged table.
    """
    root = root or work_path(spark, "retail_upsert")
    target = read_dataset(spark, data_dir, "invoice_lines")
    source = read_dataset(spark, data_dir, "invoice_changes")
    result = merge(target, source, "CustomerID", ["StockCode"])
    result.rejected.write.mode("errorifexists").parquet(f"{root}/rejected")
    result.merged.write.mode("errorifexists").parquet(f"{root}/merged")
    return spark.read.parquet(f"{root}/merged")


CUSTOMER_UPSERT_SQL = """
WITH s AS (SELECT CustomerID, COUNT(*) AS n, MIN(StockCode) AS code FROM invoice_changes
           WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
t AS (SELECT DISTINCT CustomerID FROM invoice_lines WHERE CustomerID IS NOT NULL)
SELECT l.InvoiceNo, CASE WHEN s.n = 1 THEN s.code ELSE l.StockCode END AS StockCode, l.Description,
       l.Quantity, l.InvoiceDate, l.UnitPrice, l.CustomerID, l.Country
FROM invoice_lines l LEFT JOIN s ON l.CustomerID = s.CustomerID
UNION ALL
SELECT c.InvoiceNo, c.StockCode, c.Description, c.Quantity, c.InvoiceDate, c.UnitPrice, c.CustomerID,
       c.Country
FROM invoice_changes c
WHERE c.CustomerID IS NULL OR c.CustomerID NOT IN (SELECT CustomerID FROM t)
"""


def conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that several change rows would update: the merge is ambiguous for them."""
    return upsert_conflicts(read_dataset(spark, data_dir, "invoice_lines"),
                            read_dataset(spark, data_dir, "invoice_changes"), "CustomerID")


UPSERT_CONFLICTS_SQL = """
WITH s AS (SELECT CustomerID, COUNT(*) AS source_rows FROM invoice_changes
           WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING COUNT(*) >= 2),
t AS (SELECT CustomerID, COUNT(*) AS target_rows FROM invoice_lines
      WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT s.CustomerID, s.source_rows, t.target_rows FROM s JOIN t ON s.CustomerID = t.CustomerID
"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: lines, distinct customers, sales, cancellations and net revenue.

    Line amounts are Quantity * UnitPrice summed as exact decimals; lines of
    invoices starting with 'C' are cancellations (negative quantities).
    """
    lines = read_dataset(spark, data_dir, "invoice_lines")
    amount = F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice").cast("decimal(20,6)")
    cancelled = F.col("InvoiceNo").startswith("C")
    return lines.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("CustomerID").alias("customers"),
        F.sum(F.when(~cancelled, amount)).cast("double").alias("sales"),
        F.sum(F.when(cancelled, amount)).cast("double").alias("cancellations"),
        F.sum(amount).cast("double").alias("net"),
    )


COUNTRY_REVENUE_SQL = """
SELECT Country, COUNT(*) AS lines, COUNT(DISTINCT CustomerID) AS customers,
       CAST(SUM(CASE WHEN NOT starts_with(InvoiceNo, 'C')
                     THEN CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(20,6)) END) AS DOUBLE) AS sales,
       CAST(SUM(CASE WHEN starts_with(InvoiceNo, 'C')
                     THEN CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(20,6)) END) AS DOUBLE) AS cancellations,
       CAST(SUM(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(20,6))) AS DOUBLE) AS net
FROM invoice_lines GROUP BY Country
"""


def lookup(df: DataFrame, code: str = HOT_STOCK_CODE) -> DataFrame:
    """Every retail line with exactly this stock code, in the retail column order."""
    return filter_equals(df, "StockCode", code).select(*RETAIL_COLUMNS)


def stock_code_lookup(spark: SparkSession, data_dir: str, code: str = HOT_STOCK_CODE) -> DataFrame:
    """Point lookup of one stock code in the retail lines."""
    return lookup(read_dataset(spark, data_dir, "invoice_lines"), code)


STOCK_CODE_LOOKUP_SQL = "SELECT * FROM invoice_lines WHERE StockCode = '47566'"


def land_lines_by_country(spark: SparkSession, data_dir: str, dst: str) -> str:
    """Write the retail lines as a Country-partitioned Parquet dataset; returns ``dst``."""
    write_partitioned(read_dataset(spark, data_dir, "invoice_lines"), dst, [PARTITION_COLUMN])
    return dst


def _num_ranges(spark: SparkSession, path: str, target_bytes: int, max_rows: int = MAX_SORTED_ROWS) -> int:
    files = spark.read.parquet(path).groupBy("_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    size, rows = files.agg(F.sum("file_size"), F.sum("rows")).first()
    return max(spark.sparkContext.defaultParallelism, -(-(size or 0) // target_bytes), -(-(rows or 0) // max_rows))


def cluster_lines(spark: SparkSession, src: str, dst: str, target_bytes: int = TARGET_FILE_BYTES,
                  rows_per_file: int | None = None) -> DataFrame:
    """Rewrite a Country-partitioned retail dataset clustered by stock code."""
    return cluster_by_column(spark, src, dst, "StockCode", by=[PARTITION_COLUMN],
                             num_ranges=_num_ranges(spark, src, target_bytes),
                             rows_per_file=rows_per_file, schema=RETAIL_SCHEMA).select(*RETAIL_COLUMNS)


def cluster_by_stock_code(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the lines by country, then rewrite them clustered by stock code; scan the result."""
    root = root or work_path(spark, "retail_cluster")
    src = land_lines_by_country(spark, data_dir, f"{root}/landed")
    return cluster_lines(spark, src, f"{root}/clustered")


CLUSTERED_SQL = "SELECT " + ", ".join(RETAIL_COLUMNS) + " FROM invoice_lines"


def compact_lines(spark: SparkSession, src: str, dst: str, target_bytes: int = TARGET_FILE_BYTES,
                  report: dict | None = None) -> DataFrame:
    """Rewrite a Country-partitioned retail dataset of many small files into few large ones.

    With ``report``, the per-country file profiles before and after are
    stored in it under ``files_before`` and ``files_after``.
    """
    out = compact_files(spark, src, dst, target_bytes, by=[PARTITION_COLUMN],
                        schema=RETAIL_SCHEMA).select(*RETAIL_COLUMNS)
    if report is not None:
        report["files_before"] = profile(spark, src).select(PARTITION_COLUMN, "files", "bytes")
        report["files_after"] = profile(spark, dst).select(PARTITION_COLUMN, "files", "bytes")
    return out


def profile(spark: SparkSession, path: str) -> DataFrame:
    """Files, bytes, rows and stock code range per country partition of a stored dataset."""
    return file_profile(spark, path, [PARTITION_COLUMN], "StockCode", schema=RETAIL_SCHEMA).select(
        PARTITION_COLUMN, "files", "bytes", "rows",
        F.col("min_StockCode").alias("min_stock_code"), F.col("max_StockCode").alias("max_stock_code"))


def file_profile_of_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Profile of the retail lines landed by country."""
    root = root or work_path(spark, "retail_profile")
    return profile(spark, land_lines_by_country(spark, data_dir, f"{root}/landed"))


# The data-dependent part of the profile (files and bytes depend on the layout).
FILE_PROFILE_DATA_SQL = """
SELECT Country, CAST(COUNT(*) AS BIGINT) AS rows, MIN(StockCode) AS min_stock_code,
       MAX(StockCode) AS max_stock_code
FROM invoice_lines GROUP BY Country
"""


def build_snapshots(spark: SparkSession, data_dir: str, table: str | None = None,
                    root: str | None = None) -> str:
    """Snapshot table of the retail exercise: written, merged, compacted; returns its name."""
    table = table or _unique_table("retail_snapshots")
    root = root or work_path(spark, "retail_snapshots")
    lines = read_dataset(spark, data_dir, "invoice_lines")
    append_snapshot(lines, table, 0, SNAPSHOT_TIMES[0], "WRITE")
    merged = merge(read_as_of(spark, table, 0), read_dataset(spark, data_dir, "invoice_changes"),
                   "CustomerID", ["StockCode"]).merged
    merged.write.mode("errorifexists").parquet(f"{root}/merged")
    append_snapshot(spark.read.parquet(f"{root}/merged"), table, 1, SNAPSHOT_TIMES[1], "MERGE")
    write_partitioned(read_as_of(spark, table, 1), f"{root}/state1", [PARTITION_COLUMN])
    compacted = compact_lines(spark, f"{root}/state1", f"{root}/compacted")
    append_snapshot(compacted, table, 2, SNAPSHOT_TIMES[2], "OPTIMIZE")
    return table


_MERGED_ROWS_SQL = f"SELECT COUNT(*) FROM ({CUSTOMER_UPSERT_SQL}) AS merged"

SNAPSHOT_HISTORY_SQL = f"""
SELECT CAST(2 AS BIGINT) AS snapshot_id, TIMESTAMP '{SNAPSHOT_TIMES[2]}:00' AS snapshot_time,
       'OPTIMIZE' AS operation, ({_MERGED_ROWS_SQL}) AS rows
UNION ALL
SELECT 1, TIMESTAMP '{SNAPSHOT_TIMES[1]}:00', 'MERGE', ({_MERGED_ROWS_SQL})
UNION ALL
SELECT 0, TIMESTAMP '{SNAPSHOT_TIMES[0]}:00', 'WRITE', (SELECT COUNT(*) FROM invoice_lines)
ORDER BY snapshot_id DESC
"""

# With the default retention and reference time, only snapshot 0 is removed.
EXPIRE_SNAPSHOTS_SQL = f"SELECT * FROM ({SNAPSHOT_HISTORY_SQL}) AS h WHERE snapshot_id > 0 ORDER BY snapshot_id DESC"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of the snapshotted retail table, newest first."""
    return snapshot_history(spark, build_snapshots(spark, data_dir))


def as_of(spark: SparkSession, data_dir: str, snapshot_id: int = 0) -> DataFrame:
    """An earlier state of the snapshotted retail table (0: before the upsert)."""
    return read_as_of(spark, build_snapshots(spark, data_dir), snapshot_id).select(*RETAIL_COLUMNS)


READ_AS_OF_SQL = "SELECT " + ", ".join(RETAIL_COLUMNS) + " FROM invoice_lines"



def changes(spark: SparkSession, data_dir: str, before: int = 0, after: int = 1) -> DataFrame:
    """The retail rows that one version of the snapshotted table has and another has not."""
    return snapshot_changes(spark, build_snapshots(spark, data_dir), before, after).select(*RETAIL_COLUMNS, "change", "copies")


SNAPSHOT_CHANGES_SQL = f"""
SELECT {", ".join(RETAIL_COLUMNS)}, CASE WHEN SUM(s) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(ABS(SUM(s)) AS BIGINT) AS copies
FROM (SELECT *, -1 AS s FROM invoice_lines UNION ALL SELECT *, 1 AS s FROM ({CUSTOMER_UPSERT_SQL}) AS merged) AS states
GROUP BY {", ".join(RETAIL_COLUMNS)} HAVING SUM(s) <> 0
"""


def expire(spark: SparkSession, data_dir: str, retain_hours: float = 168,
           reference_time: str = EXPIRY_REFERENCE_TIME) -> DataFrame:
    """Expire superseded versions past the retention; history of the survivors."""
    return expire_snapshots(spark, build_snapshots(spark, data_dir), retain_hours, reference_time)


def optimize_and_lookup(spark: SparkSession, csv_path: str, code: str = HOT_STOCK_CODE,
                        root: str | None = None, target_bytes: int = TARGET_FILE_BYTES,
                        report: dict | None = None) -> DataFrame:
    """The table-maintenance exercise end to end; returns the lookup after the rewrite.

    Lands the CSV by country as version 0, times a lookup, compacts and
    clusters into version 1, times the lookup again, profiles the largest
    country partition before and after, expires old versions and lists the
    history.  Timings, profiles and history go into ``report`` if given.
    """
    root = root or work_path(spark, "retail_maintenance")
    report = {} if report is None else report
    landed_table = _unique_table("retail_landed")
    landed = land_partitioned(spark, csv_path, f"{root}/v0", landed_table)

    start = time.perf_counter()
    before = lookup(spark.table(landed_table), code)
    before_rows = before.count()
    report["lookup_seconds_before"] = time.perf_counter() - start

    compacted = f"{root}/compacted"
    compact_lines(spark, f"{root}/v0", compacted, target_bytes)
    cluster_lines(spark, compacted, f"{root}/v1", target_bytes)

    start = time.perf_counter()
    after = lookup(spark.read.schema(RETAIL_SCHEMA).parquet(f"{root}/v1"), code)
    after_rows = after.count()
    report["lookup_seconds_after"] = time.perf_counter() - start
    if before_rows != after_rows:
        raise AssertionError(f"lookup changed after the rewrite: {before_rows} != {after_rows}")

    top = (spark.table(landed_table).groupBy(PARTITION_COLUMN).count()
           .orderBy(F.col("count").desc()).first())
    if top is not None:
        country = top[PARTITION_COLUMN]
        report["profile_before"] = profile(spark, f"{root}/v0").where(
            F.col(PARTITION_COLUMN).eqNullSafe(country))
        report["profile_after"] = profile(spark, f"{root}/v1").where(
            F.col(PARTITION_COLUMN).eqNullSafe(country))

    versions = _unique_table("retail_versions")
    append_snapshot(spark.read.schema(RETAIL_SCHEMA).parquet(f"{root}/v0"), versions, 0,
                    SNAPSHOT_TIMES[0], "WRITE")
    append_snapshot(spark.read.schema(RETAIL_SCHEMA).parquet(f"{root}/v1"), versions, 1,
                    SNAPSHOT_TIMES[1], "OPTIMIZE")
    report["history"] = expire_snapshots(spark, versions, 168, EXPIRY_REFERENCE_TIME)
    log.info("lookup of %r: %d rows, %.3f s before and %.3f s after the rewrite", code, after_rows,
             report["lookup_seconds_before"], report["lookup_seconds_after"])
    return after
