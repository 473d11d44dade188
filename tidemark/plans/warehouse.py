"""Retail lines as a warehouse: dimensions and facts, daily reloads, refunds and erasure."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.temporal import parse_invoice_time
from tidemark.operators.matching import first_in_first_out
from tidemark.operators.snapshots import erase_from_snapshots
from tidemark.plans.retail import CUSTOMER_UPSERT_SQL, HOT_STOCK_CODE, RETAIL_COLUMNS, SNAPSHOT_TIMES, build_snapshots
from tidemark.session import broadcast_if_small, work_path
from tidemark.sources.readers import read_dataset
from tidemark.sources.writers import replace_partitions, save_table, write_partitioned

MAX_DIMENSION_ROWS = 2_000_000
_TIME_SQL = """CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END"""


def most_frequent(df: DataFrame, key: str, value, name: str) -> DataFrame:
    """One row per non-NULL ``key`` with its most frequent non-NULL ``value``, the least of several; NULL if it has none."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key, value.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col("n"), F.col(name))))
    return counts.groupBy(key).agg(best[name].alias(name))


def star_schema(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Write product and customer dimensions and the sales facts as tables; returns the facts with their dimensions.

    A product has one name, its usual one in upper case; a customer has one home
    country.  Every line becomes one fact, repeated lines included.  The tables are
    named ``prefix`` with ``_products``, ``_customers`` and ``_sales``.
    """
    prefix = prefix or f"retail_star_{uuid.uuid4().hex[:10]}"
    lines = read_dataset(spark, data_dir, "invoice_lines")
    label = F.upper(F.trim("Description"))
    save_table(most_frequent(lines, "StockCode", F.when(label != "", label), "product_name"), f"{prefix}_products")
    save_table(most_frequent(lines, "CustomerID", F.when(F.col("Country") != "Unspecified", F.col("Country")), "home_country"), f"{prefix}_customers")
    save_table(lines.select("InvoiceNo", "StockCode", "CustomerID", F.to_date(parse_invoice_time("InvoiceDate")).alias("sale_day"), "Quantity",
                            (F.col("Quantity") * F.col("UnitPrice")).alias("amount")), f"{prefix}_sales")
    facts = spark.table(f"{prefix}_sales")
    for dimension, key in (("products", "StockCode"), ("customers", "CustomerID")):
        facts = facts.join(broadcast_if_small(spark.table(f"{prefix}_{dimension}"), MAX_DIMENSION_ROWS), key, "left")
    return facts.select("InvoiceNo", "StockCode", "product_name", "CustomerID", "home_country", "sale_day", "Quantity", "amount")


STAR_SCHEMA_SQL = f"""
WITH p AS (
  SELECT StockCode, upper(trim(Description)) AS product_name, row_number() OVER (PARTITION BY StockCode ORDER BY COUNT(*) DESC, upper(trim(Description))) AS r
  FROM invoice_lines WHERE trim(Description) <> '' GROUP BY StockCode, upper(trim(Description))
), c AS (
  SELECT CustomerID, Country AS home_country, row_number() OVER (PARTITION BY CustomerID ORDER BY COUNT(*) DESC, Country) AS r
  FROM invoice_lines WHERE Country <> 'Unspecified' AND CustomerID IS NOT NULL GROUP BY CustomerID, Country
)
SELECT InvoiceNo, l.StockCode, product_name, l.CustomerID, home_country, CAST({_TIME_SQL} AS DATE) AS sale_day, Quantity, Quantity * UnitPrice AS amount
FROM invoice_lines l LEFT JOIN p ON l.StockCode = p.StockCode AND p.r = 1 LEFT JOIN c ON l.CustomerID = c.CustomerID AND c.r = 1
"""


def reload_days(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the retail lines by day, then load a corrected delivery: its days are replaced whole, all others keep their files.

    Lines without a readable date make up a day of their own.  Loading the same delivery again changes nothing.
    """
    path = path or work_path(spark, "retail_by_day")
    by_day = lambda name: read_dataset(spark, data_dir, name).select(*RETAIL_COLUMNS, F.to_date(parse_invoice_time("InvoiceDate")).alias("day"))
    lines = by_day("invoice_lines")
    write_partitioned(lines, path, ["day"], mode="errorifexists")
    replace_partitions(by_day("invoice_changes"), path, ["day"])
    return spark.read.schema(lines.schema).parquet(path)


RELOAD_DAYS_SQL = f"""
WITH l AS (SELECT *, CAST({_TIME_SQL} AS DATE) AS day FROM invoice_lines), d AS (SELECT *, CAST({_TIME_SQL} AS DATE) AS day FROM invoice_changes)
SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.day IS NOT DISTINCT FROM l.day) UNION ALL SELECT * FROM d
"""


def returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned goods with the purchases they came from, oldest first, so that refunds can be checked.

    Units of a return without an earlier purchase have a NULL purchase.  Lines without a
    customer or a readable date are left out, as are sales that are neither a purchase nor a return.
    """
    cancelled = F.col("InvoiceNo").startswith("C")
    lines = (read_dataset(spark, data_dir, "invoice_lines")
             .select("CustomerID", "StockCode", "InvoiceNo", parse_invoice_time("InvoiceDate").alias("at"), "Quantity", cancelled.alias("returned"))
             .where("CustomerID is not null and at is not null and (returned and Quantity < 0 or not returned and Quantity > 0)"))
    entries = lines.groupBy("CustomerID", "StockCode", "InvoiceNo", "at", "returned").agg(F.sum(F.abs(F.col("Quantity").cast("long"))).alias("units"))
    return first_in_first_out(entries, ["CustomerID", "StockCode"], "at", "InvoiceNo", "units", "returned").select(
        "CustomerID", "StockCode", F.col("taker.invoice").alias("return_invoice"), F.col("taker.at").alias("returned_at"),
        F.col("giver.invoice").alias("purchase_invoice"), F.col("giver.at").alias("purchased_at"), "units")


def forget_customers(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Erase customers from every version of the snapshotted retail table; returns the rows removed and left per version.

    ``customers`` has a column ``CustomerID``; by default those whose changed lines carry the postage code.
    """
    if customers is None:
        customers = read_dataset(spark, data_dir, "invoice_changes").where(F.col("StockCode") == HOT_STOCK_CODE)
    return erase_from_snapshots(spark, build_snapshots(spark, data_dir), customers, "CustomerID")


FORGET_CUSTOMERS_SQL = f"""
WITH gone AS (SELECT DISTINCT CustomerID AS id FROM invoice_changes WHERE StockCode = '{HOT_STOCK_CODE}' AND CustomerID IS NOT NULL),
v AS (
  SELECT 0 AS snapshot_id, CustomerID FROM invoice_lines
  UNION ALL SELECT unnest([1, 2]), CustomerID FROM ({CUSTOMER_UPSERT_SQL}) AS merged
)
SELECT CAST(snapshot_id AS BIGINT) AS snapshot_id,
       CAST(['{SNAPSHOT_TIMES[0]}:00', '{SNAPSHOT_TIMES[1]}:00', '{SNAPSHOT_TIMES[2]}:00'][snapshot_id + 1] AS TIMESTAMP) AS snapshot_time,
       ['WRITE', 'MERGE', 'OPTIMIZE'][snapshot_id + 1] AS operation, COUNT(id) AS rows_removed, COUNT(*) - COUNT(id) AS rows
FROM v LEFT JOIN gone ON CustomerID = id GROUP BY snapshot_id
"""
