"""Retail invoice lines and order line items: baskets, date parsing, charge summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.temporal import parse_invoice_time
from tidemark.operators.aggregates import collect_sorted, fold_sum
from tidemark.sources.readers import read_dataset


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: line amounts in ascending order, their number and their left-fold sum."""
    lines = read_dataset(spark, data_dir, "invoice_lines")
    amounts = (F.col("Quantity") * F.col("UnitPrice")).cast("double")
    baskets = collect_sorted(lines, ["InvoiceNo"], amounts, "amounts")
    return baskets.select("InvoiceNo", "amounts", F.size("amounts").alias("lines"),
                          fold_sum("amounts").alias("basket_total"))


BASKET_TOTALS_SQL = """
WITH b AS (
  SELECT InvoiceNo, list_sort(list(CAST(Quantity * UnitPrice AS DOUBLE))) AS amounts
  FROM invoice_lines GROUP BY InvoiceNo
)
SELECT InvoiceNo, amounts, CAST(len(amounts) AS INTEGER) AS lines,
       list_reduce(list_prepend(0.0::DOUBLE, amounts), lambda acc, x: acc + x) AS basket_total
FROM b
"""


def date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice date text to timestamp, epoch seconds, day and normalized text (NULL if unfit)."""
    lines = read_dataset(spark, data_dir, "invoice_lines")
    t = parse_invoice_time("InvoiceDate")
    return lines.select("InvoiceNo", "InvoiceDate", t.alias("invoice_time"),
                        F.unix_seconds(t).alias("invoice_epoch"), F.to_date(t).alias("invoice_day"),
                        F.date_format(t, "yyyy-MM-dd HH:mm").alias("invoice_text"))


DATE_PARSING_SQL = """
WITH p AS (
  SELECT InvoiceNo, InvoiceDate,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS t
  FROM invoice_lines
)
SELECT InvoiceNo, InvoiceDate, t AS invoice_time, CAST(epoch(t) AS BIGINT) AS invoice_epoch,
       CAST(t AS DATE) AS invoice_day, strftime(t, '%Y-%m-%d %H:%M') AS invoice_text
FROM p
"""


def tax_freight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table sum, average and minimum of tax and freight, from exact decimals."""
    li = read_dataset(spark, data_dir, "lineitem")
    price = F.col("l_extendedprice").cast("decimal(18,6)")
    charges = li.select((price * F.col("l_tax").cast("decimal(18,6)")).alias("tax"),
                        (price * F.col("l_discount").cast("decimal(18,6)")).alias("freight"))
    # Averages divide by every row, including rows whose charge is NULL.
    s = charges.agg(F.count(F.lit(1)).alias("n"),
                    *[f(c).alias(f"{name}_{c}") for c in ("tax", "freight")
                      for name, f in (("sum", F.sum), ("min", F.min))])
    out = []
    for c in ("tax", "freight"):
        total = F.col(f"sum_{c}").cast("double")
        out += [total.alias(f"sum_{c}"), (total / F.col("n")).alias(f"avg_{c}"),
                F.col(f"min_{c}").cast("double").alias(f"min_{c}")]
    return s.select(*out)


TAX_FREIGHT_SQL = """
WITH c AS (
  SELECT CAST(l_extendedprice AS DECIMAL(18,6)) * CAST(l_tax AS DECIMAL(18,6)) AS tax,
         CAST(l_extendedprice AS DECIMAL(18,6)) * CAST(l_discount AS DECIMAL(18,6)) AS freight
  FROM lineitem
)
SELECT CAST(SUM(tax) AS DOUBLE) AS sum_tax, CAST(SUM(tax) / COUNT(*) AS DOUBLE) AS avg_tax,
       CAST(MIN(tax) AS DOUBLE) AS min_tax, CAST(SUM(freight) AS DOUBLE) AS sum_freight,
       CAST(SUM(freight) / COUNT(*) AS DOUBLE) AS avg_freight, CAST(MIN(freight) AS DOUBLE) AS min_freight
FROM c
"""
