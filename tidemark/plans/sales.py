"""What retail invoices say about products and customers."""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.temporal import parse_invoice_time
from tidemark.operators.baskets import frequent_pairs
from tidemark.operators.ranking import score_starts
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.readers import read_dataset

AS_OF = "2026-03-31"
SCORES = 5


def bought_together(spark: SparkSession, data_dir: str, min_support: float | Fraction = 0.02) -> DataFrame:
    """Products that at least ``min_support`` of all baskets hold together, with the strength of each link.

    A basket is an invoice that is not a cancellation; what it holds counts once.
    """
    lines = read_dataset(spark, data_dir, "invoice_lines").where(~F.col("InvoiceNo").startswith("C"))
    return frequent_pairs(lines, "InvoiceNo", "StockCode", min_support)


BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE NOT starts_with(InvoiceNo, 'C')),
n AS (SELECT COUNT(DISTINCT InvoiceNo) AS n FROM i),
c AS (SELECT StockCode, COUNT(*) AS c FROM i GROUP BY StockCode),
p AS (
  SELECT a.StockCode AS antecedent, b.StockCode AS consequent, COUNT(*) AS baskets
  FROM i a JOIN i b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL
)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / a.c AS confidence, (baskets / a.c) / (b.c / n) AS lift
FROM p JOIN c a ON a.StockCode = antecedent JOIN c b ON b.StockCode = consequent, n WHERE 50 * baskets >= n
"""


def customer_scores(spark: SparkSession, data_dir: str, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and value of each customer's purchases, and a score from 1 to 5 for each.

    A score tells how many fifths of the customers are strictly worse; equal
    customers have equal scores.  Cancellations only lower the value.
    """
    day = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    amount = F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice").cast("decimal(20,4)")
    bought = F.when(~F.col("InvoiceNo").startswith("C"), F.to_date(parse_invoice_time("InvoiceDate")))
    # Adding up per invoice first counts distinct invoices, and keeps the lines of a busy customer apart.
    invoices = (read_dataset(spark, data_dir, "invoice_lines").where(F.col("CustomerID").isNotNull())
                .groupBy("CustomerID", "InvoiceNo").agg(F.max(bought).alias("day"), F.sum(amount).alias("amount")))
    ensure_checkpoint_dir(spark)
    customers = (invoices.groupBy("CustomerID")
                 .agg(F.max("day").alias("day"), F.count("day").alias("frequency"), F.sum("amount").cast("decimal(38,4)").alias("monetary"))
                 .where(F.col("day").isNotNull())
                 .select("CustomerID", F.datediff(F.lit(day), "day").alias("recency_days"), "frequency", "monetary").checkpoint())

    def score(worth: str):
        """The highest score whose least value is reached."""
        value, found = F.expr(worth), F.lit(1)
        for s, least in score_starts(customers.select(value.alias("worth")), "worth", SCORES):
            found = F.when(value >= F.lit(least), s).otherwise(found)
        return found

    return customers.select("*", score("-recency_days").alias("r_score"), score("frequency").alias("f_score"), score("monetary").alias("m_score"))


CUSTOMER_SCORES_SQL = """
WITH l AS (
  SELECT *, CAST(Quantity AS DECIMAL(10,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(20,4)) AS amount,
         CASE WHEN NOT starts_with(InvoiceNo, 'C') AND regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) END AS bought
  FROM invoice_lines WHERE CustomerID IS NOT NULL
), c AS (
  SELECT CustomerID, CAST(DATE '2026-03-31' - MAX(bought) AS INTEGER) AS recency_days,
         COUNT(DISTINCT InvoiceNo) FILTER (bought IS NOT NULL) AS frequency, SUM(amount) AS monetary
  FROM l GROUP BY CustomerID HAVING MAX(bought) IS NOT NULL
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // COUNT(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // COUNT(*) OVER () AS INTEGER) AS m_score
FROM c
"""
