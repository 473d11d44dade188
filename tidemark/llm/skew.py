"""Joins on keys that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
#: A key with more rows than this is dealt to several tasks, each with about so many of them.
ROWS_PER_TASK = 2_000
#: Only so many keys, the most frequent ones, are dealt out; any other has under a thousandth of all rows.
MAX_KEYS = 1_000


def salted(left: DataFrame, right: DataFrame, key: str, counts: DataFrame, by: Column | str) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``SALT``, to be joined on ``key`` and on it.

    Rows of ``left`` with a frequent key are dealt out by a hash of ``by``, and
    the matching rows of ``right`` are repeated for each share.  ``right`` should
    have few rows for each key.  ``counts`` has the rows ``n`` of ``left`` for each ``key``.
    """
    frequent = (counts.where(F.col("n") > ROWS_PER_TASK).orderBy(F.desc("n"), key).limit(MAX_KEYS)
                .select(F.col(key), F.ceil(F.col("n") / ROWS_PER_TASK).cast("int").alias("__shares")))
    rows = frequent.collect()
    if not rows:
        return left.withColumn(SALT, F.lit(0)), right.withColumn(SALT, F.lit(0))
    frequent = F.broadcast(left.sparkSession.createDataFrame(rows, frequent.schema))
    shares = F.coalesce("__shares", F.lit(1))
    own = F.pmod(F.xxhash64(by), shares).cast("int")
    every = F.explode(F.sequence(F.lit(0), shares - 1))
    return tuple(df.join(frequent, key, "left").withColumn(SALT, salt).drop("__shares") for df, salt in ((left, own), (right, every)))
