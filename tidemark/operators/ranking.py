"""Ranks over whole tables, without sending all rows of a table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small, ensure_checkpoint_dir

_PART, _BEFORE = "__part", "__before"


def running_total(df: DataFrame, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows that come earlier in ``order``.

    The sort deals the rows to tasks by ranges.  Each task adds up its own range;
    one row per range tells what the ranges before it hold.  Rows that are equal
    in ``order`` may come in any order, but keep it, as the sorted rows are
    checkpointed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumns({_PART: F.spark_partition_id(), name: amount.cast("bigint")}).checkpoint(eager=True)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    offsets = placed.groupBy(_PART).agg(F.sum(name).alias("n")).select(_PART, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(_BEFORE))
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(_BEFORE) + F.coalesce(F.sum(name).over(within), F.lit(0))).drop(_PART, _BEFORE))


def rows_below(df: DataFrame, value: str) -> DataFrame:
    """(``value``, ``below``): for each distinct value, how many rows have a smaller one; NULLs come first."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return running_total(counts, [F.col(value).asc_nulls_first()], F.col("n"), "below").select(value, "below")


def score_starts(df: DataFrame, value: str, scores: int) -> list[tuple]:
    """(score, least value) for each score from 1 to ``scores`` that occurs, in ascending order.

    The score of a row is 1 plus the whole ``scores``-ths of all rows that have a smaller value.
    """
    n = df.count()
    score = F.floor(scores * F.col("below") / F.lit(max(n, 1)).cast("decimal(20,0)"))
    starts = rows_below(df, value).groupBy((1 + score).cast("int").alias("score")).agg(F.min(value).alias("least"))
    return [tuple(r) for r in starts.orderBy("score").collect()]


def top_positions(df: DataFrame, by: str, value: str, k: int, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``df`` with ``position`` up to ``k``: 1 plus the rows of the same ``by`` with a greater ``value``.

    Ties share a position and all stay.  Only distinct values and their counts are
    ranked, of which a group has far fewer than rows; the rows then look their position up.
    """
    counts = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    greater = Window.partitionBy(by).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    first = (counts.withColumn("position", 1 + F.coalesce(F.sum("n").over(greater), F.lit(0)))
             .where(F.col("position") <= k).select(F.col(by).alias("__by"), F.col(value).alias("__value"), "position"))
    same = df[by].eqNullSafe(F.col("__by")) & df[value].eqNullSafe(F.col("__value"))
    return df.join(broadcast_if_small(first, max_broadcast_rows), same).drop("__by", "__value")
