"""Sorts, limits and top-k."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

# Up to this many rows, top-k keeps a per-task heap of k rows (TakeOrderedAndProject).
HEAP_TOP_K_ROWS = 100_000
# Size of the sample that locates the cut-off key for a larger k.
CUTOFF_SAMPLE_ROWS = 200_000


def _ascending(keys: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in keys]


def sort_ascending(df: DataFrame, *keys: str) -> DataFrame:
    """Global sort, NULLs first; Spark range-partitions on sampled bounds."""
    return df.orderBy(*_ascending(keys))


def sort_descending(df: DataFrame, *keys: str) -> DataFrame:
    """Global descending sort, NULLs last."""
    return df.orderBy(*[F.col(k).desc_nulls_last() for k in keys])


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows; reads only as many input partitions as it needs."""
    return df.limit(n)


def _first_in_order(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a full sort, in as many partitions as they filled.

    The sorted rows are checkpointed.  One count per partition tells where the
    ``k``-th row is; partitions before it stay whole, and those behind it go.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    place = F.monotonically_increasing_id()  # the partition above 33 bits, the row in it below
    left = k
    for part, n in sorted(map(tuple, ordered.groupBy(F.spark_partition_id()).count().collect())):
        if left <= n:
            return ordered.where(place < (part << 33) + left)
        left -= n
    return ordered


def top_k(df: DataFrame, keys: Sequence[str], k: int, heap_rows: int = HEAP_TOP_K_ROWS,
          seed: int = 17) -> DataFrame:
    """First ``k`` rows in ascending key order (NULLs first), without a full sort.

    For ``k`` up to ``heap_rows`` Spark plans ``TakeOrderedAndProject``:
    every task keeps its own best ``k`` rows and one merge picks the first
    ``k``.  For a larger ``k`` that merge would receive ``k`` rows from every
    task, so a sample first locates a cut-off value of the leading key below
    which at least ``k`` rows lie; only those rows are then ordered, and stay in
    several partitions.  The cut-off is checked with an exact count and widened
    until it holds, so the result is exact.
    """
    ordered = _ascending(keys)
    if k <= heap_rows:
        return df.orderBy(*ordered).limit(k)
    total = df.count()
    if total <= k:
        return df.orderBy(*ordered)
    lead = keys[0]
    fraction = min(1.0, CUTOFF_SAMPLE_ROWS / total)
    sample = df.select(lead).sample(fraction=fraction, seed=seed)
    rank = max(1, math.ceil(k * fraction * 1.1))
    while True:
        cut = (sample.orderBy(F.col(lead).asc_nulls_first()).limit(rank)
               .agg(F.max(lead).alias("cut"), F.count(F.lit(1)).alias("n")).first())
        if cut["n"] < rank or cut["cut"] is None:
            return _first_in_order(df, ordered, k)
        kept = df.where(F.col(lead).isNull() | (F.col(lead) <= F.lit(cut["cut"])))
        if kept.count() >= k:
            return _first_in_order(kept, ordered, k)
        rank *= 2
