"""Partition counts, partition balance and cached reuse of a parsed table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Shuffle into ``n`` near-equal partitions, regardless of content (round robin)."""
    return df.repartition(n)


def shrink_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions without a shuffle; never increases their number."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as ``(partition_id, rows)``."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))


def cached_etl(df: DataFrame, transform: Callable[[DataFrame], DataFrame],
               queries: Mapping[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Transform once, keep the result in memory (spilling to disk), serve several queries.

    Every query result is materialized with a reliable checkpoint before the
    cached copy is released, so the returned DataFrames neither recompute the
    transform nor depend on executors that may be lost later.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parsed = transform(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.count()
        return {name: q(parsed).checkpoint(eager=True) for name, q in queries.items()}
    finally:
        parsed.unpersist()
