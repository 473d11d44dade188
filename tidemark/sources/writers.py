"""Batch writers: CSV, Parquet, partitioned datasets and catalog tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# CSV writes keep text exactly: no trimming, RFC 4180 quoting.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Partition folders that one task writes at the same time.
MAX_OPEN_FOLDERS = 32


@contextmanager
def unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Within this block, writes by partition keep a file open per folder instead of sorting each task's rows by folder first.

    The sort would hold all rows of a large file in memory.  A task with rows
    for more than ``MAX_OPEN_FOLDERS`` folders still sorts those that are left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, MAX_OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV with a header; by default fail if the target exists."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land a DataFrame as Parquet, failing or overwriting when the target exists."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      fmt: str = "parquet") -> None:
    """Write one directory per value of ``by``.

    Rows are rebalanced on the partition columns first.  Adaptive execution
    splits a hot partition value over several tasks and merges small ones, so
    one value holding most rows neither lands in a single task nor leaves
    thousands of tiny files.
    """
    with unsorted_partition_writes(df.sparkSession):
        (df.hint("rebalance", *by).write.mode(mode).format(fmt)
         .partitionBy(*by).save(path))


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace whole partitions of a stored dataset: those that ``df`` has rows for; files of all others stay as they are."""
    with unsorted_partition_writes(df.sparkSession):
        (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(path))


def save_table(df: DataFrame, name: str, by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Create or replace a managed catalog table."""
    writer = df.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(name)


def publish_external_table(spark: SparkSession, df: DataFrame | None, name: str, path: str,
                           by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (unless it is None), then (re)register ``name`` over it.

    Partitioned tables get their partitions discovered, so SQL sees them all.
    """
    if df is not None:
        if by:
            write_partitioned(df, path, by, fmt=fmt)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
