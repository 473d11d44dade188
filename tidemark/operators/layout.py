"""File layout jobs for Parquet datasets: profile, compact, cluster, Z-order.

Each job reads one location and writes a new one, so the source stays
unchanged and readers of it are never disturbed.  Row placement uses only
deterministic expressions of the row's content, so a lost executor's tasks
recompute exactly the same files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import broadcast_if_small, work_path
from tidemark.sources.writers import unsorted_partition_writes

# Largest number of partition values whose sizes are broadcast.
MAX_PARTITION_VALUES = 1_000_000


def _read(spark: SparkSession, path: str, schema: StructType | str | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    return reader.parquet(path)


def _refuse_partition_columns(cols: Sequence[str], by: Sequence[str]) -> None:
    clash = [c for c in cols if c in by]
    if clash:
        raise ValueError(f"cannot cluster on partition columns {clash}")


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def file_profile(spark: SparkSession, path: str, by: Sequence[str], key: str,
                 schema: StructType | str | None = None) -> DataFrame:
    """Per partition value: data files, bytes, rows, smallest and largest ``key``.

    Built from the ``_metadata`` file columns in two aggregation steps (per
    file, then per partition), so only one row per file is shuffled.
    """
    df = _read(spark, path, schema)
    per_file = df.groupBy(
        *by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("lo"), F.max(key).alias("hi"))
    return per_file.groupBy(*by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows"),
        F.min("lo").alias(f"min_{key}"), F.max("hi").alias(f"max_{key}"),
    )


def partition_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bytes, files and rows per partition value of a file-backed DataFrame."""
    files = df.groupBy(*by, F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(*by).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("files"),
                                  F.sum("rows").alias("rows"))


def _write_sized(df: DataFrame, dst: str, target_bytes: float, by: list[str], sizes: DataFrame) -> None:
    """Write each partition as about ``bytes / target_bytes`` files (at least one), rows placed by hash.

    Hash placement makes file sizes vary by about ``1 / sqrt(rows per file)``;
    the file count leaves room for four such deviations.
    """
    est_files = F.greatest(F.lit(1.0), F.col("bytes") / F.lit(float(target_bytes)))
    margin = F.lit(1.0) + F.lit(4.0) / F.sqrt(F.greatest(F.lit(1.0), F.col("rows") / est_files))
    files = F.floor(F.col("bytes") / (F.lit(float(target_bytes)) * margin))
    most = F.col("most_files" if "most_files" in sizes.columns else "files")
    plan = sizes.select(*by, F.greatest(F.lit(1), F.least(files, most)).cast("long").alias("__files"))
    total_files = plan.agg(F.sum("__files")).first()[0] or 1
    if by:
        side = broadcast_if_small(plan.select(*[F.col(c).alias(f"__p_{c}") for c in by], "__files"),
                                  MAX_PARTITION_VALUES)
        cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in by])
        sized = df.join(side, cond, "inner").drop(*[f"__p_{c}" for c in by])
    else:
        sized = df.withColumn("__files", F.lit(total_files))
    out = (sized.withColumn("__bucket", F.pmod(_row_hash(df), F.col("__files")))
           .repartition(int(total_files), *by, "__bucket")
           .drop("__bucket", "__files"))
    writer = out.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    with unsorted_partition_writes(df.sparkSession):
        writer.parquet(dst)


def _sizes(df: DataFrame, by: list[str]) -> DataFrame:
    if by:
        return partition_sizes(df, by)
    return partition_sizes(df.withColumn("__all", F.lit(0)), ["__all"]).drop("__all")


def _with_most_files(sizes: DataFrame, source_sizes: DataFrame, by: list[str]) -> DataFrame:
    """Sizes of staged partitions, with the number of files that each had in the source."""
    before = source_sizes.select(*[F.col(c).alias(f"__b_{c}") for c in by], F.col("files").alias("most_files"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__b_{c}")) for c in by] or [F.lit(True)])
    return sizes.join(before, same).drop(*[f"__b_{c}" for c in by])


# Written files are sized for this much more than the target, so that small
# differences in compression still leave every file at or above the target.
SIZE_MARGIN = 1.1


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int,
                  by: Sequence[str] = (), schema: StructType | str | None = None) -> DataFrame:
    """Rewrite many small files as few large ones, keeping the same bag of rows.

    A partition of ``b`` bytes gets ``max(1, floor(b / target_bytes))`` files,
    so each written file holds at least ``target_bytes`` or the partition is
    one file; it never gets more files than it had.  Rows go to a file by a hash of their content, which spreads a
    large partition over several tasks.  Small files carry a large fixed
    overhead, so when the source files average under a quarter of the target
    the rows are first merged into a staging copy (files of about twice the
    target) under the checkpoint folder, whose sizes then predict the final
    ones.  Returns a scan of the
    new dataset.
    """
    by = list(by)
    df = _read(spark, src, schema)
    sizes = _sizes(df, by)
    totals = sizes.agg(F.sum("bytes"), F.sum("files"), F.max("bytes")).first()
    avg_file = (totals[0] or 0) / max(1, totals[1] or 0)
    # A partition under twice the target becomes one file whatever its estimate.
    if avg_file < target_bytes / 4 and (totals[2] or 0) >= 2 * target_bytes:
        stage = work_path(spark, "compaction_stage")
        # Staging files twice the target keep the per-row cost of the final,
        # smaller files at or above the staged estimate.
        _write_sized(df, stage, target_bytes * 2, by, sizes)
        df = _read(spark, stage, schema)
        sizes = _with_most_files(_sizes(df, by), sizes, by)
    _write_sized(df, dst, target_bytes * SIZE_MARGIN, by, sizes)
    return _read(spark, dst, schema)


def _range_layout(df: DataFrame, dst: str, order: Sequence[Column], by: Sequence[str],
                  num_ranges: int, rows_per_file: int | None, drop: Sequence[str] = ()) -> None:
    """Range-partition on (by, order, content hash), sort each range, write.

    The order keys are computed once as columns; the hash splits runs of a
    hot value over several ranges so no value is confined to one task.
    """
    keys = {f"__k{i}": e for i, e in enumerate(order)}
    data_cols = [c for c in df.columns if c not in drop]
    keyed = df.withColumns(keys).withColumn("__salt", F.xxhash64(*[F.col(c) for c in data_cols]))
    sort_cols = ([F.col(c).asc_nulls_first() for c in by]
                 + [F.col(k).asc_nulls_first() for k in keys] + [F.col("__salt")])
    ranged = (keyed.repartitionByRange(num_ranges, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .drop(*keys, "__salt", *drop))
    writer = ranged.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(dst)


def cluster_by_column(spark: SparkSession, src: str, dst: str, col: str, by: Sequence[str] = (),
                      num_ranges: int = 8, rows_per_file: int | None = None,
                      schema: StructType | str | None = None) -> DataFrame:
    """Rewrite with rows clustered by ``col`` (a one-column Z-order is a linear sort).

    Files of one partition hold consecutive ranges of ``col``; a content hash
    breaks up hot values, so two files overlap in at most one value and no
    single value lands in one task.  A partition column is refused.
    """
    _refuse_partition_columns([col], by)
    df = _read(spark, src, schema)
    _range_layout(df, dst, [F.col(col)], by, num_ranges, rows_per_file)
    return _read(spark, dst, schema)


def zorder_value(cols: Sequence[str], bounds: Sequence[tuple], bits: int = 16) -> Column:
    """Interleave the bits of equal-width bucket numbers of ``cols``.

    Column ``i``'s value is mapped to one of ``2**bits`` buckets between its
    bounds ``(lo, hi)`` (numbers, or columns holding per-row bounds); bit
    ``j`` of bucket ``i`` becomes bit ``j * len(cols) + i`` of the result.
    NULL in any column gives NULL (sorted first).
    """
    k = len(cols)
    if k * bits > 62:
        raise ValueError("too many bits for a 64-bit Z-value")
    buckets = []
    for c, (lo, hi) in zip(cols, bounds):
        lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
        hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
        width = (hi_c.cast("double") - lo_c.cast("double") + F.lit(1.0)) / F.lit(float(1 << bits))
        b = F.floor((F.col(c).cast("double") - lo_c.cast("double")) / width).cast("long")
        buckets.append(F.least(F.greatest(b, F.lit(0)), F.lit((1 << bits) - 1)))
    z = F.lit(0).cast("long")
    for j in range(bits):
        for i, b in enumerate(buckets):
            z = z + F.shiftleft(F.bit_get(b, F.lit(j)).cast("long"), j * k + i)
    return z


def cluster_zorder(spark: SparkSession, src: str, dst: str, cols: Sequence[str],
                   by: Sequence[str] = (), num_ranges: int = 8, rows_per_file: int | None = None,
                   bits: int = 16, schema: StructType | str | None = None) -> DataFrame:
    """Rewrite along a multi-column Z-order so range filters on any of ``cols`` touch few files.

    Bucket bounds are the min and max of each column within each partition
    of ``by`` (one small aggregate, joined back after a size check), so the
    buckets resolve the values that actually occur in a partition.  Within
    each partition, files hold consecutive runs of the Z-order.
    """
    _refuse_partition_columns(cols, by)
    by = list(by)
    df = _read(spark, src, schema)
    aggs = [F.min(c).alias(f"__lo{i}") for i, c in enumerate(cols)] + \
           [F.max(c).alias(f"__hi{i}") for i, c in enumerate(cols)]
    if by:
        stats = df.groupBy(*by).agg(*aggs).select(*[F.col(c).alias(f"__p_{c}") for c in by],
                                                  *[f"__lo{i}" for i in range(len(cols))],
                                                  *[f"__hi{i}" for i in range(len(cols))])
        side = broadcast_if_small(stats, MAX_PARTITION_VALUES)
        cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in by])
        bounded = df.join(side, cond, "inner").drop(*[f"__p_{c}" for c in by])
        bounds = [(F.col(f"__lo{i}"), F.col(f"__hi{i}")) for i in range(len(cols))]
    else:
        # One row of global bounds, used as literals.
        row = df.agg(*aggs).first()
        bounded = df.withColumns({f"__{e}{i}": F.lit(0) for i in range(len(cols)) for e in ("lo", "hi")})
        bounds = [(row[f"__lo{i}"] or 0, row[f"__hi{i}"] or 0) for i in range(len(cols))]
    z = zorder_value(cols, bounds, bits)
    helper = [f"__lo{i}" for i in range(len(cols))] + [f"__hi{i}" for i in range(len(cols))]
    keyed = bounded.withColumn("__z", z).drop(*helper)
    _range_layout(keyed, dst, [F.col("__z")], by, num_ranges, rows_per_file, drop=["__z"])
    return _read(spark, dst, schema)
