"""Snapshotted tables: whole states appended under a snapshot id.

A snapshot table is a managed table partitioned by ``snapshot_id``; each
state is appended whole with its ``snapshot_time`` and ``operation``.
Reading a state prunes to one partition; expiring states drops partitions
through the catalog, which deletes their files.  Each state is a full copy,
and one writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.temporal import as_utc_instant
from tidemark.session import broadcast_if_small
from tidemark.sources.writers import unsorted_partition_writes

SNAPSHOT_COLUMNS = ("snapshot_id", "snapshot_time", "operation")
# Default retention before a superseded snapshot may be removed: seven days.
DEFAULT_RETAIN_HOURS = 168


def append_snapshot(df: DataFrame, table: str, snapshot_id: int,
                    snapshot_time: str | _dt.datetime, operation: str) -> None:
    """Append ``df`` whole as state ``snapshot_id`` of the managed table ``table``; ids are used once."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and int(snapshot_id) in snapshot_ids(spark, table):
        raise ValueError(f"snapshot {snapshot_id} of {table} exists")
    t = as_utc_instant(snapshot_time)
    (df.withColumns({
        "snapshot_time": F.timestamp_seconds(F.lit(int(t.timestamp()))),
        "operation": F.lit(operation),
        "snapshot_id": F.lit(int(snapshot_id)).cast("long"),
    }).write.mode("append").partitionBy("snapshot_id").saveAsTable(table))


def snapshot_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per snapshot: id, time, operation and row count, newest first."""
    return (spark.table(table).groupBy(*SNAPSHOT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(*SNAPSHOT_COLUMNS, "rows")
            .orderBy(F.col("snapshot_id").desc()))


def snapshot_ids(spark: SparkSession, table: str) -> list[int]:
    """Snapshot ids present in the catalog (partition metadata only)."""
    return sorted(int(r[0].split("=", 1)[1])
                  for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def read_as_of(spark: SparkSession, table: str, snapshot_id: int) -> DataFrame:
    """Rows of one earlier state, without the snapshot columns; an unknown id is an error."""
    if int(snapshot_id) not in snapshot_ids(spark, table):
        raise ValueError(f"table {table} has no snapshot {snapshot_id}")
    return (spark.table(table).where(F.col("snapshot_id") == F.lit(int(snapshot_id)))
            .drop(*SNAPSHOT_COLUMNS))


def snapshot_changes(spark: SparkSession, table: str, before: int, after: int) -> DataFrame:
    """Rows that two states hold unequally often: ``change`` ('added' or 'removed') and by how many ``copies``.

    One aggregate of signed counts finds both; NULLs are equal.  An unknown id is an error.
    Rows are dealt out by a hash of their content before they are counted: files compress so well
    that counting the different rows of one file could fill a task's memory.
    """
    for snapshot_id in (before, after):
        read_as_of(spark, table, snapshot_id)
    states = spark.table(table).where(F.col("snapshot_id").isin(int(before), int(after)))
    sign = (F.col("snapshot_id") == int(after)).cast("int") - (F.col("snapshot_id") == int(before)).cast("int")
    columns = [c for c in states.columns if c not in SNAPSHOT_COLUMNS]
    # Maps have no hash, and texts that a collation holds equal may differ in theirs.
    hashed = [c for c, kind in states.dtypes if c in columns and "map<" not in kind and "collate" not in kind]
    dealt = states.select(*columns, sign.alias("__sign"), F.hash(F.lit(0), *hashed).alias("__hash")).repartition("__hash")
    return (dealt.groupBy("__hash", *columns).agg(F.sum("__sign").alias("__more")).where("__more <> 0")
            .select(*columns, F.when(F.col("__more") > 0, "added").otherwise("removed").alias("change"), F.abs("__more").alias("copies")))


def expire_snapshots(spark: SparkSession, table: str, retain_hours: float = DEFAULT_RETAIN_HOURS,
                     as_of: str | _dt.datetime | None = None,
                     allow_short_retention: bool = False) -> DataFrame:
    """Remove snapshots superseded at or before ``as_of - retain_hours``; keep the latest.

    A snapshot is superseded at the time of the next higher id.  Retention
    below seven days must be asked for with ``allow_short_retention``.
    Returns the history of the surviving snapshots.
    """
    if retain_hours < DEFAULT_RETAIN_HOURS and not allow_short_retention:
        raise ValueError(f"retention below {DEFAULT_RETAIN_HOURS} hours needs allow_short_retention=True")
    now = as_utc_instant(as_of) if as_of is not None else _dt.datetime.now(_dt.timezone.utc)
    cutoff = now - _dt.timedelta(hours=retain_hours)
    times = spark.table(table).select("snapshot_id", "snapshot_time").distinct()
    nxt = F.lead("snapshot_time").over(Window.orderBy("snapshot_id"))
    cutoff_ts = F.timestamp_seconds(F.lit(cutoff.timestamp()))
    doomed = [r[0] for r in times.select("snapshot_id", nxt.alias("superseded_at"))
              .where(F.col("superseded_at") <= cutoff_ts).collect()]
    for sid in doomed:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (snapshot_id={int(sid)})")
    return snapshot_history(spark, table)


def erase_from_snapshots(spark: SparkSession, table: str, doomed: DataFrame, column: str,
                         max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Remove every row whose ``column`` is in ``doomed`` from all stored states.

    Returns ``rows_removed`` and the ``rows`` left per state.  Only states that hold such rows are
    rewritten, and their old files go.  Rows with a NULL stay.  A state that loses all its rows
    stays in the catalog as an empty one, without a time in the history.
    """
    ids = broadcast_if_small(doomed.select(F.col(column).alias("__doomed")).where("__doomed is not null").distinct(), max_broadcast_rows)
    states = spark.table(table)
    hit = states[column] == F.col("__doomed")
    found = (states.join(ids, hit, "left").groupBy(*SNAPSHOT_COLUMNS)
             .agg(F.count("__doomed").alias("rows_removed"), F.count_if(F.col("__doomed").isNull()).alias("rows")))
    counts = found.collect()  # one row per state
    changed = [r["snapshot_id"] for r in counts if r["rows_removed"]]
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        if changed:
            kept = states.where(F.col("snapshot_id").isin(changed)).join(ids, hit, "left_anti")
            with unsorted_partition_writes(spark):
                kept.hint("rebalance", "snapshot_id").write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    for row in counts:
        if not row["rows"]:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (snapshot_id={row['snapshot_id']})")
            spark.sql(f"ALTER TABLE {table} ADD PARTITION (snapshot_id={row['snapshot_id']})")
    spark.catalog.refreshTable(table)
    return spark.createDataFrame(counts, found.schema)
