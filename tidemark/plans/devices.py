"""IoT open/close events: de-duplication, epoch times, corrections, Z-order layout."""

from __future__ import annotations

import datetime as _dt
import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.aggregates import distinct_rows
from tidemark.operators.layout import cluster_zorder
from tidemark.operators.upsert import apply_correction
from tidemark.session import work_path
from tidemark.sources.readers import read_dataset, stream_path
from tidemark.streaming.stored import keep_keyed, newest

DEVICE_SCHEMA = "action string, time bigint, date date, deviceId int"
log = logging.getLogger(__name__)


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device events without exact repeats (text compared exactly, NULL equals NULL)."""
    return distinct_rows(read_dataset(spark, data_dir, "device_events"))


DISTINCT_EVENTS_SQL = "SELECT DISTINCT action, time, date, deviceId FROM device_events"


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds to timestamp, text, calendar parts and back (session time zone UTC)."""
    ev = read_dataset(spark, data_dir, "device_events")
    t = F.timestamp_seconds("time")
    return ev.select(
        "deviceId", "time", t.alias("event_time"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("event_text"),
        F.year(t).alias("year"), F.month(t).alias("month"), F.dayofyear(t).alias("day_of_year"),
        F.unix_seconds(t).alias("epoch_back"),
        (F.col("date") == F.to_date(t)).alias("date_matches"),
    )


EVENT_TIMES_SQL = """
SELECT deviceId, time, epoch_ms(time * 1000) AS event_time,
       strftime(epoch_ms(time * 1000), '%Y-%m-%d %H:%M:%S') AS event_text,
       CAST(year(epoch_ms(time * 1000)) AS INTEGER) AS year,
       CAST(month(epoch_ms(time * 1000)) AS INTEGER) AS month,
       CAST(dayofyear(epoch_ms(time * 1000)) AS INTEGER) AS day_of_year,
       CAST(epoch(epoch_ms(time * 1000)) AS BIGINT) AS epoch_back,
       date = CAST(epoch_ms(time * 1000) AS DATE) AS date_matches
FROM device_events
"""


def clean_action(c: str = "action"):
    """'Open' or 'Close' from dirty spellings (blanks, case); NULL for anything else."""
    v = F.lower(F.trim(F.col(c)))
    return F.when(v == "open", F.lit("Open")).when(v == "close", F.lit("Close"))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: opens, closes, unreadable actions and active devices, after removing exact repeats."""
    ev = distinct_rows(read_dataset(spark, data_dir, "device_events"))
    a = clean_action()
    return ev.groupBy("date").agg(
        F.count_if(a == "Open").alias("opens"),
        F.count_if(a == "Close").alias("closes"),
        F.count_if(a.isNull()).alias("unknown"),
        F.countDistinct("deviceId").alias("devices"),
    )


DAILY_ACTION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT action, time, date, deviceId FROM device_events),
c AS (SELECT date, deviceId, CASE lower(trim(action)) WHEN 'open' THEN 'Open' WHEN 'close' THEN 'Close' END AS a
      FROM e)
SELECT date, COUNT(*) FILTER (WHERE a = 'Open') AS opens, COUNT(*) FILTER (WHERE a = 'Close') AS closes,
       COUNT(*) FILTER (WHERE a IS NULL) AS unknown, COUNT(DISTINCT deviceId) AS devices
FROM c GROUP BY date
"""


def latest_states(events: DataFrame) -> DataFrame:
    """One row per device with a readable event: its latest action, when that was, and how many events it had.

    Of an opening and a closing in the same second, the closing counts.  Works on
    a table and on a stream of events, in any order.
    """
    # "Close" sorts before "Open", hence the flag.
    last = F.max(F.struct("time", (F.col("readable") == "Close").alias("closed")))
    return (events.withColumn("readable", clean_action()).where(F.col("readable").isNotNull())
            .groupBy("deviceId").agg(last.alias("last"), F.count(F.lit(1)).alias("events"))
            .select("deviceId", F.when(F.col("last.closed"), "Close").otherwise("Open").alias("action"),
                    F.col("last.time").alias("last_time"), "events"))


def keep_states(spark: SparkSession, events_path: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored table of device states up to date with all events not yet processed, and read it."""
    reader = spark.readStream.schema(DEVICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    keep_keyed(latest_states(reader.parquet(events_path)), table, checkpoint).awaitTermination()
    return newest(spark, table, ["deviceId"])


def state_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every device's latest state, kept in a stored table by a stream of the device events."""
    root = root or work_path(spark, "device_states")
    return keep_states(spark, stream_path(data_dir, "device_events"), f"device_states_{uuid.uuid4().hex[:12]}", f"{root}/checkpoint")


STATE_STREAM_SQL = """
WITH e AS (
  SELECT deviceId, time, CASE lower(trim(action)) WHEN 'open' THEN 'Open' WHEN 'close' THEN 'Close' END AS a FROM device_events
), l AS (SELECT *, max(time) OVER (PARTITION BY deviceId) AS last_time FROM e WHERE a IS NOT NULL)
SELECT deviceId, min(a) FILTER (WHERE time = last_time) AS action, last_time, COUNT(*) AS events
FROM l GROUP BY deviceId, last_time
"""


def open_intervals(spark: SparkSession, data_dir: str, block_seconds: int = 86_400) -> DataFrame:
    """When each device was open, from its opening to the next closing, and for how many seconds.

    A device starts closed.  Opening an open device or closing a closed one changes
    nothing; within one second, closings come first.  An interval without an
    end has no ``closed_at``.

    A busy device's events are followed in blocks of ``block_seconds``.  What a block
    needs from the others, the last state before it and the first closing
    after it, comes from one row per block.
    """
    events = (read_dataset(spark, data_dir, "device_events").select("deviceId", "time", (clean_action() == "Open").alias("opens"))
              .where(F.col("opens").isNotNull()).distinct().withColumn("block", F.floor(F.col("time") / block_seconds)))
    closing = F.when(~F.col("opens"), F.col("time"))
    blocks = Window.partitionBy("deviceId").orderBy("block")
    around = (events.groupBy("deviceId", "block").agg(F.max(F.struct("time", "opens")).alias("last"), F.min(closing).alias("first_closing"))
              .select("deviceId", "block", F.lag("last.opens").over(blocks).alias("open_before"),
                      F.min("first_closing").over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("closed_after")))
    within = Window.partitionBy("deviceId", "block").orderBy("time", "opens")
    followed = events.withColumns({"was_open": F.lag("opens").over(within),
                                   "closed": F.min(closing).over(within.rowsBetween(1, Window.unboundedFollowing))})
    closed = F.coalesce("closed", "closed_after")
    return (followed.join(around, ["deviceId", "block"])
            .where(F.col("opens") & ~F.coalesce("was_open", "open_before", F.lit(False)))
            .select("deviceId", F.timestamp_seconds("time").alias("opened_at"), F.timestamp_seconds(closed).alias("closed_at"),
                    (closed - F.col("time")).alias("seconds_open")))


OPEN_INTERVALS_SQL = """
WITH e AS (
  SELECT DISTINCT deviceId, time, CASE lower(trim(action)) WHEN 'open' THEN 1 WHEN 'close' THEN 0 END AS opens FROM device_events
), c AS (
  SELECT *, lag(opens, 1, 0) OVER (PARTITION BY deviceId ORDER BY time, opens) AS before FROM e WHERE opens IS NOT NULL
), n AS (SELECT *, lead(time) OVER (PARTITION BY deviceId ORDER BY time, opens) AS closed FROM c WHERE opens <> before)
SELECT deviceId, epoch_ms(time * 1000) AS opened_at, epoch_ms(closed * 1000) AS closed_at, closed - time AS seconds_open
FROM n WHERE opens = 1
"""


def correct_device(events: DataFrame, device: int, day: str | _dt.date, action: str) -> DataFrame:
    """Set ``action`` on every row of ``device`` when it had an event on ``day``.

    The change set comes from the table itself (the device's rows that day,
    reduced to distinct device and action) and is merged back on the device
    id alone, so all of the device's days change.
    """
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    where = (F.col("deviceId") == F.lit(device)) & (F.col("date") == F.lit(day))
    return apply_correction(events, where, {"action": action}, "deviceId")


def device_correction(spark: SparkSession, data_dir: str, device: int = 485,
                      day: str = "2026-03-10", action: str = "Close",
                      table: str | None = None) -> DataFrame:
    """Correct one device's action, save the result as a managed table and return it.

    Without a name, each call gets a table of its own, so earlier results stay readable.
    """
    table = table or f"device_events_corrected_{uuid.uuid4().hex[:12]}"
    corrected = correct_device(read_dataset(spark, data_dir, "device_events"), device, day, action)
    corrected.write.mode("overwrite").saveAsTable(table)
    log.info("device %s now has %d rows with action %r in %s",
             device, corrected_rows(spark, table, device, action), action, table)
    return spark.table(table)


def corrected_rows(spark: SparkSession, table: str, device: int, action: str) -> int:
    """Rows of ``device`` with ``action`` in a corrected table (the report after a correction)."""
    return spark.table(table).where((F.col("deviceId") == device) & (F.col("action") == action)).count()


DEVICE_CORRECTION_SQL = """
SELECT CASE WHEN deviceId = 485 AND EXISTS (
         SELECT 1 FROM device_events WHERE deviceId = 485 AND date = DATE '2026-03-10')
       THEN 'Close' ELSE action END AS action,
       time, date, deviceId
FROM device_events
"""


def zorder_layout(spark: SparkSession, data_dir: str, dst: str | None = None,
                  files_per_partition: int = 8) -> DataFrame:
    """Write the device table partitioned by date, Z-ordered on device id and time.

    ``files_per_partition`` sets the file size: rows per file is the mean
    rows of a date partition divided by it.
    """
    src = f"{data_dir.rstrip('/')}/device_events.parquet"
    ev = spark.read.parquet(src)
    stats = ev.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("date").alias("dates"),
                   F.max(F.col("date").isNull().cast("int")).alias("null_date")).first()
    partitions = max(1, (stats["dates"] or 0) + (stats["null_date"] or 0))
    rows_per_file = max(1, math.ceil(stats["rows"] / (partitions * files_per_partition)))
    dst = dst or work_path(spark, "device_events_zorder")
    return cluster_zorder(spark, src, dst, ["deviceId", "time"], by=["date"],
                          num_ranges=spark.sparkContext.defaultParallelism,
                          rows_per_file=rows_per_file, schema=DEVICE_SCHEMA).select(
        "action", "time", "date", "deviceId")


ZORDER_LAYOUT_SQL = "SELECT action, time, date, deviceId FROM device_events"
