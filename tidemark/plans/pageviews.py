"""Page views per second: landing, per-site totals, partitioning, sorts, caching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.temporal import parse_iso_timestamp
from tidemark.operators.partitioning import cached_etl, partition_profile, rebalance, shrink_partitions
from tidemark.operators.sorting import sort_ascending, top_k
from tidemark.sources.readers import read_dataset, read_delimited

PAGE_VIEW_SCHEMA = "timestamp string, site string, requests int"
SORT_KEYS = ("timestamp", "site", "requests")
# Partition counts tried by the sweep: reshuffled, and merged without a shuffle.
REPARTITION_COUNTS = (1, 7, 8, 9, 16, 24, 96, 200, 4000)
COALESCE_COUNTS = (1, 2, 3, 4, 6)


def site_totals(pv: DataFrame) -> DataFrame:
    """Total requests per site; NULL requests are ignored."""
    return pv.groupBy("site").agg(F.sum("requests").cast("long").alias("total_requests"))


def requests_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total requests per site over all page-view rows."""
    return site_totals(read_dataset(spark, data_dir, "page_views"))


REQUESTS_BY_SITE_SQL = """
SELECT site, CAST(SUM(requests) AS BIGINT) AS total_requests
FROM page_views GROUP BY site
"""


def partition_sweep(spark: SparkSession, data_dir: str,
                    repartition_counts=REPARTITION_COUNTS, coalesce_counts=COALESCE_COUNTS) -> DataFrame:
    """Per-site totals after reshuffling or merging into many partition counts.

    Each variant really runs its own exchange (or merge) before the
    aggregate, showing the totals do not depend on partitioning.
    """
    pv = read_dataset(spark, data_dir, "page_views").select("site", "requests")
    parts = [site_totals(rebalance(pv, n)).select(F.lit("repartition").alias("method"),
                                                  F.lit(n).alias("partitions"), "site", "total_requests")
             for n in repartition_counts]
    parts += [site_totals(shrink_partitions(pv, n)).select(F.lit("coalesce").alias("method"),
                                                           F.lit(n).alias("partitions"), "site", "total_requests")
              for n in coalesce_counts]
    return reduce(DataFrame.unionByName, parts)


PARTITION_SWEEP_SQL = """
WITH totals AS (
  SELECT site, CAST(SUM(requests) AS BIGINT) AS total_requests FROM page_views GROUP BY site
), variants AS (
  SELECT * FROM (VALUES ('repartition', 1), ('repartition', 7), ('repartition', 8),
    ('repartition', 9), ('repartition', 16), ('repartition', 24), ('repartition', 96),
    ('repartition', 200), ('repartition', 4000), ('coalesce', 1), ('coalesce', 2),
    ('coalesce', 3), ('coalesce', 4), ('coalesce', 6)) AS v(method, partitions)
)
SELECT method, CAST(partitions AS INTEGER) AS partitions, site, total_requests
FROM variants CROSS JOIN totals
"""


def partition_rows(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per non-empty partition after reshuffling the page views into ``n`` partitions."""
    return partition_profile(rebalance(read_dataset(spark, data_dir, "page_views"), n))


def sorted_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All page views by time text, site and requests, NULLs first."""
    return sort_ascending(read_dataset(spark, data_dir, "page_views"), *SORT_KEYS)


SORTED_SQL = """
SELECT timestamp, site, requests FROM page_views
ORDER BY timestamp ASC NULLS FIRST, site ASC NULLS FIRST, requests ASC NULLS FIRST
"""


def first_views(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """First ``k`` page views in sort order, without sorting the whole table."""
    return top_k(read_dataset(spark, data_dir, "page_views"), SORT_KEYS, k)


TOP_K_SQL = """
SELECT timestamp, site, requests FROM page_views
ORDER BY timestamp ASC NULLS FIRST, site ASC NULLS FIRST, requests ASC NULLS FIRST
LIMIT 1000
"""


def parse_views(pv: DataFrame) -> DataFrame:
    """Page views with ``event_time`` parsed once (NULL for text that does not fit)."""
    return pv.select("site", "requests", parse_iso_timestamp("timestamp").alias("event_time"))


def hourly(parsed: DataFrame) -> DataFrame:
    """Rows and requests per site and hour (a NULL hour is a group)."""
    return (parsed.groupBy("site", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("requests").cast("long").alias("total_requests")))


def cached_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Parse once, cache, and serve the hourly and per-site aggregates from the copy."""
    return cached_etl(read_dataset(spark, data_dir, "page_views"), parse_views,
                      {"hourly": hourly, "per_site": site_totals})


def cached_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly aggregate of :func:`cached_views`."""
    return cached_views(spark, data_dir)["hourly"]


CACHED_HOURLY_SQL = """
SELECT site, date_trunc('hour', try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S')) AS hour,
       COUNT(*) AS rows, CAST(SUM(requests) AS BIGINT) AS total_requests
FROM page_views GROUP BY ALL
"""


def readable_views(pv: DataFrame) -> DataFrame:
    """(``site``, ``event_time``, ``requests``) of the rows that have a readable time, with ``T`` or a blank, and requests."""
    fits = F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z")
    time = parse_iso_timestamp(F.when(fits, F.translate("timestamp", " ", "T")))
    return pv.select("site", time.alias("event_time"), "requests").where("event_time is not null and requests is not null")


def traffic_spikes(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """Page views with over ``factor`` times the median requests of their site at that hour of the day.

    Times may have a blank for the ``T``; rows without a readable time or
    requests are left out.  Medians come from counts per value, so a busy site
    sends few rows to any task.
    """
    views = readable_views(read_dataset(spark, data_dir, "page_views")).withColumn("hour", F.hour("event_time"))
    usual = views.groupBy("site", "hour").agg(F.median("requests").alias("usual_requests"))
    return (views.join(usual, ["site", "hour"]).where(F.col("requests") > factor * F.col("usual_requests"))
            .select("site", "event_time", "requests", "usual_requests"))


TRAFFIC_SPIKES_SQL = """
WITH v AS (
  SELECT site, try_strptime(replace(timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') AS event_time, requests
  FROM page_views WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
), u AS (
  SELECT site, hour(event_time) AS h, median(requests) AS usual_requests
  FROM v WHERE event_time IS NOT NULL AND requests IS NOT NULL GROUP BY ALL
)
SELECT v.site, event_time, requests, CAST(usual_requests AS DOUBLE) AS usual_requests
FROM v JOIN u ON v.site = u.site AND hour(v.event_time) = u.h WHERE requests > 10 * usual_requests
"""


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site and minute, from its first to its last with data: ``records`` and their mean ``requests``.

    Minutes without data lie on the straight line between their neighbours.  Neighbours
    are looked for within a day, then among the first minutes of the site's days, so
    no task gets all minutes of a site.
    """
    minute = F.date_trunc("minute", "event_time")
    known = (readable_views(read_dataset(spark, data_dir, "page_views")).groupBy("site", minute.alias("minute"))
             .agg(F.count(F.lit(1)).alias("records"), F.avg("requests").alias("requests")).withColumn("day", F.to_date("minute")))
    point = F.struct("minute", "requests")
    next_day = (known.groupBy("site", "day").agg(F.min(point).alias("first"))
                .select("site", "day", F.lead("first").over(Window.partitionBy("site").orderBy("day")).alias("next_day")))
    following = F.lead(point).over(Window.partitionBy("site", "day").orderBy("minute"))
    steps = F.coalesce((F.unix_seconds("next.minute") - F.unix_seconds("minute")) / 60, F.lit(1)).cast("int")
    return (known.withColumn("next", following).join(next_day, ["site", "day"])
            .withColumn("next", F.coalesce("next", "next_day")).withColumn("steps", steps)
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
            .select("site", F.timestamp_seconds(F.unix_seconds("minute") + 60 * F.col("i")).alias("minute"),
                    F.when(F.col("i") == 0, F.col("records")).otherwise(0).alias("records"),
                    F.when(F.col("i") == 0, F.col("requests"))
                    .otherwise(F.col("requests") + (F.col("next.requests") - F.col("requests")) * F.col("i") / F.col("steps")).alias("requests")))


MINUTE_SERIES_SQL = """
WITH v AS (
  SELECT site, date_trunc('minute', try_strptime(replace(timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S')) AS minute, requests
  FROM page_views WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') AND requests IS NOT NULL
), k AS (SELECT site, minute, COUNT(*) AS records, AVG(requests) AS requests FROM v WHERE minute IS NOT NULL GROUP BY ALL),
s AS (SELECT site, unnest(generate_series(MIN(minute), MAX(minute), INTERVAL 1 MINUTE)) AS minute FROM k GROUP BY site)
SELECT s.site, s.minute, CASE WHEN a.minute = s.minute THEN a.records ELSE 0 END AS records,
       CASE WHEN a.minute = s.minute THEN a.requests
            ELSE a.requests + (b.requests - a.requests) * (epoch(s.minute) - epoch(a.minute)) / (epoch(b.minute) - epoch(a.minute)) END AS requests
FROM s ASOF JOIN k a ON s.site = a.site AND s.minute >= a.minute ASOF JOIN k b ON s.site = b.site AND s.minute <= b.minute
"""


def land_views(spark: SparkSession, tsv_path: str, parquet_path: str) -> DataFrame:
    """Convert tab-separated page-view files with a header into Parquet, overwriting.

    Under the declared schema a requests field that is empty or not an
    integer becomes NULL; no line is dropped.
    """
    read_delimited(spark, tsv_path, PAGE_VIEW_SCHEMA, sep="\t").write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)

