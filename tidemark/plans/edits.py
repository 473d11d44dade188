"""Wiki edit messages: the three-hop stream and batch views of its tables."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.nested import drop_nested_fields, expand_struct
from tidemark.functions.temporal import as_utc_instant, local_to_utc, utc_to_local
from tidemark.operators.ranking import top_positions
from tidemark.operators.sessions import session_cells, sessions
from tidemark.operators.upsert import enrich_with_dimension
from tidemark.session import work_path
from tidemark.sources.readers import read_dataset, stream_path
from tidemark.streaming import medallion as m
from tidemark.streaming.stored import create_stored, keep_keyed, latest, newest, newest_groups, result_store, store_batch


def messages_path(data_dir: str) -> str:
    """The message files of a data folder, as a path a file stream can watch."""
    return stream_path(data_dir, "edit_messages")


def bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the bronze table: one flattened row per message."""
    return m.to_bronze(read_dataset(spark, data_dir, "edit_messages"))


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the silver table."""
    return m.to_silver(bronze_batch(spark, data_dir))


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream every message into the bronze table, then scan the table."""
    root = root or work_path(spark, "edits")
    m.run_bronze(spark, messages_path(data_dir), f"{root}/bronze", f"{root}/_checkpoints/bronze")
    return spark.read.schema(m.BRONZE_SCHEMA).parquet(f"{root}/bronze")


def silver_refine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream bronze into silver (running bronze first), then scan silver."""
    root = root or work_path(spark, "edits")
    m.run_bronze(spark, messages_path(data_dir), f"{root}/bronze", f"{root}/_checkpoints/bronze")
    m.run_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/_checkpoints/silver")
    return spark.read.schema(m.SILVER_SCHEMA).parquet(f"{root}/silver")


def three_hop(spark: SparkSession, data_dir: str, root: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages -> bronze -> silver -> gold, each an incremental query; returns gold.

    ``max_files_per_trigger`` bounds the micro-batches of every hop when a
    large backlog of files is waiting.
    """
    root = root or work_path(spark, "edits")
    m.run_bronze(spark, messages_path(data_dir), f"{root}/bronze", f"{root}/_checkpoints/bronze",
                 max_files_per_trigger)
    m.run_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/_checkpoints/silver",
                 max_files_per_trigger)
    m.run_gold(spark, f"{root}/silver", f"{root}/gold", f"{root}/_checkpoints/gold",
               max_files_per_trigger)
    return m.read_gold(spark, f"{root}/gold")


def gold_country_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running anonymous article edits per country over the silver stream, persisted as gold."""
    return three_hop(spark, data_dir, root)


def lambda_country_totals(spark: SparkSession, data_dir: str,
                          cutoff: str | _dt.datetime = "2026-03-16 00:00",
                          root: str | None = None) -> DataFrame:
    """Batch count of messages before ``cutoff`` plus a streamed count of the rest.

    Both sides apply the gold filters; the stored streamed totals and the
    batch totals are summed per country and persisted.
    """
    root = root or work_path(spark, "edits_lambda")
    c = F.lit(as_utc_instant(cutoff)).cast("timestamp")
    history = read_dataset(spark, data_dir, "edit_messages").where(F.col("timestamp") < c)
    batch = m.country_counts(m.to_silver(m.to_bronze(history)))
    live = m.stream_messages(spark, messages_path(data_dir)).where(
        F.col("timestamp").isNull() | (F.col("timestamp") >= c))
    # Each cut-off has its own speed view, which a later run continues.
    speed_path = f"{root}/speed-{as_utc_instant(cutoff):%Y%m%dT%H%M%S%f}"
    m.persist_gold(m.country_counts(m.to_silver(m.to_bronze(live))), speed_path, f"{speed_path}-checkpoint").awaitTermination()
    m.sum_totals(batch, m.read_gold(spark, speed_path)).write.mode("overwrite").parquet(f"{root}/serving")
    return spark.read.schema(m.GOLD_SCHEMA).parquet(f"{root}/serving").orderBy(F.col("total").desc(), F.col("countryCode"))


def each_once(messages: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Messages without their copies, which have the same topic, partition and offset, on a table or a stream.

    To tell copies, a stream remembers a small key per message; ``copies_within``
    bounds how long (by the broker's time), if copies never come later than that.
    """
    place = ["topic", "partition", "offset"]
    if copies_within:
        return messages.withWatermark("timestamp", copies_within).dropDuplicatesWithinWatermark(place)
    return messages.dropDuplicates(place)


def dated_page_edits(messages: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Edits with a time, a wiki and a page, each message counted once."""
    return m.to_bronze(each_once(messages, copies_within)).where("timestamp is not null and wikipedia is not null and page is not null")


def page_edits(messages: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Article edits per day, wiki and page, each message counted once, on a table or a stream."""
    edits = dated_page_edits(messages, copies_within).where("namespace = 'article'")
    return edits.groupBy(F.to_date("timestamp").alias("day"), "wikipedia", "page").agg(F.count(F.lit(1)).alias("edits"))


def keep_top_pages(spark: SparkSession, messages: str, table: str, checkpoint: str, k: int = 10, copies_within: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored table of each day's ``k`` most edited pages up to date with all new messages, and read it.

    A second table, ``<table>_counts``, holds the edits of every page.  After each
    batch, only the days in it are ranked again, however long ago they were.
    """
    counts = f"{table}_counts"
    schema = "day date, wikipedia string, page string, edits bigint, position bigint"
    create_stored(spark, table, spark.createDataFrame([], schema).schema)
    store = result_store(table)

    def rank(spark: SparkSession, changed: DataFrame, batch_id: int) -> None:
        days = F.broadcast(changed.select("day").distinct())
        pages = newest(spark, counts, ["day", "wikipedia", "page"]).join(days, "day", "left_semi")
        other = latest(spark, table, before=batch_id).join(days, "day", "left_anti")
        top = top_positions(pages, "day", "edits", k)
        store(other.unionByName(top.select(*other.columns)), batch_id)

    stream = m.stream_messages(spark, messages, max_files_per_trigger=max_files_per_trigger)
    keep_keyed(page_edits(stream, copies_within), counts, checkpoint, after=rank).awaitTermination()
    return latest(spark, table)


def daily_top_pages(spark: SparkSession, data_dir: str, k: int = 10, root: str | None = None) -> DataFrame:
    """The most edited article pages of each day, kept by a stream of the edit messages."""
    root = root or work_path(spark, "top_pages")
    return keep_top_pages(spark, messages_path(data_dir), f"top_pages_{uuid.uuid4().hex[:12]}", f"{root}/checkpoint", k)


def keep_page_sessions(spark: SparkSession, messages: str, table: str, checkpoint: str, pause_seconds: int = 3600,
                       copies_within: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored sessions of page edits up to date with all new messages, and read them.

    A session ends when a page has no edit for longer than the pause.  A second
    table, ``<table>_cells``, holds the edits in a form that can be added to.  After
    each batch, the sessions of the pages in it are made anew, so that late
    edits count and can join two sessions.  A table keeps the pause it began with.
    """
    cells, page = f"{table}_cells", ["wikipedia", "page"]
    schema = "wikipedia string, page string, session_start timestamp, session_end timestamp, edits bigint, users bigint"
    create_stored(spark, table, spark.createDataFrame([], schema).schema)

    def regroup(spark: SparkSession, changed: DataFrame, batch_id: int) -> None:
        known = newest(spark, cells, [*page, "cell", "user"]).join(changed.select(*page).distinct(), page, "left_semi")
        found = sessions(known, page, "user", pause_seconds)
        store_batch(found.withColumnsRenamed({"events": "edits", "members": "users"}), table, batch_id)

    stream = m.stream_messages(spark, messages, max_files_per_trigger=max_files_per_trigger)
    counted = session_cells(dated_page_edits(stream, copies_within), page, "timestamp", "user", pause_seconds)
    keep_keyed(counted, cells, checkpoint, after=regroup).awaitTermination()
    return newest_groups(spark, table, page)


def page_sessions(spark: SparkSession, data_dir: str, pause_seconds: int = 3600, root: str | None = None) -> DataFrame:
    """When each page was edited without a long pause, by how many users, kept by a stream of the edit messages."""
    root = root or work_path(spark, "page_sessions")
    return keep_page_sessions(spark, messages_path(data_dir), f"page_sessions_{uuid.uuid4().hex[:12]}", f"{root}/checkpoint", pause_seconds)


def hop_tables_audit(spark: SparkSession, data_dir: str, root: str | None = None, raw: str = "EditsRaw", refined: str = "WikipediaEdits") -> DataFrame:
    """Compare the streamed bronze and silver tables by their SQL names: rows and time range per wiki.

    Both names are registered before the second hop starts, and show what the streams append from then on.
    """
    root = root or work_path(spark, "edits")
    for _ in range(2):  # the first run makes the folders, and the second takes what came meanwhile
        m.run_bronze(spark, messages_path(data_dir), f"{root}/bronze", f"{root}/_checkpoints/bronze")
        m.register_stream_table(spark, raw, f"{root}/bronze", m.BRONZE_SCHEMA)
        m.run_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/_checkpoints/silver")
        m.register_stream_table(spark, refined, f"{root}/silver", m.SILVER_SCHEMA)
    return spark.sql(" UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, wikipedia, count(*) AS edits, count_if(isAnonymous) AS anonymous, count_if(timestamp IS NULL) AS undated,
               min(timestamp) AS first_edit, max(timestamp) AS last_edit
        FROM {name} GROUP BY wikipedia""" for name in (raw, refined)))


GOLD_SQL = """
SELECT json_extract_string(decode(value), '$.geocoding.countryCode3') AS countryCode,
       COUNT(*) AS total
FROM edit_messages
WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
  AND json_extract_string(decode(value), '$.namespace') = 'article'
  AND json_type(decode(value), '$.isAnonymous') = 'BOOLEAN'
  AND CAST(json_extract(decode(value), '$.isAnonymous') AS BOOLEAN)
  AND json_type(decode(value), '$.geocoding.countryCode3') = 'VARCHAR'
  AND json_extract_string(decode(value), '$.geocoding.countryCode3') <> 'null'
GROUP BY 1
ORDER BY total DESC, countryCode
"""


def arrival_delay(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per wiki: distinct parsed edits, how many reached the broker late, and the largest delay.

    Redelivered messages (same topic, partition and offset) count once.  The
    delay is broker time minus event time in whole seconds; an edit is late
    when it exceeds ``late_seconds``.
    """
    msgs = read_dataset(spark, data_dir, "edit_messages").dropDuplicates(["topic", "partition", "offset"])
    bronze = m.to_bronze(msgs).where(F.col("timestamp").isNotNull())
    delay = F.unix_seconds("kafka_timestamp") - F.unix_seconds(F.date_trunc("second", "timestamp"))
    return bronze.groupBy("wikipedia").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(delay > late_seconds).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


ARRIVAL_DELAY_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") timestamp AS broker_time, decode(value) AS v
  FROM edit_messages
), e AS (
  SELECT json_extract_string(v, '$.wikipedia') AS wikipedia,
         epoch(broker_time)::BIGINT - epoch(date_trunc('second',
           TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ)))::BIGINT AS delay
  FROM m
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL
)
SELECT wikipedia, COUNT(*) AS edits, COUNT(*) FILTER (WHERE delay > 3600) AS late,
       MAX(delay) AS max_delay_seconds
FROM e GROUP BY wikipedia
"""


def _text(path: str) -> str:
    return f"json_extract_string(j, '$.{path}')"


def _typed(path: str, sql_type: str) -> str:
    return f"TRY_CAST(json_extract(j, '$.{path}') AS {sql_type})"


_GEO_FIELDS = ", ".join(
    [f"{f} := {_text('geocoding.' + f)}" for f in ("city", "country", "countryCode2", "countryCode3",
                                                   "stateProvince")]
    + [f"{f} := {_typed('geocoding.' + f, 'DOUBLE')}" for f in ("latitude", "longitude")])

# The bronze table in SQL: one row per message, NULL fields unless the value is one JSON object.
BRONZE_SQL = f"""
WITH m AS (
  SELECT timestamp AS kafka_timestamp,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS j
  FROM edit_messages
)
SELECT kafka_timestamp, {_text('channel')} AS channel, {_text('comment')} AS comment,
       {_typed('delta', 'INTEGER')} AS delta, {_text('flag')} AS flag,
       CASE WHEN json_type(j, '$.geocoding') = 'OBJECT' THEN struct_pack({_GEO_FIELDS}) END AS geocoding,
       {_typed('isAnonymous', 'BOOLEAN')} AS isAnonymous, {_typed('isNewPage', 'BOOLEAN')} AS isNewPage,
       {_typed('isRobot', 'BOOLEAN')} AS isRobot, {_typed('isUnpatrolled', 'BOOLEAN')} AS isUnpatrolled,
       {_text('namespace')} AS namespace, {_text('page')} AS page, {_text('pageURL')} AS pageURL,
       TRY_CAST({_text('timestamp')} AS TIMESTAMPTZ) AS timestamp, {_text('url')} AS url,
       {_text('user')} AS user, {_text('userURL')} AS userURL, {_text('wikipediaURL')} AS wikipediaURL,
       {_text('wikipedia')} AS wikipedia
FROM m
"""

SILVER_SQL = f"""
SELECT wikipedia, isAnonymous, namespace, page, pageURL, geocoding,
       date_trunc('second', timestamp) AS timestamp, user
FROM ({BRONZE_SQL}) AS b
"""

FLATTEN_GEOCODING_SQL = f"""
SELECT page, user, timestamp, geocoding.city AS city, geocoding.country AS country,
       geocoding.countryCode2 AS countryCode2, geocoding.countryCode3 AS countryCode3,
       geocoding.stateProvince AS stateProvince, geocoding.latitude AS latitude,
       geocoding.longitude AS longitude
FROM ({BRONZE_SQL}) AS b
"""

DROP_GEO_COORDINATES_SQL = f"""
SELECT url, CASE WHEN geocoding IS NOT NULL THEN struct_pack(city := geocoding.city,
         country := geocoding.country, countryCode2 := geocoding.countryCode2,
         countryCode3 := geocoding.countryCode3, stateProvince := geocoding.stateProvince) END AS geocoding
FROM ({BRONZE_SQL}) AS b
"""

ENRICH_WITH_COUNTRY_SQL = f"""
SELECT s.page, s.user, s.timestamp, s.namespace, s.isAnonymous, s.geocoding.countryCode3 AS countryCode,
       c.country AS country_name, c.continent
FROM ({SILVER_SQL}) AS s
LEFT JOIN country_codes c ON c.code3 = s.geocoding.countryCode3 AND s.geocoding.countryCode3 <> 'null'
"""

DAILY_TOP_PAGES_SQL = f"""
WITH once AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM edit_messages),
b AS ({BRONZE_SQL.replace("FROM edit_messages", "FROM once")}),
p AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, wikipedia, page, COUNT(*) AS edits FROM b
  WHERE namespace = 'article' AND timestamp IS NOT NULL AND wikipedia IS NOT NULL AND page IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY day ORDER BY edits DESC) AS position FROM p QUALIFY position <= 10
"""

PAGE_SESSIONS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM edit_messages),
b AS ({BRONZE_SQL.replace("FROM edit_messages", "FROM once")}),
e AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY wikipedia, page ORDER BY timestamp) <= INTERVAL 60 MINUTE AS follows
  FROM b WHERE timestamp IS NOT NULL AND wikipedia IS NOT NULL AND page IS NOT NULL
), s AS (
  SELECT *, COUNT(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY wikipedia, page ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS n FROM e
)
SELECT wikipedia, page, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end, COUNT(*) AS edits, COUNT(DISTINCT "user") AS users
FROM s GROUP BY wikipedia, page, n
"""

HOP_TABLES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, wikipedia, COUNT(*) AS edits, COUNT(*) FILTER (isAnonymous) AS anonymous,
       COUNT(*) FILTER (timestamp IS NULL) AS undated, MIN(timestamp) AS first_edit, MAX(timestamp) AS last_edit
FROM ({sql}) AS t GROUP BY wikipedia""" for name, sql in (("EditsRaw", BRONZE_SQL), ("WikipediaEdits", SILVER_SQL)))

LOCAL_TIME_SQL = f"""
SELECT page, timestamp AS utc_time, timezone('Europe/Warsaw', timestamp) AS local_time,
       timezone('Europe/Warsaw', timezone('Europe/Warsaw', timestamp)) AS back_to_utc
FROM ({SILVER_SQL}) AS s
"""


def enrich_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver edits with the country name and continent of their country code."""
    code = F.col("geocoding.countryCode3")
    silver = silver_batch(spark, data_dir).select(
        "page", "user", "timestamp", "namespace", "isAnonymous", code.alias("countryCode"),
        # The text 'null' marks a missing code and never matches a country.
        F.when(code != "null", code).alias("__code"))
    return enrich_with_dimension(silver, read_dataset(spark, data_dir, "country_codes"),
                                 "__code", "code3", ["country", "continent"],
                                 names={"country": "country_name"}).drop("__code")


def flatten_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze edits with the geocoding fields promoted to columns."""
    bronze = bronze_batch(spark, data_dir).select("page", "user", "timestamp", "geocoding")
    return expand_struct(bronze, "geocoding")


def drop_geo_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze geocoding without latitude and longitude."""
    return bronze_batch(spark, data_dir).select(
        "url", drop_nested_fields("geocoding", "latitude", "longitude").alias("geocoding"))


def local_time(spark: SparkSession, data_dir: str, zone: str = "Europe/Warsaw") -> DataFrame:
    """Each edit's UTC time as wall-clock time in ``zone``, and back to UTC."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    silver = silver_batch(spark, data_dir)
    local = utc_to_local("timestamp", zone, session_zone)
    return silver.select("page", F.col("timestamp").alias("utc_time"), local.alias("local_time"),
                         local_to_utc(local, zone, session_zone).alias("back_to_utc"))


def bronze_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of bronze rows for inspection; stops reading once it has ``n``."""
    return bronze_batch(spark, data_dir).select("kafka_timestamp", "page", "user").limit(n)
