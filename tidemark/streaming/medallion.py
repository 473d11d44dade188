"""Bronze, silver and gold hops for a stream of wiki edit messages.

Each transform accepts a batch or a streaming DataFrame, so the stream and
its batch form share one definition.  Each hop runs as its own incremental
query with its own checkpoint and is coupled to the next only through a
stored table; stopping and restarting a hop resumes where its checkpoint
left off, without losing or repeating input.

* bronze: every message, its JSON payload flattened, broker time kept;
* silver: eight columns, event time cut to whole seconds;
* gold:   running count of anonymous article edits per country code.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

from tidemark.functions.nested import parse_json_column
from tidemark.functions.temporal import normalize_event_time

GEOCODING = StructType([
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("countryCode2", StringType()),
    StructField("countryCode3", StringType()),
    StructField("stateProvince", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

# The declared schema of one edit event (the message payload).
EDIT_SCHEMA = StructType([
    StructField("channel", StringType()),
    StructField("comment", StringType()),
    StructField("delta", IntegerType()),
    StructField("flag", StringType()),
    StructField("geocoding", GEOCODING),
    StructField("isAnonymous", BooleanType()),
    StructField("isNewPage", BooleanType()),
    StructField("isRobot", BooleanType()),
    StructField("isUnpatrolled", BooleanType()),
    StructField("namespace", StringType()),
    StructField("page", StringType()),
    StructField("pageURL", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("url", StringType()),
    StructField("user", StringType()),
    StructField("userURL", StringType()),
    StructField("wikipediaURL", StringType()),
    StructField("wikipedia", StringType()),
])

# Columns of a message as delivered by a broker.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

BRONZE_SCHEMA = StructType([StructField("kafka_timestamp", TimestampType())] + list(EDIT_SCHEMA.fields))

SILVER_COLUMNS = ["wikipedia", "isAnonymous", "namespace", "page", "pageURL", "geocoding",
                  "timestamp", "user"]
SILVER_SCHEMA = StructType([BRONZE_SCHEMA[c] for c in SILVER_COLUMNS])

GOLD_SCHEMA = StructType([StructField("countryCode", StringType()),
                          StructField("total", LongType())])

# Malformed payloads give NULL fields instead of failing the stream.
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def stream_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Messages (binary ``value``, broker ``timestamp``) as a stream.

    Here the broker is a folder of message files; a Kafka source has the
    same columns and plugs in with ``fmt='kafka'`` and its options, without a path.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path) if path else reader.load()


def to_bronze(messages: DataFrame) -> DataFrame:
    """Flatten each message's JSON payload and keep the broker time; no row is dropped."""
    edit = parse_json_column(messages["value"], EDIT_SCHEMA, JSON_OPTIONS)
    return messages.select(messages["timestamp"].alias("kafka_timestamp"), F.inline_outer(F.array(edit)))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Eight columns kept; event time truncated to the whole second."""
    return bronze.select(*[normalize_event_time("timestamp").alias("timestamp") if c == "timestamp"
                           else F.col(c) for c in SILVER_COLUMNS])


def anonymous_article_edits(silver: DataFrame) -> DataFrame:
    """Anonymous edits of articles with a usable country code (not NULL, not the text 'null')."""
    code = F.col("geocoding.countryCode3")
    return (silver.where(F.col("namespace") == "article")
            .where(F.col("isAnonymous"))
            .where(code.isNotNull() & (code != "null"))
            .select(code.alias("countryCode")))


def country_counts(silver: DataFrame) -> DataFrame:
    """Edits per country code (unordered), a stateful aggregate on a stream."""
    return (anonymous_article_edits(silver).groupBy("countryCode")
            .agg(F.count(F.lit(1)).alias("total")))


def to_gold(silver: DataFrame) -> DataFrame:
    """Country totals, largest first (batch form)."""
    return country_counts(silver).orderBy(F.col("total").desc(), F.col("countryCode"))


def combine_batch_and_stream(parts: list[DataFrame], keys: list[str], value: str) -> DataFrame:
    """Sum partial aggregates per key, e.g. a batch view and a streamed speed view (Lambda design)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def sum_totals(*parts: DataFrame) -> DataFrame:
    """Add partial country totals (e.g. a batch and a streamed count), largest first."""
    return (combine_batch_and_stream(list(parts), ["countryCode"], "total")
            .orderBy(F.col("total").desc(), F.col("countryCode")))


def append_stream(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with its own checkpoint.

    The file sink's log makes the table consistent for readers while the
    stream runs, and makes restarts exactly-once.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one hop's stored output incrementally as the next hop's input."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


#: The stored totals take turns between so many places, so that readers always find a whole one.
_SLOTS = 4


def _persist_totals(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole result, in one small file.  It takes the place of
        # an old one, while readers use the newest; a replayed batch replaces its own.
        (batch.orderBy(F.col("total").desc(), F.col("countryCode")).withColumn("batch", F.lit(batch_id).cast("long"))
         .coalesce(1).write.mode("overwrite").parquet(f"{path}/slot={batch_id % _SLOTS}"))
    return write


def persist_gold(counts: DataFrame, path: str, checkpoint: str, trigger_once: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Keep the running counts in state and store the full result after every update."""
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_persist_totals(path)))
    if name:
        writer = writer.queryName(name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_bronze(spark: SparkSession, messages_path: str, bronze_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """One incremental run of the bronze hop over all messages not yet processed."""
    q = append_stream(to_bronze(stream_messages(spark, messages_path,
                                                max_files_per_trigger=max_files_per_trigger)),
                      bronze_path, checkpoint)
    q.awaitTermination()


def run_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """One incremental run of the silver hop over new bronze files."""
    q = append_stream(to_silver(stream_table(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger)), silver_path, checkpoint)
    q.awaitTermination()


def run_gold(spark: SparkSession, silver_path: str, gold_path: str, checkpoint: str,
             max_files_per_trigger: int | None = None) -> None:
    """One incremental run of the gold hop; counts resume from the checkpointed state."""
    q = persist_gold(country_counts(stream_table(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger)),
                     gold_path, checkpoint)
    q.awaitTermination()


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored gold table, largest total first; it can be read while it is updated."""
    schema = StructType([*GOLD_SCHEMA.fields, StructField("batch", LongType()), StructField("slot", IntegerType())])
    # An old place may be written anew while the newest total is looked for.
    stored = spark.read.schema(schema).option("ignoreMissingFiles", "true").parquet(gold_path)
    newest = stored.agg(F.max("batch")).first()[0] or 0
    return (stored.where((F.col("slot") == newest % _SLOTS) & (F.col("batch") == newest)).select(*GOLD_SCHEMA.names)
            .orderBy(F.col("total").desc(), F.col("countryCode")))


def register_stream_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Make the folder that a stream appends to a SQL table.

    Each query on the name reads what the stream has stored by then, also while it
    runs.  Before the first batch there is no file yet: the name then stands for
    an empty table, until it is registered again.
    """
    if any(c in path for c in "`\\"):
        raise ValueError(f"cannot register {path!r}")
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        ddl = schema.simpleString().replace("'", "")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT r.* FROM (SELECT from_json(CAST(NULL AS STRING), 'r {ddl}').r AS r) WHERE false")


def country_code(c: Column | str = "geocoding") -> Column:
    """The three-letter country code inside a geocoding struct."""
    return (F.col(c) if isinstance(c, str) else c).getField("countryCode3")
