"""Tables that a stream keeps up to date, batch by batch.

A stored table is a managed table partitioned by ``batch``.  The number of a
micro-batch comes from the stream's checkpoint, and a batch that is delivered
again after a failure has the same number: it replaces its own partition, so
nothing is lost or counted twice.  A partition appears in the catalog once it is
whole, so readers find the state after some complete batch at any time.

There are two kinds.  A *keyed* table gets the new rows of changed keys only;
``newest`` reads the last row of each key, and ``newest_groups`` the last rows,
where a key has several.  A *whole* table gets a full result
each time; ``latest`` reads the last one.  One table belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.session import ensure_checkpoint_dir

BATCH = "batch"
#: Earlier results that a whole table keeps for readers that are still busy with them.
KEEP = 2


def create_stored(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create the stored table unless it exists, so that it can be read before the first batch."""
    if not spark.catalog.tableExists(table):
        (spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("bigint"))
         .write.partitionBy(BATCH).mode("ignore").saveAsTable(table))


def batches(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the stored batches (partition metadata only)."""
    return sorted(int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def store_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store ``rows`` as batch ``batch_id``, in place of what an earlier attempt left."""
    spark = rows.sparkSession
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != BATCH)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH} = {int(batch_id)}) SELECT {columns} FROM {{rows}}", rows=rows)


def newest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The last stored row of each key of a keyed table."""
    df = spark.table(table)
    others = [c for c in df.columns if c not in keys and c != BATCH]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("__last"))
    return last.select(*[f"__last.{c}" if c in others else c for c in df.columns if c != BATCH])


def newest_groups(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """All rows of each key in the last batch that has any of it; keys are not NULL."""
    df = spark.table(table)
    return df.join(df.groupBy(*keys).agg(F.max(BATCH).alias(BATCH)), [*keys, BATCH], "left_semi").drop(BATCH)


def latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The last stored result of a whole table, or the last one before a batch; no rows before the first."""
    last = max((b for b in batches(spark, table) if before is None or b < before), default=-1)
    return spark.table(table).where(F.col(BATCH) == last).drop(BATCH)


def keep_keyed(changes: DataFrame, table: str, checkpoint: str, after: Callable[[SparkSession, DataFrame, int], None] | None = None,
               trigger_once: bool = True) -> StreamingQuery:
    """Keep a keyed table of a stateful aggregate; ``changes`` holds the new totals of changed keys.

    ``after`` is called with each stored batch, to derive other tables from it;
    as the batch itself, it can be called again with the same number.
    """
    create_stored(changes.sparkSession, table, changes.schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, table, batch_id)
        if after:
            spark = batch.sparkSession
            after(spark, spark.table(table).where(F.col(BATCH) == batch_id).drop(BATCH), batch_id)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def result_store(table: str) -> Callable[[DataFrame, int], None]:
    """A function that stores results in a whole table, and drops those of its own that are no longer of use.

    A result may be made from an earlier one in the same table.
    """
    written: list[int] = []

    def store(result: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(result.sparkSession)
        store_batch(result.checkpoint(), table, batch_id)  # Spark does not write to a table that it still reads
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 1 + KEEP:
            result.sparkSession.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({BATCH} = {written.pop(0)})")

    return store
