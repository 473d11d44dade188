"""Relational databases over JDBC.

Credentials always come from the caller.  Reads of whole tables can be split
into parallel range reads on a numeric column; a pushed-down query runs as
one read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """Run ``query`` inside the database and return its result as a DataFrame."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 8, **options) -> DataFrame:
    """Read one table; with ``partition_column`` it is read as parallel range scans.

    The bounds come from one small ``min``/``max`` query in the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partition_column is None:
        return reader.load()
    bounds = read_jdbc_query(
        spark, url,
        f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
        **options,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
            .option("numPartitions", str(num_partitions)).load())


# Catalog query listing the tables and views of one schema, for databases
# with an information schema.
INFORMATION_SCHEMA_TABLES = (
    "SELECT table_name AS table_name FROM information_schema.tables "
    "WHERE table_schema = '{schema}' AND table_type IN ('BASE TABLE', 'VIEW')"
)


def mirror_jdbc_schema(spark: SparkSession, url: str, schema: str,
                       catalog_query: str = INFORMATION_SCHEMA_TABLES,
                       target_database: str | None = None, **options) -> DataFrame:
    """Copy every table and view of one remote schema into managed tables.

    The names come from the database catalog; each object is copied unchanged
    into a table of the same name in lower case, overwriting an earlier
    copy.  Only the list of names reaches the driver.  Returns one row per
    copied object with its row count.
    """
    names = [r[0] for r in read_jdbc_query(
        spark, url, catalog_query.format(schema=schema), **options).collect()]
    copied = []
    for name in names:
        target = name.lower() if target_database is None else f"{target_database}.{name.lower()}"
        src = read_jdbc_table(spark, url, f'{schema}."{name}"', **options)
        src.write.mode("overwrite").saveAsTable(target)
        copied.append((name.lower(), target))
    if not copied:
        return spark.createDataFrame([], "table_name string, rows bigint")
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n, t in copied]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
