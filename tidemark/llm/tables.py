"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it as read from there.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and a second use of the rows sees the same ones.
    """
    return _written(df, work_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`saved`, for a table that is removed when the block ends; save what is made from it before."""
    spark = df.sparkSession
    path = work_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: A column name that input tables are not expected to have.
ROW_KEY = "__row_key"


def row_key(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart by id and text, also where ids repeat or are NULL; never NULL itself."""
    return F.concat_ws(":", F.coalesce(documents[doc_id].cast("string"), F.lit("null")),
                       F.hex(F.xxhash64(documents[text])), F.coalesce(F.length(documents[text]), F.lit(-1)))
