"""Batch readers.

All CSV readers follow RFC 4180 quoting (a doubled quote inside quotes is one
quote) and treat every line as one record.  A declared schema is preferred:
inference costs an extra pass over the input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"

# Options shared by every CSV read: RFC 4180 quoting, header on.
CSV_BASE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false"}


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """CSV with a header and inferred column types (costs one extra pass)."""
    return (spark.read.options(**CSV_BASE_OPTIONS).option("inferSchema", "true")
            .options(**options).csv(path))


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                   **options) -> DataFrame:
    """CSV with a declared schema bound by position; a field that does not fit its type is NULL."""
    return (spark.read.options(**CSV_BASE_OPTIONS).options(**options)
            .schema(_schema(schema)).csv(path))


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                   sep: str = "\t", **options) -> DataFrame:
    """Delimited text such as TSV with a header, under a declared schema."""
    return read_csv_typed(spark, path, schema, sep=sep, **options)


def with_corrupt_column(schema: StructType | str, name: str = CORRUPT_COLUMN) -> StructType:
    """The schema plus a string column that receives the raw text of malformed lines."""
    s = _schema(schema)
    return StructType(list(s.fields) + [StructField(name, StringType(), True)])


# With CSV column pruning, a query reading some columns never sees a malformed
# line's extra or missing fields, so the mode would let it through.  Parsing
# every column makes the mode hold for every query.
_EVERY_COLUMN = {"columnPruning": "false"}


def _parsed_lines(spark: SparkSession, path: str | Sequence[str], schema: StructType | str, corrupt_column: str, **options) -> DataFrame:
    """Lines with any text: typed, or with their raw text in ``corrupt_column``."""
    return read_csv_typed(spark, path, with_corrupt_column(schema, corrupt_column),
                          mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt_column, **_EVERY_COLUMN, **options)


def _blank_lines(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """(``value``): lines of nothing but blanks, which Spark's CSV reader passes over as if they were empty."""
    return spark.read.options(**options).text(path).where(F.col("value").rlike(r"^[\x00-\x20]+\z"))


def read_csv_permissive(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                        corrupt_column: str = CORRUPT_COLUMN, **options) -> DataFrame:
    """Keep malformed lines as rows; their raw text lands in ``corrupt_column``.

    A line is malformed when its field count differs from the schema or a
    value does not fit its type; a line of blanks is as well, and an empty one is
    no record.  Spark only detects malformed lines in the columns a query
    parses, so this scan always parses every column.  A query may not select the
    corrupt column alone from the raw files; save or cache the parsed rows first.
    """
    parsed = _parsed_lines(spark, path, schema, corrupt_column, **options)
    blank = _blank_lines(spark, path, **options).withColumnRenamed("value", corrupt_column)
    return parsed.unionByName(blank, allowMissingColumns=True)


def read_csv_drop_malformed(spark: SparkSession, path: str | Sequence[str],
                            schema: StructType | str, **options) -> DataFrame:
    """Silently drop malformed lines, whatever columns a later query selects.

    Spark's own drop mode skips the check for columns a query does not read
    (a ``count()`` reads none), so the lines are read permissively and the
    malformed ones filtered out.  The filter also refers to every column
    through a test that always holds (a 64-bit hash is at least the smallest
    64-bit value), which keeps all columns parsed.
    """
    s = _schema(schema)
    raw = _parsed_lines(spark, path, s, CORRUPT_COLUMN, **options)
    every_column = F.xxhash64(*[F.col(c) for c in s.fieldNames()]) >= F.lit(-(2 ** 63))
    return raw.where(F.col(CORRUPT_COLUMN).isNull() & every_column).select(*s.fieldNames())


def read_csv_failfast(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                      **options) -> DataFrame:
    """Fail the job at the first malformed line (when the data is read); a line of blanks is one."""
    parsed = read_csv_typed(spark, path, schema, mode="FAILFAST", **_EVERY_COLUMN, **options)
    refused = _blank_lines(spark, path, **options).where(F.raise_error(F.lit("malformed line: it holds nothing but blanks")).isNull())
    return parsed.unionByName(refused.drop("value"), allowMissingColumns=True)


def validate_fully(df: DataFrame) -> DataFrame:
    """Parse every column of ``df`` once, discarding the rows, and return ``df``.

    With a fail-fast reader this raises before anything is written.
    """
    df.write.format("noop").mode("overwrite").save()
    return df


def quarantine_bad_records(spark: SparkSession, path: str | Sequence[str],
                           schema: StructType | str, bad_path: str, file_name: Column | None = None,
                           **options) -> DataFrame:
    """Write rejected lines with their file to ``bad_path`` and return the good rows.

    ``file_name`` names the source file, by default the last part of its path.
    Good rows are read from the source again, so only rejected lines are copied.
    """
    s = _schema(schema)
    name = F.col("_metadata.file_name") if file_name is None else file_name
    every_column = F.xxhash64(*[F.col(c) for c in s.fieldNames()]) >= F.lit(-(2 ** 63))
    (_parsed_lines(spark, path, s, CORRUPT_COLUMN, **options)
     .where(F.col(CORRUPT_COLUMN).isNotNull() & every_column)
     .select(name.alias("file_name"), F.col(CORRUPT_COLUMN).alias("line"))
     .unionAll(_blank_lines(spark, path, **options).select(name, "value"))
     .write.mode("errorifexists").parquet(f"{bad_path.rstrip('/')}/rejected"))
    return read_csv_drop_malformed(spark, path, s, **options)


def read_json_multiline(spark: SparkSession, path: str | Sequence[str],
                        schema: StructType | str | None = None, **options) -> DataFrame:
    """Whole-file JSON documents (one object, or an array of them, per file).

    Such files cannot be split, so each file is read by one task; keep files
    of moderate size.
    """
    reader = spark.read.option("multiLine", "true").options(**options)
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str],
                 schema: StructType | str | None = None) -> DataFrame:
    """Columnar scan; filters and column selections reach the file reader."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A stored table by catalog name, by SQL query text, or by path (containing ``/``)."""
    if re.match(r"\s*(SELECT|WITH)\s", name_or_path, re.IGNORECASE):
        return spark.sql(name_or_path)
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str) -> DataFrame:
    """A literal relation with named, typed columns."""
    return spark.createDataFrame(list(rows), _schema(schema))


def read_dataset(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a folder holding ``<table>.parquet`` files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stream_path(data_dir: str, table: str) -> str:
    """One table of such a folder, as a path that a file stream can watch.

    A file stream wants a folder or a pattern; this one matches the table's own name only.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"
