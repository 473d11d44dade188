"""NULL profiling, cleaning and validation.

Profiles are single aggregates: one pass over the data produces every
column's counts, with partial aggregation before the one-row shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.text import matches_fully
from tidemark.operators.columns import require_columns

# An unsigned decimal: digits, optionally a point and more digits.
UNSIGNED_DECIMAL = r"[0-9]+(\.[0-9]+)?"


def _null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def null_counts(df: DataFrame) -> DataFrame:
    """One row with each column's NULL count, same names and order.

    Empty strings and NaN are values, not NULL.
    """
    return df.agg(*[_null_count(c).alias(c) for c in df.columns])


def null_counts_long(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, null_count)``, one row per column."""
    wide = null_counts(df)
    return (wide.unpivot([], df.columns, "column_name", "null_count")
            .select(F.lit(table_name).alias("table_name"), "column_name", "null_count"))


def null_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of several tables as one long table."""
    parts = [null_counts_long(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nulls_per_row(df: DataFrame, col: str = "null_cells") -> DataFrame:
    """Add the number of NULL cells of each row."""
    total = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return df.withColumn(col, total)


def count_nulls_in(df: DataFrame, col: str) -> DataFrame:
    """``(column_name, null_count)`` for one column; an unknown column is an error."""
    require_columns(df, col)
    return df.agg(_null_count(col).alias("null_count")).select(
        F.lit(col).alias("column_name"), "null_count")


def fill_nulls(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs; a text value only fills text columns, a number only numeric ones.

    ``value`` may also be a ``{column: value}`` mapping.
    """
    if isinstance(value, Mapping):
        return df.na.fill(dict(value))
    return df.na.fill(value, subset=list(cols) if cols else None)


def drop_null_rows(df: DataFrame, how: str = "any", cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any (or all) of the columns."""
    return df.na.drop(how=how, subset=list(cols) if cols else None)


def replace_values(df: DataFrame, mapping: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace exact values per column: ``{column: {old: new}}``; others stay as they are."""
    require_columns(df, *mapping)
    for col, table in mapping.items():
        df = df.na.replace(dict(table), subset=[col])
    return df


def _string_columns(df: DataFrame, cols: Sequence[str]) -> None:
    require_columns(df, *cols)
    bad = [c for c in cols if not isinstance(df.schema[c].dataType, StringType)]
    if bad:
        raise TypeError(f"not text columns: {bad}")


def _per_column(df: DataFrame, cols: Sequence[str], counts: Mapping[str, callable]) -> DataFrame:
    aggs = [fn(c).alias(f"{i}__{name}") for i, c in enumerate(cols) for name, fn in counts.items()]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"{i}__{name}").alias(name) for name in counts])
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def validate_numeric(df: DataFrame, cols: Sequence[str], pattern: str = UNSIGNED_DECIMAL) -> DataFrame:
    """Per column: values that are unsigned decimals, other values, and NULLs."""
    _string_columns(df, cols)
    return _per_column(df, cols, {
        "numeric": lambda c: F.count_if(matches_fully(c, pattern)),
        "non_numeric": lambda c: F.count_if(~matches_fully(c, pattern)),
        "nulls": lambda c: F.count_if(F.col(c).isNull()),
    })


def validate_non_empty(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: zero-length strings, NULLs and other values (a blank is filled)."""
    _string_columns(df, cols)
    return _per_column(df, cols, {
        "empty": lambda c: F.count_if(F.length(c) == 0),
        "nulls": lambda c: F.count_if(F.col(c).isNull()),
        "filled": lambda c: F.count_if(F.length(c) > 0),
    })
