"""Projection, renaming, casting, schema binding and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.text import pascal_case


def project(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Column subset, aliases, or ``"*"`` plus new expressions."""
    return df.select(*cols)


def project_sql(df: DataFrame, *exprs: str) -> DataFrame:
    """Projection from SQL fragments such as ``"split(name, ' ')[0] AS first"``."""
    return df.selectExpr(*exprs)


def set_columns(df: DataFrame, mapping: Mapping[str, Column | object]) -> DataFrame:
    """Add or overwrite columns in one projection; plain values become literals."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in mapping.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; an unknown name is an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def rename_pascal_case(df: DataFrame) -> DataFrame:
    """``snake_case`` -> ``PascalCase`` for every column, keeping order and values."""
    return df.toDF(*[pascal_case(c) for c in df.columns])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; an unknown name is an error, so a typo cannot pass silently."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = True) -> DataFrame:
    """Cast columns to new types; with ``safe`` a value that does not fit becomes NULL."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t))
                           for c, t in types.items()})


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Bind columns by name to a record type, casting each; a missing column is an error."""
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in s.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks record fields: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in s.fields])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Point lookup ``col = value``; pushed down to the file scan."""
    return df.where(F.col(col) == F.lit(value))


def filter_all(df: DataFrame, *predicates: Column | str) -> DataFrame:
    """Conjunction of predicates given as columns or SQL text; NULL rejects a row."""
    for p in predicates:
        df = df.where(p)
    return df


def filter_above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``threshold`` (NULL excluded)."""
    return df.where(F.col(col) > F.lit(threshold))


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` naming any column the DataFrame lacks."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}; available: {df.columns}")


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns, failing on any that do not exist."""
    require_columns(df, *names)
    return df.select(*names)
