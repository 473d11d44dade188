"""Aggregations.

Each is one ``groupBy``/``agg`` (or a global ``agg``), which Spark plans as a
partial aggregate in every task, a shuffle of the partial results, and a
final aggregate.  Hot keys are therefore pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.operators.columns import require_columns


def count_rows(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """One row with the (optionally filtered) row count as ``rows``."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias("rows"))


def summarize(df: DataFrame, cols: Sequence[str], stats: Sequence[str] = ("sum", "avg", "min"),
              as_double: bool = True) -> DataFrame:
    """Whole-table statistics of several columns in a single pass.

    Output columns are ``<stat>_<column>``.  Sums and averages of decimals
    are exact before the optional conversion to double.
    """
    fns = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
    aggs = []
    for c in cols:
        for s in stats:
            e = fns[s](F.col(c))
            aggs.append((e.cast("double") if as_double else e).alias(f"{s}_{c}"))
    return df.agg(*aggs)


def column_max(df: DataFrame, col: str) -> DataFrame:
    """``(column_name, max_value)``; refuses a missing or non-numeric column."""
    require_columns(df, col)
    if not isinstance(df.schema[col].dataType, NumericType):
        raise TypeError(f"column {col!r} is {df.schema[col].dataType.simpleString()}, not numeric")
    return df.agg(F.max(col).alias("max_value")).select(F.lit(col).alias("column_name"), "max_value")


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per key combination as ``count``; NULL is a group of its own."""
    return df.groupBy(*keys).count()


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Group by ``keys`` and compute aliased aggregate expressions."""
    return df.groupBy(*keys).agg(*aggs)


def aggregate_by_spec(df: DataFrame, keys: Sequence[str], spec: Mapping[str, str],
                      names: Mapping[str, str] | None = None) -> DataFrame:
    """Aggregates given as ``{column: function}``, e.g. ``{"ListPrice": "avg"}``.

    Results are named ``names[column]`` or ``<function>(<column>)`` and put
    in the order of ``spec``.
    """
    out = df.groupBy(*keys).agg(dict(spec))
    cols = [F.col(f"{fn}({c})").alias((names or {}).get(c, f"{fn}({c})")) for c, fn in spec.items()]
    return out.select(*keys, *cols)


def sum_numeric_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum every numeric non-key column per key, named ``sum(<column>)``."""
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in keys]
    return df.groupBy(*keys).sum(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats; NULL equals NULL."""
    return df.distinct()


def first_token_counts(df: DataFrame, col: str, sep: str = " ",
                       name: str = "firstName") -> DataFrame:
    """Count rows by the text before the first ``sep``, most common first."""
    token = F.substring_index(F.col(col), sep, 1)
    return (df.select(token.alias(name)).groupBy(name).count()
            .orderBy(F.col("count").desc(), F.col(name).asc_nulls_first()))


def collect_sorted(df: DataFrame, keys: Sequence[str], value: Column | str, name: str) -> DataFrame:
    """Per key, the list of ``value`` in ascending order with repeats kept."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(v)).alias(name))


def fold_sum(c: Column | str, zero: float = 0.0) -> Column:
    """Left fold of an array by addition, starting from ``zero``."""
    arr = F.col(c) if isinstance(c, str) else c
    return F.aggregate(arr, F.lit(zero).cast("double"), lambda acc, x: acc + x)


def collect_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    name: str) -> DataFrame:
    """Per key, ``value`` listed in ascending ``order`` (ties by the value itself)."""
    entry = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                     F.col(value).alias("_v"))
    return (df.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
            .select(*keys, F.transform("_entries", lambda e: e["_v"]).alias(name)))
