"""Key-based upserts, corrections and dimension joins.

The merge follows SQL ``MERGE`` semantics on plain DataFrames:

* a source row matches the target rows with the same non-NULL key;
* one source row updates every target row of its key;
* a key matched by two or more source rows is ambiguous: those source rows
  are not applied and are returned apart (or the merge raises);
* source rows that match nothing are inserted whole, NULL keys included.

Plan shape: the source is aggregated per key (its size is bounded by the
change set, not the table), the target is scanned once and joined to the
per-key changes.  The change side is broadcast only after a row-count check;
beyond the bound the join is a shuffle join that adaptive execution can
split on skewed keys.  The result is a new DataFrame: the caller writes it to
a new location or snapshot, since Spark cannot overwrite a table it reads.
One writer at a time is assumed; this is not an atomic table format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small, ensure_checkpoint_dir, is_small

# Largest change set (rows) that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


@dataclass
class MergeResult:
    """Outputs of a merge: the merged rows, rejected source rows and conflicting keys."""

    merged: DataFrame
    rejected: DataFrame
    conflicts: DataFrame


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _all_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def conform_source(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source columns in target order and target types."""
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def _update_matched(target: DataFrame, changes: DataFrame, keys: list[str],
                    update_cols: Sequence[str], max_broadcast_rows: int, small: bool | None = None) -> DataFrame:
    """Target rows with ``update_cols`` replaced where ``changes`` (one row per key) matches.

    A marker column tells a match apart from an update to NULL.
    """
    renamed = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in update_cols],
                             F.lit(True).alias("__matched"))
    if small is None:
        small = is_small(changes, max_broadcast_rows)
    if not small:
        # Shuffle join: keep NULL keys out of it so they cannot pile up in one task.
        present = _all_present(keys)
        joined = target.where(present).join(renamed, keys, "left")
        passthrough = target.where(~present).select(
            *target.columns, *[F.lit(None).alias(f"__new_{c}") for c in update_cols],
            F.lit(None).cast("boolean").alias("__matched"))
        joined = joined.unionByName(passthrough)
    else:
        joined = target.join(F.broadcast(renamed), keys, "left")
    return joined.select(*[
        F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
        if c in update_cols else F.col(c)
        for c in target.columns
    ])


def merge(target: DataFrame, source: DataFrame, on: str | Sequence[str],
          update_cols: Sequence[str], max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
          checkpoint: bool = True) -> MergeResult:
    """Upsert ``source`` into ``target`` on ``on`` (see the module docstring).

    ``conflicts`` lists each ambiguous key with ``source_rows`` and
    ``target_rows``; ``rejected`` holds the source rows of those keys.
    """
    keys = _keys(on)
    src = conform_source(source, target)
    present = _all_present(keys)
    if checkpoint:
        ensure_checkpoint_dir(target.sparkSession)
    per_key = (src.where(present).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("__n_src"),
                    *[F.first(c).alias(c) for c in update_cols]))
    if checkpoint:
        per_key = per_key.checkpoint(eager=True)
    # Only the target's key column is scanned here, and only keys that occur
    # in the source survive the semi join before the count.
    small = is_small(per_key, max_broadcast_rows)  # holds for every part of it below as well
    side = F.broadcast if small else lambda df: df
    source_keys = side(per_key.select(*keys))
    target_counts = (target.where(present).select(*keys)
                     .join(source_keys, keys, "left_semi")
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("__n_tgt")))
    stats = per_key.join(target_counts, keys, "inner")
    if checkpoint:
        # Bounded by the source's keys; reused by every output below.
        stats = stats.checkpoint(eager=True)
    conflicts = stats.where(F.col("__n_src") >= 2).select(
        *keys, F.col("__n_src").alias("source_rows"), F.col("__n_tgt").alias("target_rows"))
    applied = stats.where(F.col("__n_src") == 1).select(*keys, *update_cols)
    updated = _update_matched(target, applied, keys, update_cols, max_broadcast_rows, small)
    # A NULL key matches nothing, so such rows skip the join and cannot pile up in one task.
    inserted = src.where(present).join(side(stats.select(*keys)), keys, "left_anti").unionByName(src.where(~present))
    rejected = src.join(conflicts.select(*keys), keys, "left_semi")
    return MergeResult(updated.unionByName(inserted), rejected, conflicts)


def upsert(target: DataFrame, source: DataFrame, on: str | Sequence[str],
           update_cols: Sequence[str], on_conflict: str = "raise",
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Merged rows; ``on_conflict='raise'`` fails on an ambiguous key, ``'reject'`` skips it."""
    result = merge(target, source, on, update_cols, max_broadcast_rows)
    if on_conflict == "raise":
        bad = result.conflicts.limit(5).collect()
        if bad:
            raise ValueError(f"ambiguous merge: several source rows match keys {bad}")
    elif on_conflict != "reject":
        raise ValueError("on_conflict must be 'raise' or 'reject'")
    return result.merged


def upsert_conflicts(target: DataFrame, source: DataFrame, on: str | Sequence[str],
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keys present in the target and in two or more source rows, with both counts."""
    keys = _keys(on)
    present = _all_present(keys)
    per_key = (source.where(present).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("source_rows"))
               .where(F.col("source_rows") >= 2))
    small = broadcast_if_small(per_key.select(*keys), max_broadcast_rows)
    target_counts = (target.where(present).select(*keys).join(small, keys, "left_semi")
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows")))
    return per_key.join(target_counts, keys, "inner").select(*keys, "source_rows", "target_rows")


def apply_correction(target: DataFrame, where: Column | str, assignments: Mapping[str, Column | object],
                     on: str | Sequence[str],
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Derive a change set from the target itself and merge it back on ``on``.

    The change set is the target rows selected by ``where`` with
    ``assignments`` applied, reduced to distinct key and assigned values.
    Every target row sharing a changed key takes the assigned values, so the
    key decides the reach of the correction.  Two different assignments for
    one key are ambiguous and raise.
    """
    keys = _keys(on)
    cols = list(assignments)
    values = {k: v if isinstance(v, Column) else F.lit(v) for k, v in assignments.items()}
    changes = (target.where(where).withColumns(values)
               .select(*keys, *cols).where(_all_present(keys)).distinct())
    dup = changes.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError(f"ambiguous correction: several assignments for keys {dup}")
    return _update_matched(target, changes, keys, cols, max_broadcast_rows)


def enrich_with_dimension(facts: DataFrame, dim: DataFrame, fact_key: Column | str, dim_key: str,
                          cols: Sequence[str], max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                          names: Mapping[str, str] | None = None) -> DataFrame:
    """Left-join a dimension so each fact row carries ``cols`` of its key's dimension row.

    Works on batch and streaming facts.  Keys are compared exactly; a NULL
    or unmatched key gives NULL attributes and the fact row is kept.
    """
    names = names or {}
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    side = dim.select(F.col(dim_key).alias("__dim_key"),
                      *[F.col(c).alias(names.get(c, c)) for c in cols])
    side = broadcast_if_small(side, max_broadcast_rows)
    return facts.join(side, fk == F.col("__dim_key"), "left").drop("__dim_key")
