"""Sessions: runs of events of one key with no long pause between them.

Time is cut into cells as long as the allowed pause.  Events of one key in the
same cell always belong together, so a cell is reduced to its first and last
event before anything is ordered.  A key then has at most one row per cell to
order, however many events it has, and cells can be counted on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_cells(events: DataFrame, keys: Sequence[str], time: str, member: str, pause_seconds: int) -> DataFrame:
    """Per key, cell and ``member``: ``first`` and ``last`` time and number of ``events``, on a table or a stream.

    Events need a time; a NULL member is kept as such.
    """
    if pause_seconds < 1:
        raise ValueError("the pause between sessions has to be a second at least")
    micros = F.unix_micros(time)
    cell = (micros - F.pmod(micros, F.lit(pause_seconds * 1_000_000))).alias("cell")
    return events.groupBy(*keys, cell, member).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("events"))


def sessions(cells: DataFrame, keys: Sequence[str], member: str, pause_seconds: int) -> DataFrame:
    """Per key and session: ``session_start``, ``session_end``, number of ``events`` and of distinct ``members``.

    ``cells`` come from ``session_cells`` with the same pause.  An event that
    follows the one before after exactly the pause still belongs to its session.
    """
    in_order = Window.partitionBy(*keys).orderBy("cell")
    before = F.lag("last").over(in_order)
    starts = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > pause_seconds * 1_000_000)
    bounds = (cells.groupBy(*keys, "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("start", F.when(starts, F.col("first")))
              .select(*keys, "cell", F.last("start", ignorenulls=True).over(in_order).alias("session_start")))
    return (cells.join(bounds, [*keys, "cell"]).groupBy(*keys, "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("events").alias("events"), F.count_distinct(member).alias("members")))
