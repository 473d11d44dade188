"""Settle later amounts against earlier ones, first in, first out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_in_first_out(entries: DataFrame, by: Sequence[str], time: str, tie: str, units: str, taking: str) -> DataFrame:
    """Which giving entries the entries marked ``taking`` take their units from.

    Within a group ``by``, takers come by ``time`` and ``tie``.  Each takes from the
    oldest givers that are no later than itself and have units left; what it does
    not find stays open for good.  ``units`` are positive whole numbers.  Returns
    ``by``, ``taker`` and ``giver`` (structs of ``tie`` and ``time``) and ``units``,
    with a NULL ``giver`` for open units.

    Givers and takers both cover a line of units from 0 on: giver after giver, and
    taker after taker, but never beyond the givers so far.  Where that line is cut
    at the ends of both, each piece has one giver and one taker.  So the work per
    group is a few sorted passes, not a comparison of all givers with all takers.
    """
    entry = F.struct(F.col(tie).alias("invoice"), F.col(time).alias("at"))
    so_far = Window.partitionBy(*by).orderBy(time, taking, tie).rowsBetween(Window.unboundedPreceding, 0)
    given = F.sum(F.when(~F.col(taking), F.col(units)).otherwise(0)).over(so_far)
    asked = F.sum(F.when(F.col(taking), F.col(units)).otherwise(0)).over(so_far)
    placed = entries.withColumns({"__given": given, "__asked": asked})
    # Units asked for and not found so far: the furthest that takers ever ran ahead of givers.
    open_units = F.greatest(F.lit(0), F.max(F.when(F.col(taking), F.col("__asked") - F.col("__given"))).over(so_far))
    placed = placed.withColumn("__open", F.coalesce(open_units, F.lit(0)))
    earlier = F.lag("__open", 1, 0).over(Window.partitionBy(*by).orderBy(time, taking, tie))
    placed = placed.select(*by, entry.alias("entry"), F.col(taking).alias("taking"), F.col(units).alias("units"),
                           (F.col("__open") - earlier).alias("open"),
                           F.when(F.col(taking), F.col("__asked") - F.col("__open")).otherwise(F.col("__given")).alias("end"))
    backwards = Window.partitionBy(*by).orderBy(F.desc("end"))
    nearest = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    owner = lambda is_taker: F.last(F.when(F.col("taking") == F.lit(is_taker), F.col("entry")), ignorenulls=True).over(nearest)
    pieces = (placed.where("not taking or open < units")
              .select(*by, owner(True).alias("taker"), owner(False).alias("giver"),
                      (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"))
              .where("units > 0 and taker is not null"))
    unfound = placed.where("taking and open > 0").select(*by, F.col("entry").alias("taker"), F.lit(None).cast(placed.schema["entry"].dataType).alias("giver"),
                                                         F.col("open").alias("units"))
    return pieces.unionByName(unfound)
