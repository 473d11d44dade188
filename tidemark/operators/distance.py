"""How many shared groups lie between one member and all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def distances_from(links: DataFrame, group: str, member: str, start) -> DataFrame:
    """(``member``, ``distance``) of everybody who can be reached from ``start`` through shared groups, itself included.

    Each step goes from the newest members to their groups, and from these to all
    members not seen before; pairs of members are never formed.  Groups are left
    out once used, so all steps together read little more than the links.  Rows
    with a NULL are left out, and repeated ones count once.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    left = links.select(group, member).dropna().distinct().checkpoint()
    newest = reached = spark.createDataFrame([(start,)], left.select(member).schema).withColumn("distance", F.lit(0))
    step = 0
    while True:
        step += 1
        groups = left.join(newest, member, "left_semi").select(group).distinct().checkpoint()
        newest = (left.join(groups, group, "left_semi").select(member).distinct()
                  .join(reached, member, "left_anti").withColumn("distance", F.lit(step)).checkpoint())
        if newest.isEmpty():
            return reached
        reached = reached.unionByName(newest).checkpoint()
        left = left.join(groups, group, "left_anti").checkpoint()
