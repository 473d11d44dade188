"""Which items occur together in many baskets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small


def frequent_pairs(lines: DataFrame, basket: str, item: str, min_support: float | Fraction, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Every ordered pair of items that at least ``min_support`` of all baskets hold.

    Returns antecedent, consequent, the ``baskets`` with both, ``support`` (their
    share of all baskets), ``confidence`` (their share of those with the antecedent)
    and ``lift`` (how much more often the consequent comes with it than at all).

    A pair can only be frequent if both items are, so rare items are dropped
    first.  What is left of a basket is bounded: all baskets together cannot hold more than
    (mean size / ``min_support``) frequent items.  NULL items and baskets don't count.
    """
    share = Fraction(str(min_support))
    if share <= 0:
        raise ValueError("min_support has to be above 0")
    held = lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    n = held.select("basket").distinct().count()
    often = lambda count: F.col(count) * share.denominator >= F.lit(share.numerator * n)
    items = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(often("n"))
    known = broadcast_if_small(items, max_broadcast_rows)
    baskets = held.join(known.select("item"), "item", "left_semi").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    pairs = (baskets.select("items", F.posexplode("items").alias("i", "a"))
             .select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(often("baskets")))
    count_of = lambda name: known.select(F.col("item").alias(name), F.col("n").alias(f"n_{name}"))
    counted = pairs.join(count_of("a"), "a").join(count_of("b"), "b")
    # Both directions of a pair share all but the confidence.
    direction = lambda x, y: F.struct(F.col(x).alias("antecedent"), F.col(y).alias("consequent"), (F.col("baskets") / F.col(f"n_{x}")).alias("confidence"))
    return (counted.select("baskets", (F.col("baskets") / n).alias("support"), (F.col("baskets") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
                           F.explode(F.array(direction("a", "b"), direction("b", "a"))).alias("d"))
            .select("d.antecedent", "d.consequent", "baskets", "support", "d.confidence", "lift"))
