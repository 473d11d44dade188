"""Statistics of per-row vote histograms.

A row holds one count column per score (``votes_1`` ... ``votes_10``): score
``k`` was given ``votes_k`` times.  Mean and median are computed from the
counts with column arithmetic, without expanding votes into rows, so a title
with millions of votes costs the same as one with ten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORES = range(1, 11)


def default_buckets(prefix: str = "votes_") -> dict[int, str]:
    """Score -> count column, ``votes_1`` to ``votes_10``."""
    return {k: f"{prefix}{k}" for k in SCORES}


def _counts(buckets: Mapping[int, str]) -> list[tuple[int, Column]]:
    # NULL buckets count as no votes.
    return [(k, F.coalesce(F.col(c).cast("long"), F.lit(0))) for k, c in sorted(buckets.items())]


def vote_total(buckets: Mapping[int, str] | None = None) -> Column:
    """Number of votes in the histogram."""
    counts = _counts(buckets or default_buckets())
    total = counts[0][1]
    for _, n in counts[1:]:
        total = total + n
    return total


def vote_mean(buckets: Mapping[int, str] | None = None) -> Column:
    """``sum(k * n_k) / sum(n_k)``; NULL when there are no votes."""
    counts = _counts(buckets or default_buckets())
    weighted = F.lit(0).cast("long")
    for k, n in counts:
        weighted = weighted + n * k
    total = vote_total(buckets)
    return F.when(total > 0, weighted.cast("double") / total.cast("double"))


def _score_at(counts: list[tuple[int, Column]], position: Column) -> Column:
    """Score at a 1-based position of the ascending multiset of votes."""
    running = None
    expr = None
    for k, n in counts:
        running = n if running is None else running + n
        expr = F.when(running >= position, F.lit(k)) if expr is None else expr.when(running >= position, F.lit(k))
    return expr


def vote_median(buckets: Mapping[int, str] | None = None) -> Column:
    """Median score; the two middle scores are averaged for an even total; NULL with no votes."""
    counts = _counts(buckets or default_buckets())
    total = vote_total(buckets)
    lower = F.floor((total + 1) / 2).cast("long")
    upper = F.floor(total / 2).cast("long") + 1
    median = (_score_at(counts, lower) + _score_at(counts, upper)).cast("double") / 2
    return F.when(total > 0, median)
