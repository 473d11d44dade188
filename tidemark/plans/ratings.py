"""Title ratings: cleanup and statistics of the per-title vote histograms."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.temporal import as_utc_instant, stamp_run_epoch
from tidemark.functions.votes import vote_mean, vote_median
from tidemark.operators.quality import drop_null_rows
from tidemark.sources.readers import read_dataset

RUN_TIME = "2026-03-01 12:00"
RUN_EPOCH = int(as_utc_instant(RUN_TIME).timestamp())
COHORTS = ("males", "females")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "title_ratings")


def cleanup(spark: SparkSession, data_dir: str, run_time: str | _dt.datetime = RUN_TIME) -> DataFrame:
    """Complete rating rows with a 64-bit vote total and the run epoch."""
    df = drop_null_rows(_ratings(spark, data_dir))
    return stamp_run_epoch(df.withColumn("total_votes", F.col("total_votes").cast("long")), run_time)


CLEANUP_SQL = f"""
SELECT * REPLACE (CAST(total_votes AS BIGINT) AS total_votes), CAST({RUN_EPOCH} AS BIGINT) AS run_epoch
FROM title_ratings WHERE COLUMNS(*) IS NOT NULL
"""


def mean_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of each title's histogram."""
    return _ratings(spark, data_dir).select("imdb_title_id", vote_mean().alias("mean_vote"))


def _n(k: int) -> str:
    return f"COALESCE(CAST(votes_{k} AS BIGINT), 0)"


_TOTAL = " + ".join(_n(k) for k in range(1, 11))
_WEIGHTED = " + ".join(f"{k} * {_n(k)}" for k in range(1, 11))

VOTE_MEAN_SQL = f"""
SELECT imdb_title_id,
       CASE WHEN ({_TOTAL}) > 0 THEN CAST({_WEIGHTED} AS DOUBLE) / CAST({_TOTAL} AS DOUBLE) END AS mean_vote
FROM title_ratings
"""


def median_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median score of each title's histogram, computed from the counts."""
    return _ratings(spark, data_dir).select("imdb_title_id", vote_median().alias("median_vote"))


def _score_at_sql(position: str) -> str:
    cases = " ".join(
        f"WHEN {' + '.join(_n(j) for j in range(1, k + 1))} >= {position} THEN {k}" for k in range(1, 11))
    return f"(CASE {cases} END)"


VOTE_MEDIAN_SQL = f"""
WITH r AS (SELECT imdb_title_id, votes_1, votes_2, votes_3, votes_4, votes_5, votes_6, votes_7,
                  votes_8, votes_9, votes_10, ({_TOTAL}) AS n FROM title_ratings)
SELECT imdb_title_id,
       CASE WHEN n > 0 THEN CAST({_score_at_sql('(n + 1) // 2')} + {_score_at_sql('n // 2 + 1')} AS DOUBLE) / 2
       END AS median_vote
FROM r
"""


def vote_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median score minus the published weighted average."""
    df = _ratings(spark, data_dir)
    w = F.col("weighted_average_vote")
    return df.select("imdb_title_id", w, (vote_mean() - w).alias("mean_diff"),
                     (vote_median() - w).alias("median_diff"))


VOTE_DEVIATION_SQL = f"""
WITH r AS (SELECT imdb_title_id, weighted_average_vote, votes_1, votes_2, votes_3, votes_4, votes_5,
                  votes_6, votes_7, votes_8, votes_9, votes_10, ({_TOTAL}) AS n FROM title_ratings)
SELECT imdb_title_id, weighted_average_vote,
       CASE WHEN n > 0 THEN CAST({_WEIGHTED} AS DOUBLE) / CAST(n AS DOUBLE) END - weighted_average_vote
         AS mean_diff,
       CASE WHEN n > 0 THEN CAST({_score_at_sql('(n + 1) // 2')} + {_score_at_sql('n // 2 + 1')} AS DOUBLE) / 2
       END - weighted_average_vote AS median_diff
FROM r
"""


def cohort_comparison(spark: SparkSession, data_dir: str, cohorts=COHORTS) -> DataFrame:
    """Vote-weighted average score of two voter groups, and which one rates higher."""
    df = _ratings(spark, data_dir)
    aggs = []
    for g in cohorts:
        avg, n = F.col(f"{g}_allages_avg_vote"), F.col(f"{g}_allages_votes")
        both = avg.isNotNull() & n.isNotNull()
        aggs += [F.sum(F.when(both, avg * n)).alias(f"{g}_weighted"),
                 F.sum(F.when(both, n)).alias(f"{g}_votes")]
    sums = df.agg(*aggs)
    a, b = cohorts
    avg_a = F.try_divide(F.col(f"{a}_weighted"), F.col(f"{a}_votes").cast("double"))
    avg_b = F.try_divide(F.col(f"{b}_weighted"), F.col(f"{b}_votes").cast("double"))
    out = sums.select(avg_a.alias(f"{a}_avg"), avg_b.alias(f"{b}_avg"))
    return out.withColumn("higher", F.when(F.col(f"{a}_avg") > F.col(f"{b}_avg"), F.lit(a))
                          .when(F.col(f"{a}_avg") < F.col(f"{b}_avg"), F.lit(b))
                          .when(F.col(f"{a}_avg") == F.col(f"{b}_avg"), F.lit("equal")))


COHORT_SQL = """
WITH s AS (
  SELECT SUM(CASE WHEN males_allages_avg_vote IS NOT NULL AND males_allages_votes IS NOT NULL
                  THEN males_allages_avg_vote * males_allages_votes END) AS mw,
         SUM(CASE WHEN males_allages_avg_vote IS NOT NULL AND males_allages_votes IS NOT NULL
                  THEN males_allages_votes END) AS mn,
         SUM(CASE WHEN females_allages_avg_vote IS NOT NULL AND females_allages_votes IS NOT NULL
                  THEN females_allages_avg_vote * females_allages_votes END) AS fw,
         SUM(CASE WHEN females_allages_avg_vote IS NOT NULL AND females_allages_votes IS NOT NULL
                  THEN females_allages_votes END) AS fn
  FROM title_ratings
), a AS (SELECT mw / CAST(NULLIF(mn, 0) AS DOUBLE) AS males_avg,
                fw / CAST(NULLIF(fn, 0) AS DOUBLE) AS females_avg FROM s)
SELECT males_avg, females_avg,
       CASE WHEN males_avg > females_avg THEN 'males' WHEN males_avg < females_avg THEN 'females'
            WHEN males_avg = females_avg THEN 'equal' END AS higher
FROM a
"""
