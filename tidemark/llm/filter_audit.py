"""Show how quality filters overlap, and what each removes in any order.

Every filter is judged on every document, also where another one would have
removed it before.  Filters that look at one text give a bit each in a single
scan.  Copies of earlier texts are found by a left-semi join: on the hash, the
exact text and a smaller id.  All bits of a document are put together, and
documents are counted per combination.  Those few counts are enough to follow
the filters in every order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import membership
from tidemark.llm.skew import SALT, salted
from tidemark.llm.tables import saved, table

#: Which documents fail a filter, in terms of the statistics that ``_measured`` gives.
FAILS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
}
#: The filter that removes copies of earlier documents.
COPIES = "E"


def _measured(texts: DataFrame) -> DataFrame:
    """Add word and character statistics of ``text``; words are separated by ASCII white space and differ by case."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    return (texts.withColumn("words", words)
            .withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words")), "n_chars": F.length("text"),
                          "n_capitals": F.length(F.regexp_replace("text", "[^A-Z]+", "")), "has_symbols": F.col("text").rlike("[#$%&*|]")})
            .drop("words"))


def _copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Those of the (doc_id, row, hash, text) rows whose whole text a row with a smaller id has as well."""
    repeated = saved(hashes.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                     .where("low < high").select("hash", "n"), "repeated-texts")
    possible = saved(membership.with_possible(texts, "hash", repeated), "texts-with-copies")
    earliest = possible.groupBy("hash", "text").agg(F.min("doc_id").alias("first"))
    left, right = (df.alias(name) for df, name in zip(salted(possible, earliest, "hash", repeated, "row"), "ab"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("hash", SALT, "text")]
    return left.join(right, [*same, F.col("b.first") < F.col("a.doc_id")], "left_semi")


def combinations(documents: DataFrame, labels: DataFrame, fails: Mapping[str, str] = FAILS, copies: str = COPIES) -> DataFrame:
    """(part, failed, n, good, toxic): documents per ``lang`` and set of failed filters.

    Bit i of ``failed`` stands for filter i of ``fails``, the next one for
    ``copies``.  ``good`` and ``toxic`` count those labelled so.  A NULL text is
    empty, and a NULL ``lang`` is the part ''.  Repeated rows count each time,
    but are no copies of each other, as their id is not smaller.  A row without an
    id is no copy and has no label.
    """
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text")).withColumn("row", F.xxhash64("doc_id", "hash", "part"))
    bits = sum((F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    judged = saved(_measured(texts).select("doc_id", "row", "hash", "part", bits.alias("failed")), "filter-failures")
    copied = _copies(texts, judged).select("doc_id", "row", "part", F.lit(1 << len(fails)).alias("failed"), F.lit(0).alias("n"))
    failed = (judged.select("doc_id", "row", "part", "failed", F.lit(1).alias("n")).unionAll(copied)
              .groupBy("doc_id", "row", "part").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), count(F.col("is_good")).alias("good"), count(F.col("is_toxic")).alias("toxic"))


def audit(documents: DataFrame, labels: DataFrame, fails: Mapping[str, str] = FAILS, copies: str = COPIES) -> DataFrame:
    """What each filter does at each step of every order, per ``lang``.

    ``fails`` maps one-letter names to conditions.  Columns: ``part``,
    ``filter_order``, ``step`` (from 1; its filter is that letter), and counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (it would
    remove them, but they went before), ``unique_fails`` (no other filter
    removes them), ``good_lost`` and ``toxic_lost`` (removed here, and labelled
    so), and ``shapley``: what the filter removes, summed over all orders.
    """
    names = [*fails, copies]
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name], "earlier": sum(bit[x] for x in order[:i])}
             for order in permutations(names) for i, name in enumerate(order)]
    every = F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>"))
    rows = combinations(documents, labels, fails, copies).select("*", every)
    fails_own, fails_earlier = F.expr("failed & own <> 0"), F.expr("failed & earlier <> 0")
    count = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).alias(n)
    removed = fails_own & ~fails_earlier
    # A document goes at the first filter that it fails: of those, each comes first in an equal share of the orders.
    share = F.expr(f"n * {math.factorial(len(names))} div bit_count(failed)")
    return rows.groupBy("part", "filter_order", "step").agg(
        count(~fails_own & ~fails_earlier).alias("kept"), count(removed).alias("removed"), count(fails_own & fails_earlier).alias("redundant"),
        count(F.expr("failed = own")).alias("unique_fails"), count(removed, "good").alias("good_lost"), count(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails_own, share).otherwise(0)).alias("shapley"))


def interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all five filters over the documents table."""
    return audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


INTERACTION_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), judged AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN min(doc_id) OVER (PARTITION BY text) < doc_id THEN 'E' ELSE '' END AS failed
  FROM texts LEFT JOIN labels USING (doc_id)
), f AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM f a, f b, f c, f d, f e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS own, filter_order[:step - 1] AS earlier
  FROM orders, range(1, 6) AS r(step)
), gone AS (
  SELECT part, filter_order, step, own, good, toxic, failed, contains(failed, own) AS fails_own,
         earlier <> '' AND failed <> '' AND regexp_matches(failed, '[' || earlier || '_]') AS fails_earlier
  FROM judged, steps
), counted AS (
  SELECT part, filter_order, step, own,
         count(*) FILTER (NOT fails_own AND NOT fails_earlier) AS kept, count(*) FILTER (fails_own AND NOT fails_earlier) AS removed,
         count(*) FILTER (fails_own AND fails_earlier) AS redundant, count(*) FILTER (failed = own) AS unique_fails,
         count(*) FILTER (fails_own AND NOT fails_earlier AND good) AS good_lost,
         count(*) FILTER (fails_own AND NOT fails_earlier AND toxic) AS toxic_lost
  FROM gone GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM counted
"""
