"""Nearest neighbours by inner product, through short random projections.

Each vector is projected on a few Gaussian directions, which keeps the ratio of
a projected to a true squared distance chi-square distributed.  The projections
of a block of vectors are indexed by a kd-tree.  A query goes through the
tree's leaves from the nearest on and computes exact inner products there, until
the chi-square test says that a closer vector is unlikely to be left.

Largest inner product becomes smallest distance by one more coordinate, which
gives all vectors the same length.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import table

DIRECTIONS = 8
#: The chance, per neighbour, that the stopping test looks far enough.
CERTAINTY = 0.98
BLOCK_ROWS = 32_768
QUERY_ROWS = 4_096
LEAF_ROWS = 512
_DIGITS = 12  # equal vectors must tie whatever block of a matrix product they are in


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at the median of their widest direction until at most ``LEAF_ROWS`` are left."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(np.sort(rows))
            continue
        values = points[rows]
        values = values[:, np.ptp(values, axis=0).argmax()]
        order, half = np.argpartition(values, len(rows) // 2), len(rows) // 2
        todo += [rows[order[:half]], rows[order[half:]]]
    return done


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, longest: float) -> tuple:
    """(query, row, score) of up to ``k`` rows per query, best first, ties to the row that comes first."""
    width = vectors.shape[1]
    directions = np.random.default_rng(7).standard_normal((width + 1, DIRECTIONS))
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    points = np.column_stack([vectors, rest]) @ directions
    lengths = np.sqrt((queries ** 2).sum(1))
    targets = queries * (longest / lengths)[:, None] @ directions[:-1]
    leaves = _leaves(points)
    bound = np.zeros((len(queries), len(leaves)))
    for j, rows in enumerate(leaves):
        low, high = points[rows].min(0), points[rows].max(0)
        bound[:, j] = (np.maximum(np.maximum(low - targets, targets - high), 0) ** 2).sum(1)
    order = bound.argsort(axis=1, kind="stable")
    # The Wilson-Hilferty approximation of the chi-square quantile.
    spread = 2 / (9 * DIRECTIONS)
    quantile = DIRECTIONS * (1 - spread + NormalDist().inv_cdf(CERTAINTY) * spread ** 0.5) ** 3
    best_q, best_row, best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    worst = np.full(len(queries), -np.inf)
    active = np.arange(len(queries))
    for rank in range(len(leaves)):
        leaf = order[active, rank]
        distance = 2 * longest * (longest - worst[active] / lengths[active])  # infinite until k are found
        go_on = bound[active, leaf] <= quantile * np.maximum(distance, 0)
        active, leaf = active[go_on], leaf[go_on]
        if not len(active):
            break
        new = []
        for j in np.unique(leaf):
            asking, rows = active[leaf == j], leaves[j]
            scores = np.round(queries[asking] @ vectors[rows].T, _DIGITS)
            q, r = np.nonzero((scores >= worst[asking][:, None]) & (ids[rows] != query_ids[asking][:, None]))
            new.append((asking[q], rows[r], scores[q, r]))
        best_q, best_row, best = (np.concatenate(x) for x in zip((best_q, best_row, best), *new))
        at = np.lexsort((best_row, -best, best_q))
        best_q, best_row, best = best_q[at], best_row[at], best[at]
        place = np.arange(len(best_q)) - np.searchsorted(best_q, best_q)
        full = place == k - 1
        worst[best_q[full]] = best[full]
        best_q, best_row, best = (x[place < k] for x in (best_q, best_row, best))
    return best_q, best_row, np.einsum("ij,ij->i", queries[best_q], vectors[best_row])


def nearest(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on the rows; every other row with a different id
    is a candidate.  Ties go to the smaller id.  Rows without an id, and vectors
    that are NULL, zero or hold NULL or non-finite components, take no part;
    exact repeats of a row count once.  Vectors only meet those of their own length.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    value = F.col(embedding).cast("array<double>")
    rows = (vectors.where(is_query).select(F.col(vec_id).alias("id"), value.alias("v"), F.lit(True).alias("q"))
            .unionAll(vectors.select(F.col(vec_id).alias("id"), value.alias("v"), F.lit(False).alias("q")))
            .where(F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
            .withColumn("width", F.size("v")))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.agg(F.count_if("q").alias("queries"), F.count_if(~F.col("q")).alias("rows"), F.sqrt(F.max(squares)).alias("longest")).first()
    longest = sizes["longest"] or 1.0
    row_blocks, query_blocks = -(-sizes["rows"] // BLOCK_ROWS) or 1, -(-sizes["queries"] // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = rows.where("q").select("id", "v", "width", own(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    held = rows.where("not q").select("id", "v", "width", own(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))

    def matrix(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        part = part.combine_chunks()
        ids = part.column("id").to_numpy()
        values = part.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((*values.T[:1], ids))
        ids, values = ids[order], values[order]
        new = np.ones(len(ids), bool)
        new[1:] = (np.diff(ids) != 0) | (np.diff(values, axis=0) != 0).any(axis=1)
        return ids[new], values[new]

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])))})
        (query_ids, asked), (ids, held) = matrix(queries), matrix(candidates)
        q, row, score = _search(held, ids, asked, query_ids, k, longest)
        bounds = np.searchsorted(q, np.arange(len(query_ids) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[row])], ["far", "vec_id"])
        return pa.table({"query_id": query_ids, "found": pa.ListArray.from_arrays(bounds, found)})

    keys = ["width", "row_block", "query_block"]
    found = (asked.groupBy(*keys).cogroup(held.withColumnsRenamed({c: f"of_{c}" for c in keys}).groupBy(*(f"of_{c}" for c in keys)))
             .applyInArrow(search, "query_id bigint, found array<struct<far: double, vec_id: bigint>>"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return (best.select("query_id", F.posexplode("found").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    return nearest(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
