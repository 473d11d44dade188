"""Mine hard negatives: vectors of another label that are close to an anchor, but not too close.

Vectors are held by a tree with several split points at each level.  A vector
belongs to the nearest one.  Each split point also knows how far the vectors of
its siblings' subtrees are from it, at least and at most.  The scores that a
search asks for are a range of distances from its anchor, so a subtree is left
out if the triangle inequality, applied from any split point beside it, puts all
of its vectors outside that range.  Leaves are searched exactly.

The split points come from a bounded sample.  Every vector goes to one leaf;
anchors visit the leaves that are left.  A first visit to one promising leaf
narrows the range for all others.

Inner products become distances by one more coordinate, which gives all vectors
the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, table

WAYS = 8
LEAF_ROWS = 2_048
#: The tree is made from so many vectors for each leaf that it should have, and from no more than the second number.
SAMPLE_PER_LEAF, MAX_SAMPLE = 32, 50_000
_AT_ONCE = 512
_MAX_TASKS = 10_000
_ALL = 1 << 62  # beyond any score


class _Split(NamedTuple):
    """Split points with the subtree of each (a split or the number of a leaf), and the first leaf in each subtree."""

    name: int
    points: np.ndarray
    parts: list
    first_leaf: np.ndarray


class _Tree(NamedTuple):
    root: _Split | int
    leaves: int
    radius: float  # the length of all vectors with their further coordinate
    ranges: dict  # for each split, the least and greatest distances from its points (first axis) to its parts (second)


def _lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * (a @ b.T), 0))


def _grown(sample: np.ndarray, rows_each: float, names: Iterator[int], leaves: Iterator[int]) -> _Split | int:
    """Split the sample, each vector of which stands for ``rows_each``, until leaves are small or hold equal vectors."""
    if len(sample) * rows_each <= LEAF_ROWS or not np.ptp(sample, axis=0).any():
        return next(leaves)
    # Of a few vectors, take those farthest apart.
    some = np.unique(sample[:4 * WAYS], axis=0)
    if len(some) < 2:
        some = np.unique(sample, axis=0)[:4 * WAYS]
    chosen, gap = [0], _distances(some, some[:1])[:, 0]
    while len(chosen) < min(WAYS, len(some)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(some, some[chosen[-1:]])[:, 0])
        gap[chosen] = -1
    points, name = some[chosen], next(names)
    own = _distances(sample, points).argmin(1)
    parts, first = [], []
    for j in range(len(points)):
        parts.append(_grown(sample[own == j], rows_each, names, leaves) if (own == j).any() else next(leaves))
        part = parts[-1]
        first.append(part.first_leaf[0] if isinstance(part, _Split) else part)
    return _Split(name, points, parts, np.array(first))


def _leaf_of(split: _Split | int, vectors: np.ndarray) -> np.ndarray:
    if not isinstance(split, _Split):
        return np.full(len(vectors), split, np.int64)
    own, leaf = _distances(vectors, split.points).argmin(1), np.zeros(len(vectors), np.int64)
    for j in np.unique(own):
        leaf[own == j] = _leaf_of(split.parts[j], vectors[own == j])
    return leaf


def _ranges(split: _Split | int, vectors: np.ndarray, leaf: np.ndarray) -> Iterator[tuple]:
    """(split, point, part, least, greatest): how far vectors in each part are from each split point beside it."""
    if isinstance(split, _Split):
        far, own = _distances(vectors, split.points), np.searchsorted(split.first_leaf, leaf, side="right") - 1
        for j in np.unique(own):
            mine = own == j
            yield from zip(*np.broadcast_arrays(split.name, np.arange(len(split.points)), j, far[mine].min(0), far[mine].max(0)))
            yield from _ranges(split.parts[j], vectors[mine], leaf[mine])


def _possible(tree: _Tree, split: _Split | int, anchors: np.ndarray, near: np.ndarray, far: np.ndarray, own: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
    """(leaf, anchors, their distance to its split point) where a vector between ``near`` and ``far`` can be."""
    if not isinstance(split, _Split):
        yield split, own, at
        return
    least, greatest = tree.ranges[split.name]
    to_points = _distances(anchors[own], split.points)
    reach = to_points[:, :, None]
    keep = ((np.maximum(reach - greatest, least - reach).max(1) <= far[own][:, None])
            & ((reach + greatest).min(1) >= near[own][:, None]))
    for j, part in enumerate(split.parts):
        if keep[:, j].any():
            yield from _possible(tree, part, anchors, near, far, own[keep[:, j]], to_points[keep[:, j], j])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _planted(rows: DataFrame) -> tuple[_Tree, DataFrame]:
    """A tree for (id, label, v) rows, and the rows with the leaf of each."""
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    size = rows.agg(F.count("*").alias("rows"), F.sqrt(F.max(square)).alias("radius")).first()
    radius, n = size["radius"] or 0.0, size["rows"]
    wanted = min(MAX_SAMPLE, SAMPLE_PER_LEAF * -(-n // LEAF_ROWS))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(wanted).select("v").toArrow().column(0).combine_chunks()
    leaves = count()
    root = _grown(_lifted(_matrix(sample), radius), n / len(sample), count(), leaves) if len(sample) else next(leaves)
    tree = _Tree(root, next(leaves), radius, {})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = _leaf_of(root, _lifted(_matrix(batch.column(2)), radius)) if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaf))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_ranges(root, _lifted(_matrix(batch.column(0)), radius), batch.column(1).to_numpy())) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array([f[i].item() for f in found], t) for i, t in enumerate([pa.int64()] * 3 + [pa.float64()] * 2)],
                                             ["split", "point", "part", "least", "greatest"])

    placed = saved(rows.mapInArrow(place, "id bigint, label int, v array<bigint>, leaf bigint"), "vectors-in-leaves")
    held = placed.select("v", "leaf").mapInArrow(measure, "split bigint, point bigint, part bigint, least double, greatest double")
    for r in held.groupBy("split", "point", "part").agg(F.min("least"), F.max("greatest")).collect():  # as large as the tree
        least, greatest = tree.ranges.setdefault(r[0], (np.full((WAYS, WAYS), np.inf), np.full((WAYS, WAYS), -np.inf)))
        least[r[1], r[2]], greatest[r[1], r[2]] = r[3], r[4]
    todo = [root]
    while todo:  # cut the tables to the points that each split has
        split = todo.pop()
        if isinstance(split, _Split):
            k = len(split.points)
            none = np.full((WAYS, WAYS), np.inf), np.full((WAYS, WAYS), -np.inf)
            tree.ranges[split.name] = tuple(x[:k, :k] for x in tree.ranges.get(split.name, none))
            todo += split.parts
    return tree, placed


def _visits(asked: DataFrame, tree: _Tree, only_best: bool) -> DataFrame:
    """The (id, label, v, windows, lowest, highest) rows for each leaf that can hold scores in that range, or for the most promising one."""
    shared = asked.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        slack = 1e-6 * tree.radius
        for batch in batches:
            for piece in (batch.slice(i, _AT_ONCE) for i in range(0, batch.num_rows, _AT_ONCE)):
                vectors = _matrix(piece.column(2))
                least, most = piece.column(4).to_numpy(), piece.column(5).to_numpy()
                square = (vectors ** 2).sum(1) + tree.radius ** 2
                near, far = (np.sqrt(np.maximum(square - 2 * score, 0)) for score in (most, least))
                own = np.arange(len(vectors))
                anchors = np.column_stack([vectors, np.zeros(len(vectors))])
                found = list(_possible(tree, tree.root, anchors, near - slack, far + slack, own, np.zeros(len(own))))
                leaf = np.concatenate([np.full(len(who), leaf) for leaf, who, _ in found] or [own[:0]])
                who = np.concatenate([who for _, who, _ in found] or [own[:0]])
                if only_best:
                    gap = np.abs(np.concatenate([at for *_, at in found] or [near[:0]]) - near[who])
                    order = np.lexsort((leaf, gap, who))
                    best = order[np.append(True, np.diff(who[order]) != 0)[:len(order)]]
                    leaf, who = leaf[best], who[best]
                yield piece.select([0, 1, 2, 3]).take(pa.array(who)).append_column("leaf", pa.array(leaf.astype(np.int64)))

    return asked.mapInArrow(run, f"id bigint, label int, v array<bigint>, windows {_WINDOWS}, leaf bigint")


_WINDOWS = "array<struct<of: bigint, least: bigint, most: bigint>>"


def _best(scores: np.ndarray, ids: np.ndarray, windows: list[dict], k: int) -> Iterator[tuple]:
    """(of, id, score) of the first ``k`` in each window, for scores in descending order."""
    for w in windows:
        first = np.searchsorted(-100 * scores, -w["most"])
        for i in range(first, min(first + k, len(scores))):
            if 100 * scores[i] < w["least"]:
                break
            yield w["of"], int(ids[i]), int(scores[i])


def _searched(visits: DataFrame, placed: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor, of, id, score): the first ``k`` of each leaf in each window.

    A leaf with many vectors is dealt to several cells.  Each task gets the
    vectors of a cell and then, as a stream, the anchors that visit it.
    """
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF_ROWS)).cast("int").alias("cells"))
    sizes = F.broadcast(saved(sizes, "leaf-sizes"))  # as large as the tree
    row = lambda kind, windows, cell: [F.col("leaf"), cell.cast("int").alias("cell"), F.lit(kind).alias("kind"), "id", "label", "v", windows.cast(_WINDOWS).alias("windows")]
    held = placed.join(sizes, "leaf").select(*row(0, F.lit(None), F.pmod(F.xxhash64("id"), "cells")))
    asking = visits.join(sizes, "leaf").select("*", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("own")).select(*row(1, F.col("windows"), F.col("own")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, held = None, [], None
        for batch in batches:
            leaf, part, kind = (batch.column(i).to_numpy() for i in range(3))
            edges = [0, *(1 + np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(kind) != 0))), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                if cell != (leaf[start], part[start]):
                    cell, parts, held = (leaf[start], part[start]), [], None
                piece = batch.slice(start, end - start)
                if not kind[start]:
                    parts.append((piece.column(3).to_numpy(), piece.column(4).to_numpy(), _matrix(piece.column(5))))
                    continue
                if held is None and parts:
                    ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
                    order = np.lexsort((labels, ids))
                    new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(labels[order]) != 0) | (np.diff(vectors[order], axis=0) != 0).any(1))
                    held = ids[order[new]], labels[order[new]], vectors[order[new]]
                if held is None:
                    continue
                ids, labels, vectors = held
                for at in range(0, len(piece), _AT_ONCE):
                    some = piece.slice(at, _AT_ONCE)
                    scores, found = (_matrix(some.column(5)) @ vectors.T).astype(np.int64), []
                    order = np.argsort(-scores, axis=1, kind="stable")  # ties keep the order of ids
                    for i, (anchor, label, windows) in enumerate(zip(*(some.column(c).to_pylist() for c in (3, 4, 6)))):
                        mine = order[i]
                        mine = mine[((labels[mine] == label) == same_label) & (ids[mine] != anchor)]
                        found += [(anchor, *hit) for hit in _best(scores[i, mine], ids[mine], windows, k)]
                    yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(4)], ["anchor", "of", "id", "score"])

    tasks = min(_MAX_TASKS, sizes.agg(F.sum("cells")).first()[0] or 1)
    return (held.unionAll(asking).repartition(tasks, "leaf", "cell").sortWithinPartitions("leaf", "cell", "kind")
            .mapInArrow(run, "anchor bigint, of bigint, id bigint, score bigint"))


def _first(anchors: DataFrame, windows: DataFrame, tree: _Tree, placed: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor, of, rank, id, score): for each (anchor, of, least, most) window, the ``k`` highest scores in it, exactly."""
    ask = lambda windows: anchors.join(windows.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("of", "least", "most")).alias("windows"), (F.min("least") / 100).alias("lowest"), (F.max("most") / 100).alias("highest")), "id")
    found = _searched(_visits(ask(windows), tree, only_best=True), placed, k, same_label)
    # With k found, nothing below the last of them is of use.
    enough = found.groupBy("anchor", "of").agg(F.count("*").alias("n"), (100 * F.min("score")).alias("last")).where(F.col("n") >= k).drop("n")
    keys = [F.col(f"w.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("anchor", "of")]
    narrowed = saved(windows.alias("w").join(enough.alias("e"), keys, "left")
                     .select("w.anchor", "w.of", F.greatest("w.least", "e.last").alias("least"), "w.most"), "narrowed-windows")
    found = _searched(_visits(ask(narrowed), tree, only_best=False), placed, k, same_label)
    rank = F.row_number().over(Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id"))
    return found.select("anchor", "of", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives`` nearest of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Each component x
    counts as floor(``scale`` * x), so that scores, inner products with the anchor,
    are whole numbers and equal on every machine (up to 2 ** 53).  Negatives have
    another label and a score of ``low`` to ``high`` per cent of the positive's.
    Higher scores come first, ties by smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows take no part if the id, label or vector is NULL, or a
    component is NULL or not finite.  Exact repeats count once.  A shorter vector
    counts as ending in zeros.
    """
    whole = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", finite))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    v = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("embedding")))
    row = [F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("int"), v.alias("v")]
    tree, placed = _planted(usable.select(*row))
    anchors = saved(usable.where(is_anchor).select(*row).distinct(), "anchors")
    everything = anchors.select(F.col("id").alias("anchor"), F.lit(None).cast("bigint").alias("of"), F.lit(-_ALL).alias("least"), F.lit(_ALL).alias("most"))
    near = saved(_first(anchors, everything, tree, placed, positives, True).select("anchor", F.col("id").alias("of"), F.col("score").alias("positive_score")), "positives")
    windows = near.select("anchor", "of", (low * F.col("positive_score")).alias("least"), (high * F.col("positive_score")).alias("most")).where("least <= most")
    found = _first(anchors, windows, tree, placed, negatives, False)
    return found.join(near, ["anchor", "of"]).select(F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), "rank",
                                                     F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector of the embeddings table."""
    return hard_negatives(table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


# The same over any table ``embeddings``.
HARD_NEGATIVES_SQL = """
WITH v AS (
  SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS e FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT a.vec_id AS anchor, b.vec_id AS other, a.label = b.label AS alike, CAST(list_inner_product(a.e, b.e) AS BIGINT) AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
  SELECT anchor, other AS positive, score AS positive_score FROM scored WHERE alike
  QUALIFY row_number() OVER (PARTITION BY anchor ORDER BY score DESC, other) <= 5
)
SELECT anchor AS anchor_id, positive AS positive_id,
       CAST(row_number() OVER (PARTITION BY anchor, positive ORDER BY score DESC, other) AS INTEGER) AS rank,
       other AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor)
WHERE NOT alike AND 30 * positive_score <= 100 * score AND 100 * score <= 90 * positive_score
QUALIFY rank <= 10
"""
