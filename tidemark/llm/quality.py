"""Score documents for quality with gradient-boosted trees over text statistics.

The statistics are shares of kinds of characters, word lengths and repetition.
Trees are grown on histograms of binned statistics and kept as flat arrays, so
all documents of a batch walk down a tree together.  The fit uses a bounded
sample of labelled rows; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import spans, training
from tidemark.llm.tables import table

FOLDS, HELD_OUT = 3, 1
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2

#: Kinds of bytes whose share of a text is a statistic; 0 holds all others (letters beyond ASCII).
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!", "?",
          "'\"`", "()[]", "{}<>", "|", "/\\", "@", "#", "$", "%", "&", "*", "+-=~^_"]
_KIND = np.zeros(256, np.int64)
for _i, _letters in enumerate(_KINDS, 1):
    _KIND[list(_letters.encode())] = _i


def statistics(chunk: spans.Chunk) -> np.ndarray:
    """One row of statistics per text; all zero for an empty one."""
    n, size = chunk.last - chunk.first, np.diff(chunk.offsets)
    text_of = np.repeat(np.arange(n), size)
    kinds = np.bincount(text_of * (len(_KINDS) + 1) + _KIND[chunk.data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    words = spans.words(chunk, spans.NOT_SPACE)
    count = np.diff(words.bounds)
    word_text = np.repeat(np.arange(n), count)
    order = np.lexsort((words.hash, word_text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.hash[order]) != 0) | (np.diff(word_text[order]) != 0)
    distinct = np.bincount(word_text[order][new], minlength=n)
    length = (words.end - words.start).astype(float)
    total, squares = np.bincount(word_text, length, n), np.bincount(word_text, length ** 2, n)
    some = np.maximum(count, 1)
    return np.column_stack([kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(count), total / some,
                            np.sqrt(np.maximum(squares / some - (total / some) ** 2, 0)), distinct / some,
                            size / np.maximum(kinds[:, 5] + 1, 1)])


class Trees(NamedTuple):
    """Full binary trees of one depth: the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    bias: float


def grow(values: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost ``trees`` regression trees on the logistic loss, splitting on histograms."""
    n, width = values.shape
    share = labels.mean() if n else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    inner = 2 ** depth - 1
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if 0 < share < 1 and n:
        edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.column_stack([np.searchsorted(edges[:, f], values[:, f]) for f in range(width)])
        score = np.full(n, bias)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve, node = labels - p, p * (1 - p), np.zeros(n, np.int64)
            for level in range(depth):
                nodes, first = 2 ** level, 2 ** level - 1
                cells = (node[:, None] * width + np.arange(width)) * BINS + binned
                sums = [np.bincount(cells.ravel(), np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                        for x in (slope, curve)]
                (g, h), (all_g, all_h) = sums, [s[:, :, -1:] for s in sums]
                gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
                gain[(h < 0.5) | (all_h - h < 0.5)] = 0
                best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
                f, b = np.divmod(best, BINS - 1)
                split = gain[np.arange(nodes), f, b] > 1e-6
                feature[t, first:first + nodes] = f
                cut[t, first:first + nodes] = np.where(split, edges[b, f], np.inf)
                node = 2 * node + (split[node] & (binned[np.arange(n), f[node]] > b[node]))
            g, h = (np.bincount(node, x, inner + 1) for x in (slope, curve))
            leaf[t] = RATE * g / (h + 1)
            score += leaf[t][node]
    return Trees(feature, cut, leaf, bias)


def predict(trees: Trees, values: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of statistics."""
    total, rows = np.full(len(values), trees.bias), np.arange(len(values))
    for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf):
        node = np.zeros(len(values), np.int64)
        for _ in range(int(np.log2(len(leaf)))):
            node = 2 * node + 1 + (values[rows, feature[node]] > cut[node])
        total += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def fit(rows: DataFrame) -> Trees:
    """Fit on a bounded table of (text, label); without both labels every text gets the share of label 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(0)):
                values = statistics(chunk)
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(chunk.first, len(values)), lists], ["label", "values"])

    found = rows.mapInArrow(run, "label int, values array<double>").toPandas()
    values = np.stack(found["values"].to_list()) if len(found) else np.zeros((0, 1))
    return grow(values, found["label"].to_numpy(dtype=float))


def scored(documents: DataFrame, trees: Trees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) per row; a NULL text scores as an empty one."""
    id_type = documents.schema[doc_id].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(trees)  # fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(1)):
                score = predict(shared.value, statistics(chunk))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(score)), pa.array(score)], ["id", "score"])

    return documents.select(doc_id, text).mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", doc_id)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks the fold whose labels the fit never saw."""
    documents = table(spark, data_dir, "documents")
    trees = fit(training.sample(documents, table(spark, data_dir, "labels"), "quality", FOLDS, HELD_OUT))
    held_out = F.coalesce(training.fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    return scored(documents, trees).select("doc_id", held_out.alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))
