"""Score documents for toxicity with a linear model over character n-grams.

Each document is the set of its hashed byte n-grams, in lower case.  A gram
counts with its naive Bayes log-count ratio (how much likelier it is in toxic
than in other documents), and a logistic regression on these scaled features
sets the weights.  The fit uses a bounded sample of labelled rows; scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import spans, training
from tidemark.llm.tables import ROW_KEY, row_key, table

GRAM_SIZES = (4, 5)
CELL_BITS = 20
#: Grams that tell the classes apart best; the others get no weight.
FEATURES = 4096
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _present(chunk: spans.Chunk, wanted: np.ndarray | None) -> np.ndarray:
    """Distinct (text << CELL_BITS | cell) of the chunk's grams, for ``wanted`` cells or all."""
    ends, found = chunk.offsets[1:], [np.zeros(0, np.int64)]
    for first in range(0, len(chunk.data), spans.PIECE_BYTES):
        data = _LOWER[chunk.data[first:first + spans.PIECE_BYTES + max(GRAM_SIZES) - 1]].astype(np.uint64)
        packed = data
        for size in range(2, max(GRAM_SIZES) + 1):
            packed = packed[:-1] | data[size - 1:] << np.uint64(8 * (size - 1)) if len(packed) > 1 else packed[:0]
            if size in GRAM_SIZES:
                cells = (packed[:spans.PIECE_BYTES] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS)
                at = np.arange(len(cells)) if wanted is None else np.flatnonzero(wanted[cells])
                text = np.searchsorted(ends, at + first, side="right")
                whole = at + first + size <= ends[text]  # a gram never goes on in the next text
                found.append(np.unique(text[whole] << CELL_BITS | cells[at[whole]].astype(np.int64)))
    return np.unique(np.concatenate(found))


class Model(NamedTuple):
    """``weights`` by cell, zero for those without a say; ``bias`` is the score of a text without any."""

    weights: np.ndarray
    bias: float


def _logistic(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, n: int,
              penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Regularised logistic regression by accelerated gradient steps; the inputs list the non-zero features."""
    weights, bias, step = np.zeros(n), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))), 0.0
    ahead, ahead_bias = weights, bias
    norms = np.bincount(rows, values ** 2, len(labels))
    step = 4 / (np.percentile(norms, 99) + 1)
    for i in range(steps):
        score = np.bincount(rows, ahead[features] * values, len(labels)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        gradient = np.bincount(features, error[rows] * values, n) / len(labels) + penalty * ahead
        new, new_bias = ahead - step * gradient, ahead_bias - step * error.mean()
        speed = i / (i + 3)
        ahead, ahead_bias = new + speed * (new - weights), new_bias + speed * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def fit(rows: DataFrame) -> Model:
    """Fit on a bounded table of (text, label); without both labels every text gets the share of label 1."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in spans.chunks(batch.column(0)):
                keys = _present(chunk, None)
                toxic = labels[chunk.first + (keys >> CELL_BITS)] == 1
                cells, at = np.unique(keys & (1 << CELL_BITS) - 1, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.bincount(at, toxic).astype(np.int64)),
                                                  pa.array(np.bincount(at, ~toxic).astype(np.int64))], ["cell", "toxic", "other"])

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        share = toxic / (toxic + other) if toxic + other else 0.5
        return Model(np.zeros(1 << CELL_BITS), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    share, rest = F.col("toxic") / toxic, F.col("other") / other
    mean = (F.col("toxic") + F.col("other")) / (toxic + other)
    best = (rows.mapInArrow(grams, "cell bigint, toxic bigint, other bigint").groupBy("cell")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") + F.col("other") >= 3)
            .orderBy(((share - rest) ** 2 / (mean * (1 - mean) + 1e-6)).desc(), "cell").limit(FEATURES).toPandas())
    ratio = np.zeros(1 << CELL_BITS)
    ratio[best["cell"]] = np.log((best["toxic"] + 1) / (toxic + 2)) - np.log((best["other"] + 1) / (other + 2))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(0)):
                keys = _present(chunk, ratio != 0)
                bounds = np.searchsorted(keys >> CELL_BITS, np.arange(chunk.last - chunk.first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(chunk.first, chunk.last - chunk.first),
                                                  pa.ListArray.from_arrays(bounds, keys & (1 << CELL_BITS) - 1)], ["label", "cells"])

    kept = rows.mapInArrow(chosen, "label int, cells array<bigint>").toPandas()
    lengths = kept["cells"].map(len).to_numpy()
    cells = np.concatenate(kept["cells"].to_list()).astype(np.int64)
    names, features = np.unique(cells, return_inverse=True)
    found, bias = _logistic(np.repeat(np.arange(len(kept)), lengths), features, ratio[cells],
                            kept["label"].to_numpy(dtype=float), len(names))
    weights = np.zeros(1 << CELL_BITS)
    weights[names] = found * ratio[names]
    return Model(weights, bias)


def scored(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) per row; a NULL or empty text gets the model's bias."""
    id_type = documents.schema[doc_id].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        wanted = weights != 0
        for batch in batches:
            for chunk in spans.chunks(batch.column(1)):
                keys = _present(chunk, wanted)
                total = np.bincount(keys >> CELL_BITS, weights[keys & (1 << CELL_BITS) - 1], chunk.last - chunk.first) + bias
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, chunk.last - chunk.first),
                                                  pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["id", "score"])

    return documents.select(doc_id, text).mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", doc_id)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks the fold whose labels the fit never saw."""
    documents = table(spark, data_dir, "documents")
    model = fit(training.sample(documents, table(spark, data_dir, "labels"), "toxic", FOLDS, HELD_OUT))
    held_out = F.coalesce(training.fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    return scored(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                           (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    keyed = documents.withColumn(ROW_KEY, row_key(documents))
    toxic = scored(keyed, model, doc_id=ROW_KEY).where(F.col("score") >= threshold).select(ROW_KEY).distinct()
    return keyed.join(toxic, ROW_KEY, "left_anti").drop(ROW_KEY)
