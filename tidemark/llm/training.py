"""A bounded, repeatable sample of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

#: At most so many labelled rows are used to fit a classifier.
MAX_ROWS = 10_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document, from a checksum of its id as text; NULL for a NULL id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
           max_rows: int = MAX_ROWS) -> DataFrame:
    """(text, label) of labelled documents outside the held-out fold.

    The rows with the smallest hash of their id are taken, so the sample is
    random with respect to the content and the same on every run.  It is small
    enough to be broadcast, and so the texts of other documents never move.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & (fold("doc_id", folds) != held_out))
              .select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("__id", F.lit(label)), "__id", "label").limit(max_rows))
    rows = documents.join(F.broadcast(chosen), documents["doc_id"] == F.col("__id"))
    return saved(rows.select(documents["text"], "label"), f"labelled-{label}")
