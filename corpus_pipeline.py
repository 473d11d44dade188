"""Turn the documents table into tokens for training a language model.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept; its result is written before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, line_dedup, ngram_join, toxicity, training
from tidemark.llm.tables import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier, trained on the labels table, finds toxic."""
    rows = training.sample(docs, table(spark, data_dir, "labels"), "toxic", toxicity.FOLDS, toxicity.HELD_OUT)
    return toxicity.without_toxic(docs, toxicity.fit(rows))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one, and leave out documents that had no others."""
    kept = line_dedup.without_repeated_text(docs)
    changed = F.size(line_dedup.DROPPED) > 0
    return (kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_of_each(docs, shingle=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark table."""
    return decontamination.decontaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to, with the vocabulary file in ``TOKENIZER_DIR``."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
