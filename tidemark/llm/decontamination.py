"""Find passages of benchmark items inside training documents, by winnowing.

Both sides are cut into words.  Of every run of consecutive ``GRAM``-word
hashes that fits into one window of ``WINDOW`` words, the smallest is kept as a
fingerprint.  Two texts that share a whole window therefore share a
fingerprint at the same place in it.  The fingerprints are joined, and each hit
is extended to the windows around it, which must agree as well.  Nothing
shorter than a window counts, and no shared window is missed.

Items with fewer words than a window are looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import membership, spans
from tidemark.llm.tables import ROW_KEY, row_key, saved, table

WINDOW = 10
GRAM = 6
_AROUND = WINDOW - GRAM + 1  # windows that hold a given fingerprint

_MARKS = "array<struct<print: bigint, at: int, windows: array<bigint>>>"
_MARK_TYPE = pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int32()), ("windows", pa.list_(pa.int64()))]))


def _selected(grams: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Positions of the smallest gram hash (the first of equals) of every window inside one text."""
    if not len(whole):
        return whole
    smallest = np.lib.stride_tricks.sliding_window_view(grams, _AROUND)[whole].argmin(axis=1)
    return np.unique(whole + smallest)


def _marks(words: spans.Words, short_sizes: list[int], keep) -> tuple[np.ndarray, ...]:
    """Fingerprints that ``keep`` lets through: text, hash, first word, and hashes of the windows around."""
    bounds, hashes = words.bounds, words.hash
    sizes = np.diff(bounds)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(hashes))  # words from here to the end of the text
    found = []
    if len(hashes) >= WINDOW:
        grams, windows = spans.gram_hashes(hashes, GRAM), spans.gram_hashes(hashes, WINDOW)
        whole = left[:len(windows)] >= WINDOW
        at = _selected(grams, np.flatnonzero(whole))
        at = at[keep(grams[at])]
        starts = at[:, None] - np.arange(_AROUND)[None, :]
        inside = (starts >= 0) & (starts < len(windows))
        starts = np.where(inside, starts, 0)
        inside &= whole[starts] & (text_of[starts] == text_of[at][:, None])
        found.append((text_of[at], grams[at], at - bounds[text_of[at]], np.where(inside, windows[starts] | np.uint64(1), 0)))
    for size in short_sizes:
        grams = spans.gram_hashes(hashes, size)
        at = np.flatnonzero(left[:len(grams)] >= size)
        at = at[keep(grams[at])]
        around = np.zeros((len(at), _AROUND), np.uint64)
        around[:, 0] = size  # stands for the whole item
        found.append((text_of[at], grams[at], at - bounds[text_of[at]], around))
    if not found:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int), np.zeros((0, _AROUND), np.uint64)
    parts = [np.concatenate(x) for x in zip(*found)]
    order = np.argsort(parts[0], kind="stable")
    return tuple(x[order] for x in parts)


def _mark_column(n_texts: int, marks: tuple[np.ndarray, ...]) -> pa.Array:
    text, prints, at, windows = marks
    around = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * _AROUND, windows.ravel().view(np.int64))
    rows = pa.StructArray.from_arrays([pa.array(prints.view(np.int64)), pa.array(at.astype(np.int32)), around],
                                      ["print", "at", "windows"])
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32), rows)


def _fingerprinted(df: DataFrame, id_type: str, short_sizes: list[int] | None, marks: np.ndarray | None) -> DataFrame:
    """(id, text) rows as (id, n_words, marks).

    ``short_sizes`` None: the texts are items, and a short one is marked as a whole.
    ``marks``: the bitmap of fingerprints worth keeping; None keeps all.
    """
    shared = df.sparkSession.sparkContext.broadcast(marks)  # 2 MB whatever the size of the benchmark

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        keep = (lambda keys: np.ones(len(keys), bool)) if bitmap is None else (lambda keys: membership.possible(bitmap, keys))
        for batch in batches:
            for chunk in spans.chunks(batch.column(1)):
                words = spans.words(chunk, spans.ALPHANUMERIC)
                sizes = np.diff(words.bounds)
                found = _marks(words, short_sizes if short_sizes is not None else list(range(1, WINDOW)), keep)
                if short_sizes is None:  # of an item's short grams only the one that is the whole item
                    whole = (found[3][:, 0] >= WINDOW) | (found[3][:, 1:].any(axis=1)) | (found[3][:, 0] == sizes[found[0]])
                    found = tuple(x[whole] for x in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.last - chunk.first), pa.array(sizes.astype(np.int64)),
                     _mark_column(len(sizes), found).cast(_MARK_TYPE)], ["id", "n_words", "marks"])

    return df.mapInArrow(run, f"id {id_type}, n_words bigint, marks {_MARKS}")


def contamination(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document row: ``row``, its id, ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  ``hit_words`` are the positions of words inside an occurrence
    of a window; ``item_ids`` are the items (as sorted, distinct strings) with
    such windows.  NULL and empty texts have no words and no hits, on either
    side.  Repeated documents each get their own row; repeated items count
    once; an item without an id marks words but is not listed.
    """
    items = saved(_fingerprinted(benchmark.select(F.col(item_id).cast("string"), F.col(item_text)), "string", None, None)
                  .where("n_words > 0"), "benchmark-fingerprints")
    short = [r[0] for r in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]  # under ten
    known = (items.select("id", F.explode("marks").alias("m"))
             .groupBy(F.col("m.print").alias("print"), F.col("m.windows").alias("item_windows"))
             .agg(F.collect_set("id").alias("items")))
    id_type = documents.schema[doc_id].dataType.simpleString()
    marked = _fingerprinted(documents.select(F.col(doc_id), F.col(text)), id_type, short, membership.bitmap(known, "print"))
    marked = saved(marked.withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")
    agreeing = F.filter(F.sequence(F.lit(0), F.lit(_AROUND - 1)),
                        lambda i: (F.get("m.windows", i) == F.get("item_windows", i)) & (F.get("m.windows", i) != 0))
    hits = (marked.select("row", F.explode("marks").alias("m")).join(known, F.col("m.print") == F.col("print"))
            .select("row", "m", "items", agreeing.alias("same")).where(F.size("same") > 0)
            .select("row", "items", F.when(
                F.col("m.windows")[0].between(1, WINDOW - 1) & (F.col("m.windows")[1] == 0),
                F.sequence(F.col("m.at"), (F.col("m.at") + F.col("m.windows")[0] - 1).cast("int")))
                .otherwise(F.sequence(F.col("m.at") - F.array_max("same"), F.col("m.at") - F.array_min("same") + WINDOW - 1))
                .alias("covered")))
    per_row = hits.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set("covered"))).alias("hit_words"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    return (marked.select("row", F.col("id").alias(doc_id), "n_words").join(per_row, "row", "left")
            .withColumns({"hit_words": F.coalesce("hit_words", none[0]), "item_ids": F.coalesce("item_ids", none[1])}))


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose text holds no benchmark passage, with all their columns."""
    keyed = documents.withColumn(ROW_KEY, row_key(documents))
    hit = contamination(keyed, benchmark, doc_id=ROW_KEY).where(F.size("hit_words") > 0).select(ROW_KEY).distinct()
    return keyed.join(hit, ROW_KEY, "left_anti").drop(ROW_KEY)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items these come from."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
