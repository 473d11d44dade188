"""Byte-pair encoding and decoding of a corpus through a table of its distinct words.

Splitting at ASCII white space cuts a text into words that the tokenizer
treats independently.  Texts are gathered into blocks; each block lists its
distinct words and stores every text as positions in that list.  The lists are
dealt out by word, so that each distinct word of the corpus is encoded once, and
its ids return to the blocks' lists by position.  Decoding looks up the piece of
every id.  Word lists and positions travel compressed, not as a row per word.

This holds for tokenizers that drop white space and have no decoder of their
own, whose decoded text is the pieces with a blank between them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.tables import saved, table

BLOCK_BYTES = 24 << 20
_ENCODE_AT_ONCE = 2000
_GROUP_WORDS = 500_000


class _Numbers(dict):
    """Numbers words from 0 in the order in which they first appear."""

    def __init__(self):
        self.next = count().__next__

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.next()
        return number


def _compressed(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.Codec("zstd", compression_level=12).compress(data, asbytes=True)


def _decompressed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


def _packed(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers; each of their four bytes goes into a run of its own, as the high ones are mostly zero."""
    return _compressed(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompressed(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _by_frequency(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes for word numbers given by first appearance, and the order in which the codes take the words.

    Frequent words get low codes.  Words that occur once come last and share the
    code 0, as they appear in order.
    """
    times = np.bincount(numbers)
    order = np.argsort(-times, kind="stable")
    codes = np.empty(len(times), np.int64)
    codes[order] = np.arange(1, len(times) + 1)
    codes[times == 1] = 0
    return codes[numbers], order


def _positions(codes: np.ndarray) -> np.ndarray:
    """Undo ``_by_frequency``: where each word stands in that order."""
    once = codes == 0
    return np.where(once, codes.max(initial=0) + np.cumsum(once), codes).astype(np.int64) - 1


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all items of the given runs, one run after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _blocks(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per block: its ids, the word numbers of each text, and the words by number."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, serial, ids, numbers, codes, size = TaskContext.get().partitionId(), count(), [], _Numbers(), [], 0

        def block() -> pa.RecordBatch:
            kept = pa.concat_arrays(ids)
            flat, order = _by_frequency(np.concatenate(codes))
            words = list(numbers)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | next(serial)]), one(kept), one(pa.array([len(c) for c in codes], pa.int32())),
                 pa.array([_packed(flat)], pa.binary()),
                 pa.array([_compressed(b" ".join(map(words.__getitem__, order.tolist())))], pa.binary()), pa.array([len(words)])],
                ["block", "ids", "lengths", "numbers", "words", "n_words"])

        for batch in batches:
            first = 0
            for row, value in enumerate(batch.column(1).cast(pa.binary())):
                found = (value.as_py() or b"").split()
                codes.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
                size += len(value.as_py() or b"")
                if size >= BLOCK_BYTES:
                    ids.append(batch.column(0).slice(first, row + 1 - first))
                    yield block()
                    first, ids, numbers, codes, size = row + 1, [], _Numbers(), [], 0
            if first < batch.num_rows:
                ids.append(batch.column(0).slice(first))
        if codes:
            yield block()

    return documents.select(doc_id, text).mapInArrow(
        run, f"block bigint, ids array<{id_type}>, lengths array<int>, numbers binary, words binary, n_words bigint")


def _encoded_words(blocks: DataFrame, definition: str) -> DataFrame:
    """Ids of the words of each block, as several rows of (of_block, numbers, lengths, tokens)."""
    groups = 1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // _GROUP_WORDS
    shared = blocks.sparkSession.sparkContext.broadcast(definition)  # the tokenizer's own file

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _decompressed(words).split()
                group = np.fromiter(map(crc32, words), np.uint32, len(words)) % groups
                order = np.argsort(group, kind="stable")
                own, first = np.unique(group[order], return_index=True)
                for g, numbers in zip(own.tolist(), np.split(order, first[1:])):
                    text = b" ".join(map(words.__getitem__, numbers.tolist()))
                    row = {"group": g, "block": block, "numbers": _packed(np.diff(numbers, prepend=0)), "words": _compressed(text)}
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("group", pa.int64()), ("block", pa.int64()), ("numbers", pa.binary()), ("words", pa.binary())])

    def encode(lists: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, numbers, listed = _tokenizer(shared.value), _Numbers(), []
        for words in lists.column("words").to_pylist():
            words = _decompressed(words).split()
            listed.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        distinct, ids = list(numbers), []
        for first in range(0, len(distinct), _ENCODE_AT_ONCE):
            part = [word.decode() for word in distinct[first:first + _ENCODE_AT_ONCE]]
            ids += [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        lengths, flat = np.array([len(x) for x in ids]), np.concatenate(ids)
        starts = np.cumsum(lengths) - lengths
        return pa.table({"of_block": lists.column("block"), "numbers": lists.column("numbers"),
                         "lengths": pa.array([_packed(lengths[own]) for own in listed], pa.binary()),
                         "tokens": pa.array([_packed(flat[_places(starts[own], lengths[own])]) for own in listed], pa.binary())})

    return (blocks.select("block", "words").mapInArrow(deal, "group bigint, block bigint, numbers binary, words binary")
            .groupBy("group").applyInArrow(encode, "of_block bigint, numbers binary, lengths binary, tokens binary"))


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded(documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: id, ``n_tokens``, ``tokens`` and ``decoded``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, and
    ``decoded`` the text that they stand for.  NULL and empty texts have none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _tokenizer(definition)
    if tokenizer.decoder is not None:
        raise ValueError("tokenizers with a decoder of their own are not supported")
    pieces = [(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    vocabulary = documents.sparkSession.sparkContext.broadcast(pieces)  # fixed by the tokenizer
    id_type = documents.schema[doc_id].dataType.simpleString()

    blocks = saved(_blocks(documents, doc_id, text), "word-blocks")
    tokens = _encoded_words(blocks, definition)

    def place(texts: pa.Table, words: pa.Table) -> pa.Table:
        column = lambda name: [_unpacked(x) for x in words.column(name).to_pylist()] or [np.zeros(0, "<u4")]
        listed = np.concatenate([np.cumsum(x, dtype=np.int64) for x in column("numbers")])
        size, flat = np.concatenate(column("lengths")).astype(np.int64), np.concatenate(column("tokens"))
        lengths, starts = np.zeros((2, len(listed)), np.int64)
        lengths[listed], starts[listed] = size, np.cumsum(size) - size
        pieces, ends = list(map(vocabulary.value.__getitem__, flat.tolist())), starts + lengths
        decoded = [b" ".join(pieces[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        numbers = _positions(_unpacked(texts.column("numbers")[0].as_py()))
        counts, all_tokens, all_text, first = [], [], [], 0
        for n in texts.column("lengths")[0].as_py():
            own = numbers[first:first + n]
            own = own[lengths[own] > 0]  # words of exotic white space alone have no tokens
            at = _places(starts[own], lengths[own])
            counts.append(len(at))
            all_tokens.append(flat[at].tobytes())
            all_text.append(b" ".join(map(decoded.__getitem__, own.tolist())))
            first += n
        ids = texts.column("ids").combine_chunks().flatten()
        return pa.table([ids, pa.array(counts, pa.int64()), pa.array(all_tokens, pa.binary()),
                         pa.array(all_text, pa.binary()).cast(pa.string())], ["id", "n_tokens", "tokens", "decoded"])

    return (blocks.select("block", "ids", "lengths", "numbers").groupBy("block").cogroup(tokens.groupBy("of_block"))
            .applyInArrow(place, f"id {id_type}, n_tokens bigint, tokens binary, decoded string")
            .withColumnRenamed("id", doc_id))


def encoding_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the decoded text.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    found = encoded(table(spark, data_dir, "documents"),
                    tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
