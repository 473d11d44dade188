"""Encoding through the word table against the tokenizer run on whole texts."""

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows):
    tokenizer, found = Tokenizer.from_file(FILE), []
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        found.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                      hashlib.sha256(decoded.encode()).hexdigest()))
    return sorted(found, key=repr)


def report(spark, folder):
    return sorted((tuple(r) for r in bpe.encoding_report(spark, str(folder)).collect()), key=repr)


ODD = [None, "", " \n\t ", "Hello, World! it's 2026", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ Σ", "é ́x", "x 　y   z",
       " ", "日本語 text", "İstanbul ǅ", "\x00\x01 \x1f", "word " * 50_000, "x" * 20_000, "Hello, World! it's 2026"]


def test_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 500)
    rows = [(i // 2 if i else None, t) for i, t in enumerate(ODD)]
    spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, tokens string, block int").write.parquet(f"{tmp_path}/documents.parquet")
    assert report(spark, tmp_path) == expected(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert report(spark, tmp_path) == []


def test_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert report(spark, folder) == expected(rows)
