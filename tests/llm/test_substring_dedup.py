"""Repeated byte strings against a table of all of them, and the merge against a sort."""

import hashlib
import os
import random

from tidemark.llm import substring_dedup

SCHEMA = "doc_id long, text string, row int, spans string"


def expected(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49 if doc is not None else 0):
            w = data[i:i + 50]
            first[w] = min(doc, first.get(w, doc))
    found = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49 if doc is not None else 0):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        found.append((doc, len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(found, key=repr)


def report(spark, folder):
    return sorted((tuple(r) for r in substring_dedup.repeat_report(spark, str(folder)).collect()), key=repr)


def test_passages_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_RUN_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "_PART_SUFFIXES", 50)
    random.seed(4)
    word = lambda n: "".join(random.choice("abcdeü ") for _ in range(n))
    passages = [word(n) for n in (49, 50, 51, 70, 200)]
    rows = [(random.randrange(60), word(random.randrange(40)) + random.choice(passages)[random.choice([0, 0, 1, 10]):] + word(random.randrange(90))
             + random.choice(passages)) for _ in range(80)]
    rows += [(99, None), (98, ""), (None, passages[4]), (3, passages[4]), (3, passages[4]), (97, "a" * 5000), (96, "a" * 51), (95, "\0" * 60), (94, "\0" * 55)]
    spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert report(spark, tmp_path) == expected(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert report(spark, tmp_path) == []


def test_given_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert report(spark, folder) == expected(rows)


def test_merge_is_a_sort_with_shared_prefixes():
    random.seed(6)
    runs = []
    for _ in range(7):
        keys = sorted("".join(random.choice("ab") for _ in range(8)).encode() for _ in range(random.randrange(30)))
        runs.append(([len(os.path.commonprefix([a, b])) for a, b in zip([b"", *keys], keys)], keys, keys))
    out = list(substring_dedup.merged(runs))
    keys = [k for _, k, _ in out]
    assert keys == sorted(k for r in runs for k in r[1])
    assert [n for n, _, _ in out] == [len(os.path.commonprefix([a, b])) for a, b in zip([b"", *keys], keys)]
