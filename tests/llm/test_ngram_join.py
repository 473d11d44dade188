"""Components of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tidemark.llm import ngram_join, spans

SCHEMA = "doc_id long, text string, node string, n int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    least = {k: min((d for d in g if d is not None), default=None) for k, g in groups.items()}
    return sorted(((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)), key=repr)


def components(spark, rows, size, percent):
    found = ngram_join.similar_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), size, percent)
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.mark.parametrize("size, percent, often, block", [(3, 90, 32, 2_048), (5, 80, 32, 3), (3, 90, 3, 2), (5, 80, 0, 2_048), (3, 80, 60_000, 1)])
def test_edited_copies(spark, monkeypatch, size, percent, often, block):
    monkeypatch.setattr(ngram_join, "OFTEN", often)
    monkeypatch.setattr(ngram_join, "_BLOCK_NODES", block)
    random.seed(size * percent)
    rows = []
    for base in range(8):
        text = [random.choice("abcdefghijklmnop") * 2 for _ in range(random.choice([4, 12, 40, 130, 300]))]
        for _ in range(12):
            words = list(text)
            for _ in range(random.randint(0, 1 + len(words) // 30)):
                words[random.randrange(len(words))] = random.choice("qrstuv")
            rows.append((len(rows), " ".join(words[:random.randint(len(words) * 9 // 10, len(words))])))
    assert components(spark, rows, size, percent) == expected(rows, size, percent)


def test_odd_rows(spark):
    long = "word%d " * 400 % tuple(range(400))
    rows = [(9, "one two"), (4, "One\tTWO"), (None, "one two"), (3, None), (2, ""), (1, " \n "), (7, "one"), (7, "one"), (None, "alone here"),
            (8, long), (5, long + "more"), (6, long * 50), (0, "one two three")]
    assert components(spark, rows, 3, 90) == expected(rows, 3, 90)
    assert components(spark, [], 3, 90) == []


def test_given_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        found = sorted((tuple(r) for r in ngram_join.similarity_report(spark, folder).collect()), key=repr)
        assert found == expected(rows, 3, 90)


def test_one_of_each_keeps_the_first_and_the_columns(spark):
    text = "a b c d e f g h i j k l"
    rows = [(3, text), (2, text.upper()), (2, text.upper()), (5, "x y"), (5, "x y"), (6, None), (7, ""), (None, text), (None, "p q")]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    kept = ngram_join.one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.where("doc_id is not null").collect()) == [(2, text.upper()), (5, "x y"), (6, None), (7, "")]
    assert [r["text"] for r in kept.where("doc_id is null").collect()] == ["p q"]


def test_sets_of_unlike_size_share_a_key():
    frequent = np.sort(spans.mix(np.arange(1, 71, dtype=np.uint64)) | np.uint64(1 << 63))
    for first in range(40):
        assert np.intersect1d(ngram_join._index_keys(frequent, 40), ngram_join._index_keys(frequent[first:first + 31], 40)).size
