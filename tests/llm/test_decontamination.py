"""Benchmark passages against a plain search for every window in every text."""

import hashlib
import re

from tidemark.llm.decontamination import contamination_report, decontaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(documents, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    rows = []
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= ids
        listed = sorted(str(x) for x in found if x is not None)
        rows.append((doc, len(w), len(hit), len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=repr)


def report(spark, tmp_path, documents, items):
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return sorted((tuple(r) for r in contamination_report(spark, str(tmp_path)).collect()), key=repr)


PASSAGE = "One two three four five six seven eight nine ten eleven twelve thirteen"


def test_passages_and_odd_rows(spark, tmp_path):
    documents = [
        (1, f"before {PASSAGE.upper()} after"), (2, "two three four five six seven eight nine ten"),
        (3, "x two, three four five. six seven eight nine ten eleven y"), (4, None), (5, ""), (6, "short item here"),
        (6, "a short Item, again short item"), (None, PASSAGE), (7, PASSAGE + " " + PASSAGE), (7, PASSAGE + " " + PASSAGE),
        (8, "Größe " * 12), (9, "one two three four five six seven eight nine"), (10, "ten eleven twelve thirteen"),
        (11, "filler " * 3000 + PASSAGE), (12, "solo"),
    ]
    items = [(1, PASSAGE), (2, "short item"), (10, PASSAGE), (10, PASSAGE), (3, None), (4, " ,. "), (None, "solo"),
             (5, "größe größe größe größe größe größe größe größe größe größe größe"), (6, "nowhere to be found at all")]
    assert report(spark, tmp_path, documents, items) == expected(documents, items)


def test_empty_tables(spark, tmp_path):
    assert report(spark, tmp_path / "a", [], [(1, PASSAGE)]) == []
    assert report(spark, tmp_path / "b", [(1, PASSAGE)], []) == expected([(1, PASSAGE)], [])


def test_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        got = sorted((tuple(r) for r in contamination_report(spark, folder).collect()), key=repr)
        assert got == expected(documents, items)
        assert any(r[-1] for r in got)


def test_filter_keeps_columns_and_clean_rows_with_a_repeated_id(spark):
    documents = spark.createDataFrame([(1, PASSAGE, "a", 0), (1, "clean", "b", 0), (None, None, "c", 0)],
                                      "doc_id long, text string, item_id string, n_words int")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = decontaminated(documents, items)
    assert kept.columns == documents.columns
    assert sorted(r["item_id"] for r in kept.collect()) == ["b", "c"]
