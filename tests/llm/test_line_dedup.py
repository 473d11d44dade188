"""Repeated lines against a comparison of every line with all earlier ones."""

import random

from tidemark.llm.line_dedup import MIN_CHARS, MIN_WORDS, without_repeated_lines

SCHEMA = "doc_id long, text string, line string, row int"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(rows):
    seen, out = [], {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        dropped = []
        for n, line in enumerate((text or "").split("\n")):
            line = line.strip(" ")
            words = line.split(" ")
            if len(line) < MIN_CHARS:
                continue
            if any(line == x or min(len(words), len(w)) >= MIN_WORDS - 1 and one_edit(words, w) for x, w in seen):
                dropped.append(n)
            seen.append((line, words))
        out[doc] = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in dropped)
    return out


def run(spark, rows):
    found = without_repeated_lines(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    assert found.columns == ["doc_id", "text", "line", "row", "dropped_lines"]
    return found.select("doc_id", "text").collect()


def test_odd_rows(spark):
    long = "a line of quite a few words that will come again later on"
    rows = [(2, f"{long}\nshort\n  {long}  \nonly once in here"), (1, f"first of all\n{long.replace('quite', 'rather')}"),
            (3, None), (4, ""), (5, "\n\n"), (6, "short\nshort"), (None, "only once in here"), (7, long + " again"),
            (8, "first of all"), (9, "word " * 30_000), (10, "another one"), (10, "another one")]
    found = run(spark, rows)
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["text"] for r in found} == expected(rows)


def test_random_edits(spark):
    random.seed(5)
    base = [[random.choice("abcdefgh") * 3 for _ in range(random.randint(8, 14))] for _ in range(12)]
    rows = []
    for doc in range(60):
        lines = []
        for _ in range(3):
            words = list(random.choice(base))
            for _ in range(random.randint(0, 2)):
                at = random.randrange(len(words))
                words[at:at + random.randint(0, 1)] = random.choice([[], ["new"], ["odd"]])
            lines.append(" ".join(words))
        rows.append((doc, "\n".join(lines)))
    assert {r["doc_id"]: r["text"] for r in run(spark, rows)} == expected(rows)


def test_bounds_can_be_set(spark):
    docs = spark.createDataFrame([(1, "Copyright 2021 Acme Inc\nyes"), (2, "Copyright 2022 Acme Inc\nyes\nno")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs, min_chars=3, min_words=4).collect()}
    assert found == {1: "Copyright 2021 Acme Inc\nyes", 2: "no"}


def test_empty_table(spark):
    assert run(spark, []) == []
