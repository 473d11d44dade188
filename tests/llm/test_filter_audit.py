"""Filter interactions against SQL, and against filters applied one after another."""

from itertools import permutations

import pytest

from tests.oracle import compare, duck
from tidemark.llm import filter_audit, skew

DOCUMENTS = "doc_id long, text string, lang string, quality string"
LABELS = "doc_id long, quality int, toxic int"


def test_given_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert compare(filter_audit.interaction_report(spark, folder), duck(folder), filter_audit.INTERACTION_SQL) is None


def failed(doc, text, rows):
    words = text.split()
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in rows)}.items() if fails}


@pytest.mark.parametrize("rows_per_task", [2, 2_000])
def test_filters_in_turn(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    long = " ".join(f"w{i}" for i in range(300))
    texts = [long, long, long + " #", "short", "", None, long.upper(), "same " * 500, "same " * 500, "żABC \U0001f600", long + " é"]
    rows = [(i, text, "en" if i % 3 else None, "x") for i, text in enumerate(texts * 2)] + [(3, "short", "en", "x"), (3, "short", "en", "x"), (None, long, "", "x"), (None, long, "de", "x")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(12)] + [(1, 1, None), (99, 1, 1), (None, 1, 1)]
    good, toxic = ({d for d, *v in labels if v[i] == 1 and d is not None} for i in (0, 1))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()}
    expected, total = {}, {}
    for part in ("", "en", "de"):
        own = [(d, failed(d, t or "", rows)) for d, t, lang, _ in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, stay = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                expected[part, order, step] = (len(stay), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                               sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
                total[part, name] = total.get((part, name), 0) + len(gone)
                left = stay
    assert found == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_empty_table(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0
