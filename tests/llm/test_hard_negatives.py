"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest

from tests.oracle import compare, duck
from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double"


@pytest.fixture(params=[2_048, 20])
def leaf_rows(request, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", request.param)


def test_given_table(spark, sf001, leaf_rows):
    assert compare(hard_negatives.mined(spark, sf001), duck(sf001), hard_negatives.HARD_NEGATIVES_SQL) is None


def expected(rows):
    usable = {r[:3] for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])}
    usable = sorted((i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in usable)
    found = []
    for anchor, label, a in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, of) for i, of, b in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -s) for s, i, of in scored if of != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            found += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame([(i, None if v is None else list(v), label, "x", 1.0) for i, v, label in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(table, "vec_id % 10 = 0").collect()))


def test_odd_vectors(spark, leaf_rows):
    numbers = np.random.default_rng(5)
    rows = [(i, tuple((numbers.integers(-3, 9, 3) / 4).tolist()), int(numbers.integers(3))) for i in range(150)]
    rows += [(i, (0.5, 1.0, 0.25), i % 2) for i in range(150, 260)]  # one vector many times
    rows += [(300, (0.0, 0.0, 0.0), 1), (310, (-1.0, -1.0, -1.0), 1), (320, (90.0, 1.0, 2.0), 2), (330, (1.0, 2.0), 0), (331, (), 0)]
    rows += [(340, None, 1), (341, (1.0, None, 1.0), 1), (342, (1.0, float("nan"), 1.0), 1), (343, (float("inf"), 1.0, 1.0), 1), (350, (1.0, 1.0, 1.0), None), (None, (1.0, 1.0, 1.0), 1)]
    rows += [rows[10], rows[11], rows[160]]
    assert mined(spark, rows) == expected(rows) != []


def test_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, (1.0, 0.0), 1)]) == []
    assert mined(spark, [(0, (1.0, 0.0), 1), (1, (1.0, 0.0), 1), (2, (0.5, 0.5), 2)]) == [(0, 1, 1, 2, 65536, 32768)]


def test_ranges_leave_subtrees_out(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 50)
    numbers = np.random.default_rng(3)
    vectors = (numbers.standard_normal((20, 6)) * 20)[numbers.integers(20, size=2000)] + numbers.standard_normal((2000, 6))
    radius = float(np.sqrt((vectors ** 2).sum(1).max()))
    lifted, leaves = hard_negatives._lifted(vectors, radius), hard_negatives.count()
    root = hard_negatives._grown(lifted[:500], 4, hard_negatives.count(), leaves)
    leaf, tree = hard_negatives._leaf_of(root, lifted), hard_negatives._Tree(root, next(leaves), radius, {})
    for split, point, part, least, greatest in hard_negatives._ranges(root, lifted, leaf):
        found = tree.ranges.setdefault(int(split), (np.full((8, 8), np.inf), np.full((8, 8), -np.inf)))
        found[0][point, part], found[1][point, part] = least, greatest
    distances = hard_negatives._distances(lifted, lifted[:100])
    near, far = np.full(100, 10.0), np.full(100, 14.0)
    visits = {(int(i), int(own)) for i, who, _ in hard_negatives._possible(tree, root, lifted[:100], near, far, np.arange(100), near) for own in who}
    needed = {(int(leaf[row]), int(own)) for row, own in zip(*np.nonzero((distances >= near) & (distances <= far)))}
    assert needed <= visits and len(visits) < 100 * tree.leaves / 2
