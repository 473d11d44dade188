"""Projected search against all inner products."""

import numpy as np

from tidemark.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def brute(rows, k=20):
    rows = sorted({(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)})
    ids, vectors, found = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float), {}
    for i, q in rows:
        if i % 20 == 0:
            scores = np.einsum("ij,j->i", vectors, np.array(q, dtype=float))
            order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != i][:k]
            found[i] = [(int(ids[j]), scores[j]) for j in order]
    return found


def run(spark, folder):
    found = {}
    for r in sorted(neighbours.neighbour_report(spark, str(folder)).collect()):
        assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    return found


def test_recall_on_the_given_tables(spark, sf001, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 10)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, got = brute(rows), run(spark, sf001)
    assert want.keys() == got.keys()
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    exact = {(q, i): s for q in want for i, s in brute(rows, len(rows))[q]}
    assert all(abs(exact[q, i] - s) < 1e-12 for q in got for i, s in got[q])


def test_odd_vectors_ties_and_lengths(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 2.0]), (40, None), (60, [0.0, 0.0]), (80, [None, 1.0]), (100, [float("nan"), 1.0]),
            (120, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [3.0, 1.0]), (7, [3.0, 1.0])] + [(i, [2.0, 2.0]) for i in range(30, 60) if i != 40]
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, got = brute(rows), run(spark, tmp_path)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert run(spark, tmp_path) == {}
