"""The toxicity and quality models: held-out accuracy, and defined results for odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import quality, toxicity
from tidemark.llm.spans import chunks


@pytest.mark.parametrize("report, label, at_least", [(toxicity.toxicity_report, "toxic", 0.9), (quality.quality_report, "quality", 0.95)])
def test_held_out_accuracy(spark, sf001, report, label, at_least):
    rows = report(spark, sf001)
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held_out = rows.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    right, n = held_out.selectExpr(f"avg(cast(predicted = {label} as int))", "count(*)").first()
    assert n > 50 and right >= at_least
    assert rows.where("score < 0 or score > 1 or score is null or isnan(score)").count() == 0


@pytest.mark.parametrize("report", [toxicity.toxicity_report, quality.quality_report])
def test_odd_rows_and_missing_labels(spark, tmp_path, odd, report):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert report(spark, odd).count() == n
    documents = [(1, None, "x"), (1, None, "x"), (None, "some text", "y"), (2, "", None), (3, "ab " * 200_000, None)]
    spark.createDataFrame(documents, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = report(spark, str(tmp_path)).collect()
    assert len(rows) == 5 and {r["score"] for r in rows} == {0.5} and not any(r["held_out"] for r in rows if r["doc_id"] is None)


def test_toxic_documents_go_and_others_keep_their_columns(spark):
    # Made up for the test.
    rows = [(f"you {'utter fool' if i % 2 else 'kind soul'} number {i}", i % 2) for i in range(60)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    documents = spark.createDataFrame([(1, "such an utter fool", 5), (1, "what a kind soul", 6), (2, None, 7)], "doc_id long, text string, score int")
    kept = toxicity.without_toxic(documents, model, 0.5)
    assert kept.columns == documents.columns
    assert 6 in {r["score"] for r in kept.collect()} and 5 not in {r["score"] for r in kept.collect()}


def test_flat_trees_follow_the_cuts():
    values = np.column_stack([np.arange(200.0) // 10, np.zeros(200)])
    trees = quality.grow(values, (values[:, 0] >= 12).astype(float))
    assert ((quality.predict(trees, values) > 0.5) == (values[:, 0] >= 12)).all()


def test_statistics_do_not_depend_on_neighbouring_texts():
    texts = ["One two two.", "", "ÜBER | 12!", "x"]
    together = np.vstack([quality.statistics(c) for c in chunks(pa.array(texts))])
    alone = np.vstack([quality.statistics(c) for t in texts for c in chunks(pa.array([t]))])
    assert np.allclose(together, alone)
