"""Each stage of the corpus pipeline acts on what the one before kept."""

import corpus_pipeline
from tidemark.llm import decontamination, ngram_join
from tidemark.llm.tables import saved, table


def test_stages_in_turn(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2 and kept[1] < kept[0] and kept[4] < kept[3]
    assert docs.where("n_chars <> length(text)").count() == 0
    assert decontamination.contamination(docs, table(spark, sf001, "benchmark")).where("size(hit_words) > 0").count() == 0
    assert ngram_join.similar_documents(docs).where("doc_id <> component_id").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == kept[-1] and tokens.where("length(tokens) <> 4 * n_tokens").count() == 0


def test_copies_with_short_and_blank_lines_go_whole(spark):
    text = "Haanth.\n\nThe ferry leaves from the old pier at noon.\n \t\nOk."
    rows = [(1, text), (2, text), (3, "\n\nThe ferry leaves from the old pier at noon.\n"), (4, "Ok.\nHaanth."),
            (9, "The ferry leaves from the old pier at noon.\n  Ok. "), (5, "The ferry leaves from the old pier at noon.\nAt one."), (6, None), (7, "\n"), (8, text), (8, text)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: text, 4: "Ok.\nHaanth.", 5: "At one.", 6: None, 7: "\n"}


def test_tokens_come_with_their_text(spark):
    docs = spark.createDataFrame([(1, "the old pier"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found[1].replace("</w>", "").replace(" ", "") == "theoldpier" and not found[2]


def test_odd_and_empty_tables(spark, odd, tmp_path):
    assert corpus_pipeline.run(spark, odd).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], table(spark, odd, name).schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
