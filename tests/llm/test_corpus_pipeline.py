"""The corpus pipeline on small documents; all texts are made up, "zorgish" and "quaffling" stand for insults."""

import pytest

import corpus_pipeline
from tests.llm.test_operators_llm import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, ids string, `row` int, digest int, score string"
PASSAGE, ITEM = prose(900, 60), f"{prose(901, 20).capitalize()}. {prose(902, 6)}"


def _documents():
    texts = {i: prose(i, 120) for i in range(60)}
    texts |= {i: f"{prose(i, 40)} zorgish {prose(i + 500, 40)} quaffling zorgish" for i in range(60, 100)}
    texts |= {200: prose(1, 120), 201: prose(1, 120).upper(), 202: f"{prose(2, 120)} a"}  # copies of 1 and 2
    texts |= {210: f"{prose(210, 200)} {PASSAGE} {prose(310, 200)}", 211: f"{prose(211, 200)} {PASSAGE}"}
    texts |= {220: f"{prose(220, 100)} {ITEM} {prose(320, 100)}"}
    texts |= {230: None, 231: "", 232: " \n", 233: prose(233, 60_000), 234: "é日本 " + "x" * 5_000}
    return [(i, t, None, "web", len(t or ""), "own", 1, None, "x") for i, t in texts.items()]


def _written(spark, folder, documents):
    labels = [(i, 1, int(i >= 60)) for i in range(100)] + [(None, None, None), (1, None, None)]
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_bad_documents_go_and_clean_ones_stay(spark, scratch):
    documents = _documents()
    odd = [(None, prose(240, 90), None, None, None, None, None, None, None)] + documents[5:6]  # no id; a repeated row
    rows = corpus_pipeline.run(spark, _written(spark, scratch, documents + odd)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found)
    assert set(found) == {*range(60), 210, 211, 230, 233, 234, None}
    texts = {r[0]: r[1] for r in documents}
    assert all(found[i].decoded == texts[i] for i in (*range(60), 233, 234))
    assert found[210].decoded.split() == prose(210, 200).split() + prose(310, 200).split()
    assert found[211].decoded.split() == prose(211, 200).split()
    assert found[230].ids == [] and found[3].source == "web" and found[3].row == 1 and found[3].score == "x"


def test_an_empty_corpus_stays_empty(spark, scratch):
    assert corpus_pipeline.run(spark, _written(spark, scratch, [])).count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_stages_keep_the_columns(spark, scratch, stage):
    folder = _written(spark, scratch, _documents()[:5])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs, folder).dtypes == docs.dtypes
