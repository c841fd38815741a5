"""Operators on rows without ids, repeated rows, empty tables and columns named like their own.

All texts are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from marquee.llm import (
    chat, decontamination, kneser_ney, sentencepiece_fst, simhash, substring_dedup, token_counts, toxicity, vector_join, warc,
)
from tests.llm.test_operators_llm import prose

#: Names that the operators use for their own results and helpers.
CLASHING = [
    "row", "digest", "fingerprint", "code", "component", "component_id", "n_tokens", "n_words", "spans", "score", "id", "part", "low", "copies"
]
TEXT = prose(1, 80)


def with_columns(df, names):
    return df.withColumns({c: F.lit(i) for i, c in enumerate(names)})


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, TEXT), (1, TEXT), (1, TEXT), (1, prose(2, 80)), (None, None), (2, None)]
    return with_columns(spark.createDataFrame(rows, "doc_id long, text string"), CLASHING)


def _sorted(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_encoding_and_counts(docs, model_file):
    coded = sentencepiece_fst.encode_and_decode(docs, model_file)
    assert _sorted(coded, "row.doc_id", "decoded") == sorted([(r.doc_id, r.text or "") for r in docs.collect()], key=str)
    assert _sorted(coded, "row.doc_id", "n_tokens") == _sorted(token_counts.count_tokens(docs, model_file), "doc_id", "n_tokens")
    assert sentencepiece_fst.encode_and_decode(docs.limit(0), model_file).count() == 0


def test_toxicity(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1), (2, 0), (77, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = toxicity.score(docs, model)
    assert scores.count() == 6 and scores.where("score BETWEEN 0 AND 1").count() == 6
    assert toxicity.score(docs.limit(0), model).count() == 0
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert all(r.score == pytest.approx(0.5) for r in toxicity.score(docs, unlabelled).collect())


def test_language_model(docs):
    rows = kneser_ney.score(docs, kneser_ney.count(docs)).collect()
    assert len(rows) == 6 and len({r.score for r in rows if r.n_tokens == 1}) == 1
    assert kneser_ney.score(docs.limit(0), kneser_ney.count(docs)).count() == 0


def test_archives(spark, scratch):
    rows = [(None, None, "a"), (1, "u", "a"), (2, "u", "a"), (2, "u", "a"), (3, "u", None), (None, "u", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = with_columns(pages, ["payload", "sha", "kept", "refers_to", "bundle"])
    found = warc.read_archives(warc.write_archives(pages, scratch, "2024-01-01T00:00:00Z"))
    assert _sorted(found.where("page_id IS NOT NULL"), "page_id", "record_type", "refers_to") == [
        (1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "response", None)
    ]
    assert found.where("page_id IS NULL").count() == 2


def test_near_duplicate_documents(docs):
    found = simhash.near_duplicates(docs)
    assert _sorted(found, "doc_id", "component_id") == sorted([(None, 1), (1, 1), (1, 1), (1, 1), (None, 2), (2, 2)], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and _sorted(kept, "text") == sorted([(None,), (TEXT,), (prose(2, 80),)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    found = substring_dedup.remove_repeats(docs)
    assert _sorted(found, "row.doc_id", "n_words", "n_removed") == sorted(
        [(None, 80, 80), (1, 80, 80), (1, 80, 80), (1, 80, 0), (None, 0, 0), (2, 0, 0)], key=str
    )


def test_leaks(spark, docs):
    items = spark.createDataFrame([(5, TEXT), (5, TEXT), (None, TEXT), (6, None)], "item_id long, text string")
    items = with_columns(items, CLASHING)
    leaks = decontamination.find_leaks(docs, items)
    assert set(_sorted(leaks, "doc_id", "item_id")) == {(None, 5), (1, 5), (None, None), (1, None)} and leaks.count() == 9
    assert _sorted(decontamination.drop_leaks(docs, items), "doc_id") == [(1,), (2,), (None,)]


def test_vectors(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.01]), (3, [2.0, 0.0]), (7, [0.0, 1.0]), (8, [1.0, 0.0, 0.0]), (None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = with_columns(vectors, ["vector", "size", "block", "cell", "links", "component", "copies", "other"])
    found = vector_join.near_duplicates(vectors).where("vec_id IS NOT NULL")
    assert _sorted(found, "vec_id", "component_id") == [(3, 3), (4, 3), (4, 3), (7, 7), (8, 8)]
    assert vector_join.near_duplicates(vectors.limit(0)).count() == 0


def test_conversations(spark):
    rows = [(None, 0, "user", "a"), (1, None, None, None), (1, 0, "assistant", ""), (1, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = with_columns(turns, ["formatted", "attachments"]).withColumn("parts", chat.text_part(F.col("text")))
    found = chat.read_back(chat.format_turns(turns))
    assert _sorted(found, "conv_id", "n_turns", "loss_chars") == [(1, 3, 0), (None, 1, 0)]
    assert chat.read_back(chat.format_turns(turns.limit(0))).count() == 0
