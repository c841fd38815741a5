"""Training-data jobs over the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    kneser_ney,
    sentencepiece_fst,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    vantage_points,
    vector_join,
    warc,
)
from marquee.llm.blocks import SPACES, read_table
from marquee.session import new_work_dir


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str = "doc_id") -> Column:
    """One of five folds, by the id's CRC-32."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = sentencepiece_fst.encode_and_decode(docs, tokenizer("piece_bpe_32k.model"))
    return coded.select("row.doc_id", "ids", "n_tokens", "decoded")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 0."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(fold() != 0))
    return toxicity.score(docs, model).select(
        "row.doc_id",
        (F.coalesce(fold("row.doc_id"), F.lit(0)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "), F.lit(" "))
    return substring_dedup.remove_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def document_perplexity(spark: SparkSession, folder: str, order: int = 2) -> DataFrame:
    """Language-model score of every document; the model is counted outside fold 1.

    With ``order`` 3 a word is predicted from two others; counting then writes about six times
    the size of the documents to disk, against two times with 2.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = kneser_ney.count(docs.where(F.coalesce(fold(), F.lit(0)) != 1), order)
    held_out = (F.coalesce(fold(), F.lit(0)) == 1).alias("held_out")
    return kneser_ney.score(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal payloads once, and read the records back."""
    archive = new_work_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = warc.write_archives(read_table(spark, folder, "pages"), archive, date)
    return warc.read_archives(index).drop("payload")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vector_join.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.9)


def nearest_vectors(spark: SparkSession, folder: str, relax: float = 1.0) -> DataFrame:
    """The 20 embeddings with the largest inner product for every 20th one."""
    return vantage_points.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, relax=relax)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
