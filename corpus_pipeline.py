"""Cleans a corpus of documents and encodes it for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps; ``run`` writes each
result as Parquet into the cluster's shared folder and reads it again for the next stage.

Defined results: NULL and empty texts are clean, and one of them stays, as near duplicates of
each other; rows without an id are kept like others; an empty table gives an empty one; extra
columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, sentencepiece_fst, simhash, substring_dedup, toxicity
from marquee.llm.blocks import read_table
from marquee.llm.jobs import tokenizer
from marquee.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is under 0.5; learns from all labelled documents."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model, keep_text=True).where("score < 0.5").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 35 words that occur elsewhere."""
    cut = substring_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text"))
    own = {"text", "n_chars"}
    return cut.select(*[
        F.col(c).cast(docs.schema[c].dataType).alias(c) if c in own else F.col(f"row.`{c}`") for c in docs.columns
    ])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to, in place of columns so named."""
    coded = sentencepiece_fst.encode_and_decode(docs, tokenizer("piece_bpe_32k.model"))
    own = ["ids", "n_tokens", "decoded"]
    return coded.select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in {"text", *own}], *own)


STAGES = [
    ("toxicity", without_toxic),
    ("SimHash near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
