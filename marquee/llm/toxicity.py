"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled text: one of ordinary words, one that adds
the words typical of toxic text. A window that belongs to toxic text compresses to fewer bytes
with the second. Windows are single words, written ``REPEATS`` times so that the codec's fixed
costs do not hide the difference; inflected and compound forms still match in part. The
greatest differences of a document, and how many windows pass the threshold, are calibrated to
a probability by logistic regression on the labelled rows.

Training reads a bounded sample of labelled rows (``sample``, chosen by a hash of the id).
Scoring reads every whole text and caches the difference per distinct word and block.

Defined results: NULL and empty texts have no windows and score as documents without toxic
words; if the labels lack one class, every score is the share of toxic labels; repeated rows score alike; an empty table gives an empty one; extra
columns pass through in ``row``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import by_bytes, raw_bytes

REPEATS, LEVEL = 4, 9
#: Bytes saved from which a window counts as toxic.
THRESHOLD = 2
#: Words of ordinary text in both dictionaries.
BACKGROUND = 10_000
#: Share of the words taken as typical of toxic text that may be there by chance.
FALSE_WORDS = 0.001
#: Log-likelihood ratio that no word under it can pass that test with.
LEAST_RATIO = 10.8
_EDGES = b".,;:!?\"'()[]"
#: Windows whose difference a task keeps between blocks.
KEPT = 800_000


@dataclass
class Model:
    """Dictionaries and the calibration of document features."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


class Distance:
    """Bytes that the toxic dictionary saves on a window against the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.codecs = []
        for text in (ordinary, toxic):
            words = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.codecs.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )
        self.known: dict[bytes, int] = {}

    def learn(self, windows: set[bytes]) -> None:
        if len(self.known) > KEPT:
            self.known = {}
        a, b = (codec.compress for codec in self.codecs)
        for window in windows.difference(self.known):
            text = (b" " + window) * REPEATS + b" "
            self.known[window] = len(a(text)) - len(b(text))

    def features(self, windows: list[bytes]) -> list[float]:
        self.learn(set(windows))
        return _features(list(map(self.known.__getitem__, windows)))


def _windows(text: bytes) -> list[bytes]:
    return [w.strip(_EDGES) for w in text.lower().split()]


def _features(saved: list[int]) -> list[float]:
    """The greatest saving, the mean of the three greatest, windows over the threshold, their share."""
    top = np.sort(np.array(saved or [0]))[::-1]
    over = float((top >= THRESHOLD).sum())
    return [float(top[0]), float(top[:3].sum()) / 3, math.log1p(over), over / len(top)]


_WORDS = "place long, word binary, left long, right long"


def _in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of the texts with hashes of it and the three words on its left, and on its right.

    ``place`` packs the text's number, the word's position and, in the last bit, the label, as
    millions of these rows are shuffled. The label also enters the hashes.
    """
    for batch in by_bytes(batches, "text", 1 << 20):
        for toxic, number, text in zip(batch.column("toxic").to_pylist(), batch.column("number").to_pylist(), raw_bytes(batch, "text")):
            words = _windows(text)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            around = np.pad(hashes, 3, constant_values=np.uint64(number % (1 << 64)))  # texts that merely end alike are no copies
            sides = []
            for side in (range(4), range(3, 7)):
                context = np.full(len(words), toxic, np.uint64)
                for i in side:
                    context = (context ^ around[i : i + len(words)]) * np.uint64(0x9E3779B97F4A7C15)
                    context ^= context >> np.uint64(32)
                sides.append(context.view(np.int64))
            place = (number & 0x7FFFFFFF) << 32 | np.arange(len(words)) << 1 | toxic
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, pa.int64()), pa.array(words, pa.binary()), *map(pa.array, sides)], ["place", "word", "left", "right"]
            )


def _texts_of_words(texts: DataFrame) -> DataFrame:
    """(word, toxic, texts): in how many toxic or other texts each word occurs; copied passages count once.

    Copies are no further evidence that a word is typical. A word counts as copied where it
    came before with the same three words on its left or on its right, so that copies with
    single changed words are seen too.
    """
    found = texts.mapInArrow(_in_context, _WORDS)
    for side in ("left", "right"):
        first = F.min(F.struct("place", "word", *(["right"] if side == "left" else []))).alias("first")
        found = found.groupBy(side).agg(first).select("first.*")
    toxic = (F.col("place") % 2 == 1).alias("toxic")
    return found.where("word != X''").groupBy("word", toxic).agg(F.count_distinct(F.shiftright("place", 32)).alias("texts"))


def _ratio(a: Column, n: Column, b: Column, m: Column) -> Column:
    """Signed log-likelihood ratio of seeing a word a times among n and b times among m."""

    def term(k: Column, total: Column, p: Column) -> Column:
        return F.when(k > 0, k * F.ln(p)).otherwise(0.0) + F.when(total > k, (total - k) * F.ln(1 - p)).otherwise(0.0)

    together = (a + b) / (n + m)
    found = 2 * (term(a, n, a / n) + term(b, m, b / m) - term(a, n, together) - term(b, m, together))
    return F.when(a / n > b / m, found).otherwise(-found)


def _typical(texts: DataFrame) -> list[bytes]:
    """Words typical of toxic text, the most typical last.

    Words are weighed in Spark; only those that may pass the test come to the driver.
    """
    words = _texts_of_words(texts).groupBy("word").agg(
        *[F.coalesce(F.sum(F.when(F.col("toxic") == t, F.col("texts"))), F.lit(0)).alias(n) for t, n in ((True, "there"), (False, "elsewhere"))]
    ).checkpoint()
    # of words, as longer texts have more of each
    n, m = words.agg(F.greatest(F.sum("there"), F.lit(1)), F.greatest(F.sum("elsewhere"), F.lit(1))).first() or (1, 1)
    tested = words.where("there > 1").withColumn("ratio", _ratio(F.col("there"), F.lit(n), F.col("elsewhere"), F.lit(m)))
    likely = tested.where(F.col("ratio") > LEAST_RATIO).select("word", "ratio").collect()
    return _significant({bytes(r["word"]): r["ratio"] for r in likely}, tested.count())


def _significant(ratio: dict[bytes, float], tested: int) -> list[bytes]:
    """Those of ``tested`` words that pass Benjamini and Hochberg's step-up test, the least likely chance last.

    The bar depends on how many words are tested and significant, not on how strong the
    strongest are, so the insults of a rare language stay beside those of a common one.
    """
    ranked = sorted(ratio, key=lambda w: (-ratio[w], w))
    chance = [math.erfc(math.sqrt(max(ratio[w], 0.0) / 2)) for w in ranked]
    passed = [i for i, p in enumerate(chance, 1) if p <= FALSE_WORDS * i / tested]
    return ranked[: max(passed, default=0)][::-1]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 40) -> np.ndarray:
    """Weights (the last is the constant) by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = ridge * np.diag([1.0] * (len(w) - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
    return w


def _measured(model: Model):
    """Features of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(model.ordinary, model.toxic)
        for batch in by_bytes(batches, "text"):
            features = [distance.features(_windows(t)) for t in raw_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(features, pa.list_(pa.float64()))], ["toxic", "features"])

    return run


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> Model:
    """Train on at most ``sample`` labelled documents (doc_id, toxic).

    Words are counted and features computed in tasks. The driver receives the significant words,
    the ``BACKGROUND`` commonest ones and four numbers per document, however long the texts are.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # of rows with the same id the one with the least text hash, so that a lost task finds it again
    texts = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "toxic").agg(F.min(F.struct(F.xxhash64("text"), F.coalesce("text", F.lit("")).alias("text")))["text"].alias("text"))
        .select(F.xxhash64("doc_id").alias("number"), "toxic", "text").repartition("number").checkpoint()
    )
    n, m = (texts.where(F.col("toxic") == t).count() for t in (True, False))
    if not n or not m:
        share = (n + 0.5) / (n + m + 1)
        return Model(b" ", b" ", np.zeros(4), np.ones(4), np.array([0, 0, 0, 0, math.log(share / (1 - share))]))
    common = (
        texts.where(~F.col("toxic")).mapInArrow(_distinct_words, "word binary").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "word").limit(BACKGROUND).collect()
    )
    ordinary = b" " + b" ".join(bytes(r["word"]) for r in common) + b" "
    model = Model(ordinary, b" " + b" ".join(_typical(texts)) + ordinary, np.zeros(4), np.ones(4), np.zeros(5))
    rows = texts.select("toxic", "text").mapInArrow(_measured(model), "toxic boolean, features array<double>").collect()
    x, toxic = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], float)
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    model.weights = _logistic((x - model.centre) / model.scale, toxic)
    return model


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", 1 << 20):
        words = [w for t in raw_bytes(batch, "text") for w in set(_windows(t))]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary())], ["word"])


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(model.ordinary, model.toxic)
        for batch in by_bytes(batches, "text"):
            x = np.array([distance.features(_windows(t)) for t in raw_bytes(batch, "text")])
            z = (x - model.centre) / model.scale @ model.weights[:-1] + model.weights[-1]
            score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])

    return run


def score(docs: DataFrame, model: Model, keep_text: bool = False) -> DataFrame:
    """Each row's columns in ``row`` (the text only if asked for) and its toxicity from 0 to 1."""
    others = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scored(model), schema)
