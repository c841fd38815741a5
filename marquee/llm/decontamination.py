"""Training documents that contain benchmark items, found by BM25 and checked word by word.

The benchmark is an inverted index; every passage of every document is a query. Passages
overlap so that each stretch as long as the longest item lies whole in one. An item is
retrieved if the passage's BM25 score reaches ``share`` of the score that the item's own text
would get. Items are indexed in blocks with, for each term, the greatest impact in the block.
As in block-max WAND, terms whose impacts cannot reach an item's threshold together are skipped,
the most common and the shortest first: only a passage with one of the other terms is looked at,
then its bound over the block, then its exact scores. No passage over the threshold is missed.

A retrieved item counts as leaked if both its question and its answer (the last sentence, if
there are several) share at least ``overlap`` of their five-word shingles with the passage.
One changed word can break most shingles of a short part. Parts under ``SHORT`` words therefore
also count by single words, at the place where the rest of the item puts them.

Words are lower-cased runs between white space and ASCII punctuation.

Defined results: NULL and empty texts and items match nothing; repeated rows and items are
reported each; an empty benchmark or table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import by_bytes, raw_bytes

K1, B = 1.2, 0.75
BLOCK, SHINGLE = 8, 5
#: From this many words on, one changed word leaves half of a part's shingles whole.
SHORT = 3 * SHINGLE - 1
#: Bytes of benchmark text that are indexed and sent to the tasks at once.
SLICE_BYTES = 16 << 20
_WORDS = bytes.maketrans((string.punctuation + string.ascii_uppercase).encode(), (" " * 32 + string.ascii_lowercase).encode())
_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S)")


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _shingles(found: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(found[i : i + SHINGLE]) for i in range(max(1, len(found) - SHINGLE + 1))} if found else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item up to its last sentence, and those of that sentence."""
    parts = _SENTENCE.split(text.strip())
    answer = words(parts[-1].encode())
    question = words(" ".join(parts[:-1]).encode())
    return question or answer, answer or question


def _words_in_place(item: list[bytes], part: slice, passage: list[bytes]) -> float:
    """Share of an item's part that stands, give or take a word, where most of the item's words put it."""
    places = defaultdict(list)
    for k, w in enumerate(item):
        places[w].append(k)
    shifts = Counter(i - k for i, w in enumerate(passage) for k in places.get(w, ()))
    if not shifts:
        return 0.0
    shift = max(shifts, key=lambda x: (shifts[x], -x))
    near = Counter(passage[max(0, part.start + shift - 1) : max(0, part.stop + shift + 1)])
    return (Counter(item[part]) & near).total() / (part.stop - part.start)


@dataclass
class Statistics:
    """What BM25 needs to know of a whole benchmark: items with words, their lengths, and items per word."""

    items: int = 0
    mean: float = 0.0
    longest: int = 0
    holding: dict[bytes, int] = field(default_factory=dict)


class Index:
    """Inverted index of benchmark items (item_id, text) in blocks.

    The items may be a part of the benchmark; ``known`` describes all of it, so that an item
    scores the same whatever part it is in.
    """

    def __init__(self, items: list[tuple[int, str]], share: float, overlap: float, known: Statistics):
        self.overlap = overlap
        self.items = [(i, words(t.encode()), *question_and_answer(t)) for i, t in items]
        self.items = sorted((x for x in self.items if x[1]), key=lambda x: len(x[1]))
        self.longest = known.longest
        self.shingles = [tuple(map(_shingles, x[2:])) for x in self.items]
        df, n, mean = known.holding, known.items, known.mean
        self.impacts, self.least = [], []
        for _, found, *_ in self.items:
            norm = K1 * (1 - B + B * len(found) / mean)
            impact = {w: math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c * (K1 + 1) / (c + norm) for w, c in Counter(found).items()}
            self.impacts.append(impact)
            self.least.append(share * sum(impact.values()))
        self.blocks: list[dict[bytes, float]] = []
        essential: dict[bytes, set[int]] = defaultdict(set)
        for start in range(0, len(self.items), BLOCK):
            most: dict[bytes, float] = {}
            for impact in self.impacts[start : start + BLOCK]:
                for w, x in impact.items():
                    most[w] = max(x, most.get(w, 0))
            for item in range(start, min(start + BLOCK, len(self.items))):
                rest = 0.0
                for w, x in sorted(self.impacts[item].items(), key=lambda y: (-df[y[0]], len(y[0]), y[0])):
                    rest += x
                    if rest >= self.least[item]:
                        essential[w].add(start // BLOCK)
            self.blocks.append(most)
        self.essential = dict(essential)

    def _shared(self, item: int, part: int, shingles: set[tuple[bytes, ...]], passage: list[bytes]) -> float:
        """How much of an item's question (0) or answer (1) a passage has."""
        own = self.shingles[item][part]
        common = sum(s in shingles for s in own) / len(own)
        _, whole, *parts = self.items[item]
        n = len(parts[part])
        if common >= self.overlap or n >= SHORT:
            return common
        start = len(whole) - n if part else 0
        return max(common, _words_in_place(whole, slice(start, start + n), passage))

    def leaks(self, text: bytes) -> dict[int, tuple[float, float]]:
        """Leaked items by position: their score as a share of their own, and the overlap."""
        found = words(text)
        step = self.longest
        essential, seen, out = self.essential, set(), {}
        for i in [i for i, w in enumerate(found) if w in essential]:
            for block in essential[found[i]]:
                seen.add((i // step, block))
                if i >= step:
                    seen.add((i // step - 1, block))
        at, terms = -1, set()
        for passage, block in sorted(seen):
            if passage != at:
                at, terms, shingles = passage, set(found[passage * step : (passage + 2) * step]), None
            most, first = self.blocks[block], block * BLOCK
            shared = terms & most.keys()
            if sum(map(most.__getitem__, shared)) < min(self.least[first : first + BLOCK]):
                continue
            for item in range(first, min(first + BLOCK, len(self.items))):
                impact = self.impacts[item]
                score = sum(impact.get(w, 0.0) for w in shared)
                if score < self.least[item]:
                    continue
                shingles = shingles or _all_shingles(found[passage * step : (passage + 2) * step])
                common = min(self._shared(item, part, shingles, found[passage * step : (passage + 2) * step]) for part in (0, 1))
                if common >= self.overlap:
                    out[item] = max(out.get(item, (0.0, 0.0)), (score / sum(impact.values()), common))
        return out


def _all_shingles(found: list[bytes]) -> set[tuple[bytes, ...]]:
    """Shingles of a passage, and its shorter runs, for parts of an item under five words."""
    return {tuple(found[i : i + n]) for n in range(1, SHINGLE + 1) for i in range(len(found) - n + 1)}


def _matched(items: list[tuple[int, str]], share: float, overlap: float, known: Statistics):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(items, share, overlap, known)
        for batch in by_bytes(batches, "text") if index.items else ():
            rows = [
                {"doc_id": doc, "item_id": index.items[item][0], "score": score, "overlap": common}
                for doc, text in zip(batch.column("doc_id").to_pylist(), raw_bytes(batch, "text"))
                for item, (score, common) in index.leaks(text).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each item, and one row without a word with the item's length."""
    for batch in batches:
        found = [words(t) for t in raw_bytes(batch, "text")]
        rows = [(w, len(x)) for x in found if x for w in (None, *set(x))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())], ["word", "size"]
        )


def _slices(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, str]], Statistics]]:
    """The items (item_id, text) in slices of about SLICE_BYTES, each with the statistics of its words.

    The statistics are counted over the whole benchmark.
    """
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long").alias("item_id"), "text")
    slices = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    terms = items.mapInArrow(_terms, "word binary, size long")
    n, mean, longest = terms.where("word IS NULL").agg(F.count("size"), F.avg("size"), F.max("size")).first()
    holding = terms.where("word IS NOT NULL").groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k)
        own = part.mapInArrow(_terms, "word binary, size long").select("word").distinct()
        known = {bytes(r["word"]): r["n"] for r in holding.join(own, "word", "left_semi").collect()}
        yield [tuple(row) for row in part.orderBy("item_id", "text").collect()], Statistics(n, mean or 0.0, longest or 0, known)


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, overlap) for each benchmark item that a document contains.

    The benchmark (item_id, text) is sent to the tasks in slices of bounded size; each slice
    is one pass over the documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, item_id long, score double, overlap double"
    return reduce(DataFrame.unionAll, [rows.mapInArrow(_matched(items, share, overlap, known), columns) for items, known in _slices(benchmark)])


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""

    def clean(items: list[tuple[int, str]], known: Statistics):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(items, share, overlap, known)
            for batch in by_bytes(batches, "text"):
                yield batch.filter(pa.array([not (index.items and index.leaks(t)) for t in raw_bytes(batch, "text")]))

        return run

    for items, known in _slices(benchmark):
        docs = docs.mapInArrow(clean(items, known), docs.schema)
    return docs
