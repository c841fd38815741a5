"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Fingerprints: a document's word shingles vote on 64 bits, and two documents are linked when
their fingerprints differ in few bits.

Index: fingerprints are dealt by masked bit patterns. With ``max_bits`` + 1 masks that share
out the 64 bits, two close fingerprints agree on all bits of at least one mask, so each mask's
pattern is the upper node of one group. Below it, fingerprints are sorted by Gray rank, which
puts those with long shared patterns side by side, and every ``FANOUT`` neighbours get a parent
that keeps the bits they share. The search walks pairs of nodes from the top, adds up the
differences between shared bits and drops a whole pair of groups once there are too many.
Groups whose members are connected already are dropped too, so a cloud of near copies costs a
spanning forest, not all its pairs.

Defined results: NULL, empty and blank texts have the fingerprint zero, which links like any
other; texts with fewer words than a shingle form one shingle; repeated rows and ids share a
component; rows without an id count as members but never name a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import by_bytes, by_group, in_tiles, raw_bytes
from marquee.operators.components import connected_components

FANOUT = 8
SEED = 42
#: Fingerprints of one group that meet in one task; larger groups are split into tiles.
TILE = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of lower-cased (A-Z) words; a bit is set if over half the shingles set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(votes, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, digest, fingerprint) for each row.

    The fingerprint is a signed 64-bit integer; digest is Spark's 32-bit hash of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = pa.array([fingerprint(t, shingle) for t in raw_bytes(batch, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), found], ["doc_id", "digest", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("digest"), "text")
    return rows.mapInArrow(run, "doc_id long, digest int, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """From the leaves up: shared bits, their values, first and last group of each node."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, group, group)]
    while len(levels[-1][0]) > FANOUT:
        shared, value, low, high = levels[-1]
        heads = np.arange(0, len(shared), FANOUT)
        first = np.repeat(value[heads], FANOUT)[: len(value)]
        shared = np.bitwise_and.reduceat(shared & ~(value ^ first), heads)
        levels.append((shared, value[heads] & shared, low[heads], np.maximum.reduceat(high, heads)))
    return levels


def _united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[i] with b[i]; the least position names a component."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label = label[label]


def linked(codes: np.ndarray, group: np.ndarray, max_bits: int, chunk: int = 1 << 14) -> np.ndarray:
    """For each code, the first position it is connected to within its group.

    Codes must be sorted by group, then by Gray rank.
    """
    levels = _levels(codes, group)
    label = np.arange(len(codes))
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    stack = [(top, a, b)]
    step_a, step_b = (x.ravel() for x in np.indices((FANOUT, FANOUT)))
    spans = None
    while stack:
        level, a, b = stack.pop()
        if len(a) > chunk:
            stack += [(level, a[i : i + chunk], b[i : i + chunk]) for i in range(0, len(a), chunk)][::-1]
            continue
        shared, value, low, high = levels[level]
        near = np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b]) <= max_bits
        near &= (low[a] <= high[b]) & (low[b] <= high[a])
        a, b = a[near], b[near]
        if not level:
            before = label
            label = _united(label.copy(), a, b)
            if (before != label).any():
                spans = None
            continue
        if spans is None:  # the least and the greatest label below each node
            spans = [(label, label)]
            for _ in levels[1:]:
                heads = np.arange(0, len(spans[-1][0]), FANOUT)
                spans.append((np.minimum.reduceat(spans[-1][0], heads), np.maximum.reduceat(spans[-1][1], heads)))
        least, most = spans[level]
        apart = (least[a] != most[a]) | (least[b] != most[b]) | (least[a] != least[b])
        a, b = a[apart], b[apart]
        below = len(levels[level - 1][0])
        x, y = (a[:, None] * FANOUT + step_a).ravel(), (b[:, None] * FANOUT + step_b).ravel()
        real = (x <= y) & (y < below)
        x, y = x[real], y[real]
        if len(x):
            stack.append((level - 1, x, y))
    return label


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "node", 100_000):
            codes = table.column("code").to_numpy().view(np.uint64)
            node = table.column("node").to_numpy()
            order = np.lexsort((gray_rank(codes), node))
            codes, node = codes[order], node[order]
            label = linked(codes, np.cumsum(np.append(False, node[1:] != node[:-1])), max_bits)
            at = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[at].view(np.int64)), pa.array(codes[label[at]].view(np.int64))], ["a", "b"]
            )

    return run


def links(codes: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` bits.

    Not every close pair is returned, but each is connected through the links.
    """
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    patterns = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(signed)])
    dealt = codes.select("code", F.explode(patterns).alias("p")).select("code", "p.mask", "p.pattern")
    tiled = in_tiles(dealt, ["mask", "pattern"], F.xxhash64("code"), tile)
    nodes = tiled.select("code", F.xxhash64("mask", "pattern", "low", "high").alias("node"))
    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(_links(max_bits), "a long, b long")


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, first) for each fingerprint; first is its least doc_id."""
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first")).checkpoint()
    label = connected_components(codes.select(F.col("code").alias("node")), links(codes, max_bits))
    return codes.join(label.withColumnRenamed("node", "code"), "code").withColumnRenamed("code", "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for each row of ``docs``.

    component_id is the least doc_id among all documents that links lead to.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    classes = _classes(prints, max_bits)
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group; the least id stays."""
    prints = fingerprints(docs, shingle).checkpoint()
    rows = prints.groupBy("doc_id", "digest", "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "copies"))
    kept = (
        rows.join(_classes(prints, max_bits).select("fingerprint", "component"), "fingerprint")
        .groupBy("component").agg(best.alias("best")).select("best.*").checkpoint()
    )

    def matching(chosen: DataFrame) -> DataFrame:
        texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.hash("text").alias("digest"))
        same = F.col("row.doc_id").cast("long").eqNullSafe(chosen.doc_id) & (texts.digest == chosen.digest)
        return texts.join(chosen, same, "left_semi").select("row.*")

    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return matching(kept)
    return matching(kept.where("copies = 1")).unionAll(matching(repeated).dropDuplicates(["doc_id", "text"]))
