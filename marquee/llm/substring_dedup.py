"""Removal of passages that occur more than once in a corpus.

The suffixes of all documents are dealt into groups, and each group becomes one subtree of
the corpus' suffix tree, cut at ``window`` words. A node at that depth with two or more
suffixes below it is a repeated passage; neighbouring repeats join to maximal ones.

Grouping. Suffixes that may share ``window`` words must meet. They are grouped by a prefix
of ``prefix`` words, taken where its hash is least within the window, so that equal windows
choose equal prefixes and neighbouring suffixes of a document mostly choose the same one and
travel as one row. Paths are named by hashes: 64 bits for the prefix and 48 more for the
window. Groups that a common passage makes large are thinned before the shuffle and again
while they are read: a suffix whose path was seen already is marked at once, and one
suffix of each path stays for the others to meet.

A phrase shorter than the window, with other text around it in each document, gives a group
of many distinct paths that cannot be thinned. A first pass therefore counts the suffixes of
each prefix, and groups over ``GROUP`` are dealt by the whole window instead. Each of those
groups has one path and thins to one suffix, so no group outgrows a task's memory. Prefixes
are counted by 32 bits of their hash, enough to keep them apart at any size of corpus, and only
large ones are sent to the tasks: at most one for each ``GROUP`` suffixes, at four bytes each.

Defined results: NULL and empty texts have no words; texts shorter than the window lose
nothing; repeated rows repeat each other's text, so all their windows go; an empty table
gives an empty one. Extra columns pass through, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import by_bytes, by_group, raw_bytes

LABEL_BYTES = 6
#: Suffixes from which a group is dealt by whole windows.
GROUP = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")

_RUNS = "prefix long, id long, digest int, start int, n int, paths binary"
_RUN_SCHEMA = pa.schema(
    [("prefix", pa.int64()), ("id", pa.int64()), ("digest", pa.int32()),
     ("start", pa.int32()), ("n", pa.int32()), ("paths", pa.binary())]
)
_SPAN_SCHEMA = pa.schema(
    [("id", pa.int64()), ("digest", pa.int32()), ("start", pa.int32()), ("n", pa.int32())]
)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive word hashes."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=total[1:])
    starts = len(words) - length + 1
    return (total[length:] - total[:starts]) * _powers(_INVERSE, starts)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _repeats(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which paths occur more than once, and which stand for all of their kind."""
    order = np.argsort(paths, kind="stable")
    ranked = paths[order]
    new = np.ones(len(paths), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    again = ~new
    again[:-1] |= ~new[1:]
    repeated, first = np.empty(len(paths), bool), np.empty(len(paths), bool)
    repeated[order], first[order] = again, new
    return repeated, first


def _spans(repeated: np.ndarray, run_of: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of marked neighbours: their run, first position and length."""
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return hit, hit, hit
    cut = np.ones(len(hit), bool)
    cut[1:] = (run_of[hit][1:] != run_of[hit][:-1]) | (at[hit][1:] != at[hit][:-1] + 1)
    first = np.flatnonzero(cut)
    return run_of[hit[first]], at[hit[first]], np.diff(np.append(first, len(hit)))


def _suffixes(batch: pa.RecordBatch, window: int, prefix: int) -> tuple[np.ndarray, ...] | None:
    """Rows with a whole window; of each of their suffixes: which of the rows, position, path, prefix."""
    hashes, lengths = [], []
    for text in raw_bytes(batch, "text"):
        words = text.split()
        lengths.append(len(words))
        if len(words) >= window:
            hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    lengths = np.array(lengths)
    rows = np.flatnonzero(lengths >= window)
    if not len(rows):
        return None
    lengths = lengths[rows]
    words = np.concatenate(hashes)
    ends = np.cumsum(lengths)
    doc = np.repeat(np.arange(len(rows)), lengths - window + 1)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(lengths - window + 1) - (lengths - window + 1), lengths - window + 1)
    start = at + (ends - lengths)[doc]
    least = _least(_mixed(_rolling(words, prefix)), window - prefix + 1)[start]
    return rows, doc, at, _rolling(words, window)[start], least


def _short(least: np.ndarray) -> np.ndarray:
    """32 bits that name a prefix where prefixes are counted."""
    # least values crowd at the low end, so they are mixed again
    return (_mixed(least * _BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _group_sizes(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = _suffixes(batch, window, prefix)
            if found:
                names, sizes = np.unique(_short(found[-1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(sizes.astype(np.int32))], ["short", "n"])

    return run


def _large_groups(rows: DataFrame, window: int, prefix: int, group: int) -> np.ndarray:
    """Sorted short names of the prefixes with over ``group`` suffixes."""
    sizes = rows.select("text").mapInArrow(_group_sizes(window, prefix), "short int, n int")
    large = sizes.groupBy("short").agg(F.sum("n").alias("n")).where(F.col("n") > group)
    return np.sort(large.select("short").toArrow().column("short").to_numpy())


def _suffix_runs(window: int, prefix: int, large: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = _suffixes(batch, window, prefix)
            if not found:
                continue
            rows, doc, at, paths, least = found
            if len(large):
                least = np.where(np.isin(_short(least), large), least ^ _mixed(paths), least)
            repeated, first = _repeats(paths)
            cut = np.ones(len(doc), bool)
            cut[1:] = (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])
            runs = np.flatnonzero(cut)
            sizes = np.diff(np.append(runs, len(doc)))
            keep = np.add.reduceat(first, runs, dtype=np.int64) > 0
            ids, digests = batch.column("id").take(pa.array(rows)), batch.column("digest").take(pa.array(rows))
            taken = np.repeat(keep, sizes)
            packed = paths[taken].view(np.uint8).reshape(-1, 8)[:, :LABEL_BYTES]
            offsets = np.append(0, np.cumsum(sizes[keep]) * LABEL_BYTES).astype(np.int32)
            of = pa.array(doc[runs[keep]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[runs[keep]].view(np.int64)), ids.take(of), digests.take(of),
                 pa.array(at[runs[keep]].astype(np.int32)), pa.array(sizes[keep].astype(np.int32)),
                 pa.BinaryArray.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(packed))])],
                schema=_RUN_SCHEMA,
            )
            of, begin, n = _spans(repeated, doc, at)
            of = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_mixed(paths[: len(of)]).view(np.int64)), ids.take(of), digests.take(of),
                 pa.array(begin.astype(np.int32)), pa.array(n.astype(np.int32)), pa.nulls(len(of), pa.binary())],
                schema=_RUN_SCHEMA,
            )

    return run


def _subtree(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """The repeated stretches among whole groups, and the runs that others still need."""
    known = table.filter(table.column("paths").is_null()).select(_SPAN_SCHEMA.names)
    runs = table.filter(table.column("paths").is_valid()).combine_chunks()
    n = runs.column("n").to_numpy()
    if not len(n):
        return known.combine_chunks().to_batches()[0] if len(known) else _empty(), runs
    run_of = np.repeat(np.arange(len(n)), n)
    begins = np.cumsum(n) - n
    at = np.arange(len(run_of)) - begins[run_of] + runs.column("start").to_numpy()[run_of]
    packed = np.zeros((len(run_of), 8), np.uint8)
    packed[:, :LABEL_BYTES] = np.frombuffer(b"".join(runs.column("paths").to_pylist()), np.uint8).reshape(-1, LABEL_BYTES)
    prefix = runs.column("prefix").to_numpy()
    group = np.cumsum(np.append(False, prefix[1:] != prefix[:-1]))[run_of].astype(np.uint64)
    paths = packed.view(np.uint64).ravel()
    if group[-1] >> np.uint64(16):  # more groups than the two free bytes can tell apart
        paths = np.unique(np.rec.fromarrays([group, paths]), return_inverse=True)[1].astype(np.uint64)
    else:
        paths = paths | group << np.uint64(48)
    repeated, first = _repeats(paths)
    of, begin, length = _spans(repeated, run_of, at)
    of = pa.array(of)
    found = pa.table(
        [runs.column("id").take(of), runs.column("digest").take(of), pa.array(begin.astype(np.int32)), pa.array(length.astype(np.int32))],
        schema=_SPAN_SCHEMA,
    )
    done = pa.concat_tables([found, known.cast(_SPAN_SCHEMA)]).combine_chunks().to_batches()
    keep = np.add.reduceat(first, begins, dtype=np.int64) > 0
    return done[0] if done else _empty(), runs.filter(pa.array(keep))


def _empty() -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([], schema=_SPAN_SCHEMA)


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in by_group(batches, "prefix", 40_000, shrink=_subtree):
        yield part if isinstance(part, pa.RecordBatch) else _subtree(part)[0]


def repeated_spans(docs: DataFrame, window: int = 35, prefix: int = 8, group: int = GROUP) -> DataFrame:
    """Stretches of words that lie in repeated windows.

    ``docs`` has doc_id and text. Returns (id, digest, start, n): n windows from word
    ``start`` on occur elsewhere too; digest is Spark's 32-bit hash of the text, which tells
    rows with the same id apart. A stretch can come more than once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("digest"), "text")
    large = _large_groups(rows, window, prefix, group)
    runs = rows.mapInArrow(_suffix_runs(window, prefix, large), _RUNS)
    return (
        runs.repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(_repeated_spans, "id long, digest int, start int, n int")
    )


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            texts, totals, removed = [], [], []
            spans = batch.column("spans").to_pylist()
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), spans):
                if not found:
                    texts.append(text)
                    totals.append(len(text.split()) if text else 0)
                    removed.append(0)
                    continue
                words = _WORD_AND_SPACE.findall(text)
                gone = np.zeros(len(words) + 1, np.int64)
                start = np.array([s["start"] for s in found])
                np.add.at(gone, start, 1)
                np.add.at(gone, start + [s["n"] + window - 1 for s in found], -1)
                stay = np.cumsum(gone[:-1]) == 0
                texts.append(b"".join([words[i] for i in np.flatnonzero(stay)]))
                totals.append(len(words))
                removed.append(len(words) - int(stay.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeats(docs: DataFrame, window: int = 35, prefix: int = 8, group: int = GROUP) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words occurring elsewhere.

    Returns one row per input row: ``row`` (all other columns as a struct), ``text`` (what is
    left, in its own layout), ``n_words`` and ``n_removed``.
    """
    spans = (
        repeated_spans(docs, window, prefix, group)
        .groupBy("id", "digest")
        .agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.hash("text").alias("digest"))
    joined = rows.join(
        spans, F.col("row.doc_id").cast("long").eqNullSafe(spans.id) & (rows.digest == spans.digest), "left"
    ).select("row", "text", "spans")
    schema = T.StructType(
        [joined.schema["row"], T.StructField("text", T.StringType()),
         T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    return joined.mapInArrow(_cut(window), schema)
