"""Interpolated modified Kneser-Ney language model over word sequences of any order.

Counting. Tasks count the longest sequences of a block of text and send them, packed, to the
shard of their first words. There they are merged and stored, and each shard passes on the
sequences without their first word, with the number of different words seen before them. These
are merged and stored in turn, down to single words. No word text is kept: words and sequences
are 64-bit hashes, and each shard is a file of sorted hash arrays.

Scoring. Workers map the shards into memory and look up each block's sequences by binary
search, shard by shard, so that memory use does not grow with the model.

    p(w | h) = max(c(hw) - D, 0) / c(h) + g(h) p(w | h without its first word)
    p(w)     = (N(w) - d) / N        p(unknown) = what the discounts d leave over

c counts the longest sequences and those that begin a text; for other sequences it is the number
of different words seen before them, as is N for single words. D and d are the discounts for
counts of one, two and more, and g(h) is the share that they leave to the shorter sequence.

Defined results: NULL and empty texts are one end token; without training text the score is
the base score; repeated rows count and score each; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import by_bytes, raw_bytes
from marquee.llm.files import mapped, new_name, write
from marquee.session import new_work_dir

#: Neither can be a word, as both are white space.
BEGIN, END = (np.uint64(xxhash.xxh3_64_intdigest(x)) for x in (b"\r", b"\n"))
#: Sequences that a task holds before it merges them.
MERGE = 3_000_000
#: Bytes of text whose sequences make up one shard.
SHARD_BYTES = 32 << 20
#: Files that a worker keeps mapped.
MAPPED = 10_000
_PACKED = "shard int, words binary, distinct int, places binary, counts binary, raw binary, length int, file string, layout array<long>, stats array<long>"
_PACKED_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("words", pa.binary()), ("distinct", pa.int32()), ("places", pa.binary()), ("counts", pa.binary()), ("raw", pa.binary()), ("length", pa.int32()),
     ("file", pa.string()), ("layout", pa.list_(pa.int64())), ("stats", pa.list_(pa.int64()))]
)


def _tokens(batch: pa.RecordBatch, begins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, each after ``begins`` BEGINs and before END; where words and ENDs stand; words per text."""
    parts, sizes = [], []
    for text in raw_bytes(batch, "text"):
        words = text.lower().split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        sizes.append(len(words))
    sizes = np.array(sizes)
    ends = np.cumsum(sizes + begins + 1) - 1
    out = np.full(ends[-1] + 1, BEGIN)
    real = np.ones(len(out), bool)
    for i in range(begins):
        real[ends - sizes - 1 - i] = False
    at = np.flatnonzero(real)
    real[ends] = False
    out[real], out[ends] = np.concatenate(parts), END
    return out, at, sizes


def _joined(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a sequence, from that of all but its last word and that word."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + word
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of sequences without and with their last word; a column of ``words`` is a sequence."""
    before = key = words[0]
    for word in words[1:]:
        before, key = key, _joined(key, word)
    return before, key


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where a new sorted key begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _merged(words: np.ndarray, counts: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal sequences as one with their summed counts, sorted by hash."""
    _, keys = _hashes(words)
    order = np.argsort(keys)
    at = _heads(keys[order])
    return words[:, order[at]], np.add.reduceat(counts[order], at), np.add.reduceat(raw[order], at)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _squeezed(values: np.ndarray) -> bytes:
    """Compressed numbers of 32 or 64 bits, their first bytes together, then their second ones and so on."""
    by_byte = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(np.ascontiguousarray(by_byte), codec="zstd", asbytes=True)


def _unsqueezed(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    by_byte = np.frombuffer(pa.decompress(data, width * size, codec="zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(by_byte.T).view(kind).ravel()


def _packed(words: np.ndarray, counts: np.ndarray, raw: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sequences as one row per shard: its distinct words, and where among them each sequence has its own."""
    before, _ = _hashes(words)
    order = np.argsort(before)
    edges = np.searchsorted(_shard(before[order], shards), np.arange(shards + 1))
    rows = []
    for shard in np.flatnonzero(np.diff(edges)):
        part = order[edges[shard] : edges[shard + 1]]
        distinct, places = np.unique(words[:, part], return_inverse=True)
        places = places.reshape(len(words), -1).astype(np.uint32)
        by = np.lexsort(places[::-1])
        part = part[by]
        rows.append({
            "shard": int(shard), "words": _squeezed(distinct), "distinct": len(distinct), "length": len(part),
            "places": _squeezed(places[:, by]),
            "counts": _squeezed(counts[part].astype(np.uint64)), "raw": _squeezed(raw[part].astype(np.uint64)),
        })
    return pa.RecordBatch.from_pylist(rows, schema=_PACKED_SCHEMA)


def _count(order: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 24 << 20):
            tokens, at, _ = _tokens(batch, order - 1)
            once = np.ones(len(at), np.int64)
            words = np.stack([tokens[at - i] for i in reversed(range(order))])
            yield _packed(*_merged(words, once, once), shards)

    return run


def _by_shard(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[dict | tuple[int, tuple[np.ndarray, ...]]]:
    """Merged sequences of each shard, as rows come sorted by shard; rows that name files as they are."""

    def merge(held: list) -> tuple[np.ndarray, ...]:
        words, counts, raw = zip(*held)
        return _merged(np.concatenate(words, axis=1), np.concatenate(counts), np.concatenate(raw))

    now, held, size = -1, [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if row["file"]:
                yield row
                continue
            if row["shard"] != now:
                if held:
                    yield now, merge(held)
                now, held, size = row["shard"], [], 0
            n = row["length"]
            places = _unsqueezed(row["places"], order * n, np.uint32).reshape(order, n)
            words = _unsqueezed(row["words"], row["distinct"], np.uint64)[places]
            held.append((words, *(_unsqueezed(row[c], n, np.int64) for c in ("counts", "raw"))))
            size += n
            if len(held) > 1 and size > max(MERGE, 2 * len(held[0][1])):
                held = [merge(held)]
                size = len(held[0][1])
    if held:
        yield now, merge(held)


def _write(folder: str, order: int, shards: int):
    """Store sequences of ``order`` words and pass on the shorter ones within them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _by_shard(batches, order):
            if isinstance(found, dict):
                yield pa.RecordBatch.from_pylist([found], schema=_PACKED_SCHEMA)
                continue
            shard, (words, counts, raw) = found
            before, keys = _hashes(words)
            counts = np.where(words[0] == BEGIN, raw, counts)  # nothing but BEGIN precedes BEGIN
            if order > 1:
                by = np.argsort(before)
                at = _heads(before[by])
                totals = np.add.reduceat(counts[by], at)
                followers = [np.add.reduceat(x[by], at, dtype=np.int64) for x in (counts == 1, counts == 2, counts > 2)]
                many = totals > 1  # others have one follower, once
                arrays = [keys, counts, *(x[many] for x in (before[by][at], totals, *followers))]
            else:
                arrays = [keys, counts, raw]
            arrays = [_narrow(x) if x.dtype == np.int64 else x for x in arrays]
            path = new_name(folder, f"words{order}-{shard}")
            # every array begins at a multiple of eight bytes
            write(path, *[part for x in arrays for part in (x, bytes(-x.nbytes % 8))])
            classes = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
            row = {
                "shard": shard, "file": path, "length": order, "layout": [n for x in arrays for n in (len(x), x.itemsize)],
                "stats": [len(keys), int(counts.sum()), int(raw.sum()), *classes.tolist()],
            }
            yield pa.RecordBatch.from_pylist([row], schema=_PACKED_SCHEMA)
            if order > 1:
                yield _packed(*_merged(words[1:], np.ones(len(keys), np.int64), raw), shards)

    return run


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = n + 0.5  # small corpora may lack one of them
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.05) for i in (1, 2, 3))])


@dataclass
class Model:
    """Where the shards lie, and what holds for the whole corpus.

    ``files`` and ``discounts`` have one entry per length of sequence, from single words on.
    """

    order: int
    shards: int
    files: list[dict[int, tuple[str, list[int]]]] = field(default_factory=list)
    discounts: list[np.ndarray] = field(default_factory=list)
    tokens: int = 0
    distinct: int = 0
    total: int = 0
    unknown: float = 1.0


def count(docs: DataFrame, order: int = 3) -> Model:
    """Count all texts of ``docs`` and store the model in the cluster's shared folder.

    ``order`` is the length of the longest sequences: a word is predicted from ``order`` - 1 others.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    rows = docs.select("text").mapInArrow(_count(order, shards), _PACKED)
    for length in range(order, 0, -1):
        rows = rows.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_write(folder, length, shards), _PACKED)
    found = rows.select("shard", "length", "file", "layout", "stats").collect()  # a row per shard and length
    model = Model(order, shards, [{} for _ in range(order)])
    stats = np.zeros((order, 8))
    for shard, length, file, layout, numbers in found:
        model.files[length - 1][shard] = (file, layout)
        stats[length - 1] += numbers
    model.distinct, model.total, model.tokens = map(int, stats[0, :3])
    model.discounts = [_discounts(row[3:7]) for row in stats]
    if model.total:
        ones, twos, *more = stats[0, 3:]
        model.unknown = float(model.discounts[0][1:] @ [ones, twos, sum(more)]) / model.total
    return model


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class _Shards:
    """Lookups in the mapped files of a model."""

    def __init__(self, model: Model):
        self.model, self.open = model, {}

    def _arrays(self, path: str, layout: list[int]) -> list[np.ndarray]:
        if path not in self.open:
            if len(self.open) >= MAPPED:
                self.open.clear()
            self.open[path] = mapped(path)
        arrays, start = [], 0
        for size, width in zip(layout[::2], layout[1::2]):
            arrays.append(np.frombuffer(self.open[path], f"u{width}", size, start))
            start += -(-size * width // 8) * 8
        return arrays

    def _parts(self, length: int, keys: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Positions of ``keys`` that lie in the same shard, and its arrays."""
        order = np.argsort(keys)
        edges = np.searchsorted(_shard(keys[order], self.model.shards), np.arange(self.model.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            if shard in self.model.files[length - 1]:
                yield order[edges[shard] : edges[shard + 1]], self._arrays(*self.model.files[length - 1][shard])

    def words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each word: how many words are seen before it, and how often it occurs."""
        before, seen = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for rows, (keys, counts, raw) in self._parts(1, words):
            at, hit = _find(keys, words[rows])
            before[rows], seen[rows] = np.where(hit, counts[at], 0), np.where(hit, raw[at], 0)
        return before, seen

    def sequences(self, length: int, before: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of sequences whose first words are known, given without and with their last word.

        Returns whether they are known, their discounted share, and what is left to shorter ones.
        """
        discounts = self.model.discounts[length - 1]
        found, share, left = np.zeros(len(whole), bool), np.zeros(len(whole)), np.full(len(whole), discounts[1])
        for rows, (keys, counts, contexts, totals, *followers) in self._parts(length, before):
            total = np.ones(len(rows))
            if len(contexts):
                at, many = _find(contexts, before[rows])
                at, total[many] = at[many], totals[at[many]]
                left[rows[many]] = sum(d * x[at] for d, x in zip(discounts[1:], followers)) / total[many]
            at, hit = _find(keys, whole[rows])
            n = counts[at].astype(np.int64)
            found[rows], share[rows] = hit, np.where(hit, (n - discounts[np.minimum(n, 3)]) / total, 0)
        return found, share, left


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _Shards(model)
        for batch in by_bytes(batches, "text"):
            tokens, at, sizes = _tokens(batch, model.order - 1)
            words, place = np.unique(tokens[at], return_inverse=True)
            before, seen = shards.words(words)
            base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))[place]
            score, starts = base, np.cumsum(sizes + 1) - sizes - 1
            if model.total:
                alone = (before - model.discounts[0][np.minimum(before, 3)]) / model.total
                chance = np.where(before > 0, alone, model.unknown)[place]
                keys, found = tokens, before[place] > 0
                for length in range(2, model.order + 1):
                    shorter, keys = keys, np.append(keys[:1], _joined(keys[:-1], tokens[1:]))
                    known = np.append(True, found[:-1])
                    known[starts] = True  # a text has begun before
                    found = np.zeros(len(at), bool)
                    found[known], share, left = shards.sequences(length, shorter[at[known] - 1], keys[at[known]])
                    chance[known] = share + left * chance[known]
                score = np.log10(chance)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes + 1, pa.int64()),
                 pa.array(np.add.reduceat(seen[place] > 0, starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability and perplexity of each text; base_score is that of single words."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = rows.mapInArrow(_scored(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return out.withColumn("train_tokens", F.lit(model.tokens).cast("long")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )
