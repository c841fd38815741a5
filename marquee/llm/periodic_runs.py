"""Stretches of a text that repeat themselves with a period, such as looping model output.

A run is a stretch of words in which words ``period`` apart are equal, at least two periods
long, that no neighbouring word extends. For a period q, a run is a stretch of positions i at
which words i and i + q agree; the work is to find those stretches for all periods.

Periods are taken octave by octave (s to 2s - 1). A long text is cut into overlapping tiles
whose length follows the octave, and the tiles are dealt out over all tasks. In a tile, evenly
spaced boundaries are so close that each stretch long enough to matter contains one. Two
Z-functions, forwards and backwards from the boundary, tell for every period of the octave how
far words agree on both sides. Boundaries whose next ``GRAM`` words don't return within the
octave are skipped. What a boundary sees ends a little beyond its neighbours, so that the
fragments of a longer stretch touch. They are brought together by text and period and joined.

A stretch with period q also has the periods 2q, 3q and so on, with the same first and last
word; the least of them is the run's period.

Defined results: NULL and empty texts have no words and no runs; repeated rows have equal runs;
an empty table gives an empty one; extra columns pass through in ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import by_bytes, raw_bytes

#: Words in a run at least.
SHORTEST = 12
#: Words that must return within the octave before a boundary is looked at.
GRAM = 4
#: Words of a tile between its overlaps; longer for octaves of long periods.
TILE = 65_536
#: Bytes of text and words of tiles that a task looks at together; one text or one tile may be larger.
BLOCK_BYTES, BLOCK_WORDS = 2 << 20, 1 << 19
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

_TILE_SCHEMA = pa.schema(
    [("id", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("core", pa.int32()), ("end", pa.int32()),
     ("low", pa.int32()), ("high", pa.int32()), ("words", pa.list_(pa.int32()))]
)
_TILES = "id long, digest long, start int, core int, end int, low int, high int, words array<int>"
_FRAGMENTS = "id long, digest long, period int, low int, high int"


def _spacing(octave: int) -> int:
    """Words between boundaries.

    Words agree at max(q, SHORTEST - q) positions at least, so that many less GRAM - 1 holds
    for every octave: 3 up to period 7, and the octave's first period less 3 beyond.
    """
    return max(SHORTEST // 2 - GRAM + 1, (1 << octave) - GRAM + 1)


def _reach(octave: int) -> int:
    """Words that a boundary looks back, and ahead of the period."""
    return _spacing(octave) + GRAM


def cut_tiles(n: int, tile: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Tiles of a text of ``n`` words: first and last word, core from and to, octaves from and to.

    A tile looks at the boundaries in its core; the words around it are what they can see.
    """
    octaves = (n // 2).bit_length()
    if n <= tile:
        if octaves:
            yield 0, n, 0, n, 0, octaves
        return
    for octave in range(octaves):
        core = max(tile, 8 << octave)
        for start in range(0, n, core):
            before = max(0, start - _reach(octave))
            after = min(n, start + core + (2 << octave) + _reach(octave))
            yield before, after, start, min(n, start + core), octave, octave + 1


def _tiles(tile: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BLOCK_BYTES):
            known: dict[bytes, int] = {}
            place, cuts, words = [], [], []
            for row, text in enumerate(raw_bytes(batch, "text")):
                codes = np.array([known.setdefault(w, len(known)) for w in text.split()], np.int32)
                for start, end, *core in cut_tiles(len(codes), tile):
                    place.append(row)
                    cuts.append((start, *core))
                    words.append(codes[start:end])
                if len(codes) > tile:
                    yield from _packed(batch, place, cuts, words)
                    place, cuts, words = [], [], []
            yield from _packed(batch, place, cuts, words)

    return run


def _packed(batch: pa.RecordBatch, place: list[int], cuts: list[tuple], words: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Batches of tiles, each of ``BLOCK_WORDS`` words at most or of one tile."""
    while place:
        sizes = np.cumsum([len(w) for w in words])
        stop = max(1, int(np.searchsorted(sizes, BLOCK_WORDS, "right")))
        of = pa.array(place[:stop])
        offsets = np.append(0, sizes[:stop]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(of), batch.column("digest").take(of),
             *[pa.array(c, pa.int32()) for c in zip(*cuts[:stop])],
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(words[:stop])))],
            schema=_TILE_SCHEMA,
        )
        place, cuts, words = place[stop:], cuts[stop:], words[stop:]


def z_function(words: list[int]) -> list[int]:
    """For each position, how many words from there on equal the first ones."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def around_boundary(words: np.ndarray, at: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """(period, from, to) where words agree with those a period later, for periods of one octave.

    Only stretches with GRAM agreeing words from the boundary ``at`` on, cut at its reach.
    """
    first, reach = 1 << octave, _reach(octave)
    end = min(len(words), at + 2 * first)
    ahead = z_function(words[at : end + reach].tolist())
    back = words[max(0, at - reach) : end][::-1].tolist()
    before = min(at, reach)
    behind = z_function([*back[len(back) - before :], -1, *back])
    for period in range(first, min(2 * first, len(ahead))):
        right = min(ahead[period], reach)
        if right >= GRAM:
            yield period, at - behind[before + 1 + end - at - period], at + right


def _returning(words: np.ndarray, tile: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose GRAM words occur again in their tile, and a key that ranks them by these words."""
    n = len(words) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = tile[:n].astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
    for i, factor in enumerate(_FACTORS):
        gram = (gram ^ words[i : n + i].astype(np.uint64)) * factor
        gram ^= gram >> np.uint64(29)
    at = np.flatnonzero(np.arange(n) + GRAM <= lasts[tile[:n]])
    order = at[np.argsort(gram[at], kind="stable")]
    new = np.append(True, gram[order][1:] != gram[order][:-1])[: len(order)]
    alone = new & np.append(new[1:], True)[: len(order)]
    return order[~alone], np.cumsum(new)[~alone] * (4 * len(words)) + order[~alone]


def solve_tiles(words: list[np.ndarray], cuts: np.ndarray) -> np.ndarray:
    """Fragments (tile, period, from, to) of tiles; ``cuts`` has start, core, end, low, high of each."""
    sizes = np.array([len(w) for w in words])
    every, tile = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
    begins = np.cumsum(sizes) - sizes
    start, core, end, low, high = cuts.T
    at, key = _returning(every, tile, begins + sizes)
    of = tile[at]
    place = at - begins[of] + start[of]
    found = []
    for octave in range(int(high.max(initial=0))):
        looked = (place % _spacing(octave) == 0) & (low[of] <= octave) & (octave < high[of])
        looked = np.flatnonzero(looked & (core[of] <= place) & (place < end[of]))
        again = np.searchsorted(key, key[looked] + (2 << octave)) > np.searchsorted(key, key[looked] + (1 << octave))
        for i in looked[again]:
            t = of[i]
            found += [(t, q, a + start[t], b + start[t]) for q, a, b in around_boundary(words[t], int(at[i] - begins[t]), octave)]
    return _joined(np.array(found, np.int64).reshape(-1, 4))


def _joined(fragments: np.ndarray) -> np.ndarray:
    """Join touching fragments of the same tile and period."""
    if not len(fragments):
        return fragments
    tile, period, low, high = fragments[np.lexsort(fragments.T[[2, 1, 0]])].T
    new = np.append(True, (tile[1:] != tile[:-1]) | (period[1:] != period[:-1]))
    far = np.cumsum(new) * (int(high.max()) + 1)
    last = np.maximum.accumulate(high + far)
    new[1:] |= (low + far)[1:] > last[:-1]
    first = np.flatnonzero(new)
    return np.column_stack([tile[first], period[first], low[first], (last - far)[np.append(first[1:], len(new)) - 1]])


def _by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of tiles so that each piece holds at most ``BLOCK_WORDS`` words, or one tile."""
    for batch in batches:
        ends = batch.column("words").offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_WORDS, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _by_words(batches):
        cuts = np.column_stack([batch.column(c).to_numpy() for c in ("start", "core", "end", "low", "high")])
        lists = batch.column("words")
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        tile, period, low, high = solve_tiles([values[a:b] for a, b in zip(offsets, offsets[1:])], cuts).T
        of = pa.array(tile)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(of), batch.column("digest").take(of), *[pa.array(c.astype(np.int32)) for c in (period, low, high)]],
            ["id", "digest", "period", "low", "high"],
        )


def _solved_texts(tile: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _solved(_tiles(tile)(batches))

    return run


def find_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """(id, digest, runs) of each text with runs; runs holds (start, period, length) in that order.

    ``digest`` is Spark's 64-bit hash of the text, which tells rows with the same id apart.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest"), "text")
    long = F.coalesce(F.length("text") > tile, F.lit(False))  # others are one tile, solved where they are read
    spread = rows.where(long).mapInArrow(_tiles(tile), _TILES).repartition("id", "digest", "low", "start")
    fragments = rows.where(~long).mapInArrow(_solved_texts(tile), _FRAGMENTS).unionByName(spread.mapInArrow(_solved, _FRAGMENTS))
    order = Window.partitionBy("id", "digest", "period").orderBy("low", "high")
    earlier = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parted = fragments.withColumn("new", F.coalesce(F.col("low") > earlier, F.lit(True)).cast("int"))
    stretches = (
        parted.withColumn("stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "digest", "period", "stretch")
        .agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length"))
        .where((F.col("length") >= SHORTEST) & (F.col("length") >= 2 * F.col("period")))
    )
    runs = stretches.groupBy("id", "digest", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", BLOCK_BYTES):
        texts, totals = [], []
        for text, runs in zip(raw_bytes(batch, "text"), batch.column("runs").to_pylist()):
            words = text.split()
            totals.append(len(words))
            if runs:
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, [r["start"] + r["period"] for r in runs], 1)
                np.add.at(gone, [r["start"] + r["length"] for r in runs], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), batch.column("runs")],
            ["row", "text", "n_words", "runs"],
        )


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Keep of each run only its first period.

    Returns one row per input row: ``row`` (all other columns as a struct), ``text`` (the words
    that stay, joined by one space), ``n_words`` before, and ``runs`` (NULL if there are none).
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("text").alias("digest"))
    runs = find_runs(docs, tile)
    joined = rows.join(
        runs, F.col("row.doc_id").cast("long").eqNullSafe(runs.id) & (rows.digest == runs.digest), "left"
    ).select("row", "text", "runs")
    schema = T.StructType(
        [joined.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), joined.schema["runs"]]
    )
    return joined.mapInArrow(_collapsed, schema)


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of what stays.

    ``exponent_milli`` is how often the longest run's period fits into it, in thousandths.
    """
    runs = F.coalesce("runs", F.array().cast("array<struct<start:int,period:int,length:int>>"))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    text_of_runs = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return (
        collapse_runs(docs)
        .select("row.doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"), text_of_runs.alias("lines"), "text")
        .select(
            "doc_id",
            "n_runs",
            (-F.col("longest.start")).cast("long").alias("start"),
            F.col("longest.length").cast("long").alias("length"),
            (-F.col("longest.period")).cast("long").alias("period"),
            F.floor(F.col("longest.length") * F.lit(1000).cast("long") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
            F.sha2("lines", 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
