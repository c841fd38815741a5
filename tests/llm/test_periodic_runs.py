"""Runs of looping text against a comparison of all words at all distances.

All texts are made up for the tests.
"""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import periodic_runs


def runs_of(words):
    """(start, period, length) of each run, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((a, q, n) for (a, n), q in found.items())


def looping(seed):
    """A text of few or many different words, parts of which repeat with a random period."""
    chance = random.Random(seed)
    words = [f"w{chance.randrange(chance.choice([1, 2, 40]))}" for _ in range(chance.choice([11, 13, 90, 300]))]
    for _ in range(3):
        start = chance.randrange(len(words))
        period = chance.randrange(1, 20)
        for i in range(start + period, min(len(words), start + period * chance.randrange(1, 9))):
            words[i] = words[i - period]
    return " ".join(words)


@pytest.mark.parametrize("tile", [periodic_runs.TILE, 16])
def test_runs(spark, tile):
    texts = [None, "", " \t", "a", "a " * 12, "a " * 11, "x " + "b c " * 900 + "y", "a " * 12, *map(looping, range(120))]
    rows = [(i if i != 7 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, digest int")
    found = periodic_runs.collapse_runs(docs, tile).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[7 if row.row.doc_id is None else row.row.doc_id] or "").split()
        runs = runs_of(words)
        assert [tuple(r) for r in row.runs or []] == runs
        gone = {i for a, q, n in runs for i in range(a + q, a + n)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone) and row.n_words == len(words)


def test_description_of_an_empty_table(spark):
    assert periodic_runs.describe_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_memory_does_not_follow_the_batch():
    """A batch of 3 million words is looked at in pieces, whether it holds texts or tiles."""
    codes = np.random.default_rng(5).integers(0, 50_000, (3_000, 1_000))
    texts = pa.array([" ".join(map(str, row)) for row in codes.tolist()])
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, texts], ["id", "digest", "text"])
    tiles = pa.Table.from_batches(periodic_runs._tiles(periodic_runs.TILE)(iter([batch]))).combine_chunks().to_batches()
    assert [t.num_rows for t in tiles] == [len(texts)]

    def peak(batches):
        tracemalloc.start()
        try:
            assert sum(b.num_rows for b in periodic_runs._solved(batches)) == 0
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(periodic_runs._tiles(periodic_runs.TILE)(iter([batch]))) < 80 << 20
    assert peak(iter(tiles)) < 80 << 20
