"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c. A rotation spreads the distance
evenly over the dimensions, which are cut into ``blocks`` of few dimensions. At least one
block then holds no more than its proportional part of the squared distance, so joining each
block's vectors within that part finds every pair. The range join deals vectors by the cell
in which a block's first coordinate lies; a vector also visits the next cell. The candidates
of a block are verified exactly, in double precision, and counted in the first block that
finds them, so the union over blocks counts no pair twice.

Equal vectors are joined once and counted by their number. Cells that hold many vectors are
split into tiles that meet pairwise. A tile returns, for each vector, its number of links and
one link to its group, never all pairs.

Defined results: vectors that are NULL, empty, zero or hold NULL or non-finite components link
with nothing and are their own component; vectors of different lengths are never linked; a
repeated row counts as another vector with the same id; an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import in_tiles
from marquee.operators.components import connected_components

#: Vectors of one cell that meet in one task, and rows compared at once.
TILE, STRIP = 16_000, 1_024
#: Slack for rounding, in double precision and in the single precision of the first search.
_SLACK, _ROUGH = 1e-9, 1e-5


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _edges(size: int, blocks: int) -> list[int]:
    blocks = min(blocks, size)
    return [size * i // blocks for i in range(blocks + 1)]


def _unit(vectors: pa.Array) -> np.ndarray:
    size = len(vectors[0])
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _cells(cosine: float, blocks: int):
    budget = 2 - 2 * cosine + _SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rotated = _unit(part.column("embedding")) @ rotation(size)
                edges = _edges(size, blocks)
                for block, (a, b) in enumerate(zip(edges, edges[1:])):
                    cell = np.floor(rotated[:, a] / math.sqrt(budget * (b - a) / size)).astype(np.int64)
                    for guest in (0, 1):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("vector"), part.column("copies"), part.column("embedding"),
                             pa.array(np.full(len(cell), size), pa.int32()), pa.array(np.full(len(cell), block), pa.int32()),
                             pa.array(cell + guest), pa.array(np.full(len(cell), guest), pa.int32())],
                            ["vector", "copies", "embedding", "size", "block", "cell", "guest"],
                        )

    return run


def _candidates(y: np.ndarray, one: np.ndarray, two: np.ndarray, most: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``one`` and a row of ``two`` within squared distance ``most``.

    If both are the same rows, each pair comes once. Rounding may add pairs, but loses none.
    """
    half = (y * y).sum(axis=1, keepdims=True) / 2
    lone = np.ones_like(half)
    left, right = np.hstack([y, -half, -lone])[one].astype(np.float32), np.hstack([y, lone, half])[two].astype(np.float32)
    for i in range(0, len(one), STRIP):
        for j in range(i if one is two else 0, len(two), STRIP):
            a, b = np.nonzero(left[i : i + STRIP] @ right[j : j + STRIP].T >= -most / 2 - _ROUGH)
            a, b = a + i, b + j
            if one is two and i == j:
                a, b = a[a < b], b[a < b]
            yield one[a], two[b]


def _joined(cosine: float, blocks: int):
    budget = 2 - 2 * cosine + _SLACK

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size, block, _, low, high = (int(k) for k in key)
        x = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        rotated, edges = x @ rotation(size), _edges(size, blocks)
        vector, copies = rows["vector"].to_numpy(), rows["copies"].to_numpy()
        links, group = np.zeros(len(x), np.int64), np.arange(len(x))

        def within(i: np.ndarray, j: np.ndarray, k: int) -> np.ndarray:
            apart = rotated[i, edges[k] : edges[k + 1]] - rotated[j, edges[k] : edges[k + 1]]
            return (apart * apart).sum(axis=1) <= budget * (edges[k + 1] - edges[k]) / size

        guest, part = rows["guest"].to_numpy() == 1, rows["part"].to_numpy()
        home, visit = ([np.flatnonzero((guest == g) & (part == p)) for p in (low, high)] for g in (False, True))
        meet = [(home[0], visit[1])]
        meet += [(home[0], home[0])] if low == high else [(home[0], home[1]), (home[1], visit[0])]
        y, most = rotated[:, edges[block] : edges[block + 1]], budget * (edges[block + 1] - edges[block]) / size
        for i, j in (pair for one, two in meet for pair in _candidates(y, one, two, most)):
            real = within(i, j, block)
            for k in range(block):  # an earlier block has counted the pair
                real &= ~within(i, j, k)
            i, j = i[real], j[real]
            real = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[real], j[real]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while len(i):
                p, q = group[i], group[j]
                apart = p != q
                i, j = i[apart], j[apart]
                np.minimum.at(group, np.maximum(p, q)[apart], np.minimum(p, q)[apart])
                while (group[group] != group).any():
                    group = group[group]
        hit = links > 0
        return pd.DataFrame({"vector": vector[hit], "links": links[hit], "other": vector[group[hit]]})

    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, blocks: int = 4) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors with at least this cosine; component_id is the least
    vec_id that links lead to; kept marks the vector that names its component.
    """
    value = F.col("embedding")
    usable = (F.size(value) > 0) & F.forall(
        value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    ) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value).withColumn(
        "embedding", F.when(F.coalesce(usable, F.lit(False)), value)
    )
    distinct = (
        rows.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("vector", F.monotonically_increasing_id())  # ids may repeat, these don't
        .checkpoint()
    )
    kind = distinct.schema["embedding"].dataType.simpleString()
    cells = distinct.mapInArrow(
        _cells(cosine, blocks),
        f"vector long, copies long, embedding {kind}, size int, block int, cell long, guest int",
    ).checkpoint()
    tiles = in_tiles(cells, ["size", "block", "cell"], F.xxhash64("vector"), TILE)
    found = (
        tiles.groupBy("size", "block", "cell", "low", "high")
        .applyInPandas(_joined(cosine, blocks), "vector long, links long, other long")
        .checkpoint()
    )
    label = connected_components(
        distinct.select(F.col("vector").alias("node")), found.select(F.col("vector").alias("a"), F.col("other").alias("b"))
    )
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    grouped = distinct.join(label.withColumnRenamed("node", "vector"), "vector").checkpoint()
    names = grouped.groupBy("component").agg(F.min("first").alias("name"))
    named = grouped.join(links, "vector", "left").join(names, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "name"
    )
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("name", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
