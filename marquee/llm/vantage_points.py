"""Nearest vectors by inner product, searched in vantage-point trees.

The vectors are dealt into shards, and each shard is one tree. A further coordinate gives all
vectors of a shard the same length, so that the largest inner product with a query is the
least distance from it, and distances obey the triangle inequality. A node halves its
vectors by their distance from one of them, the vantage point. A half is skipped if the query's
own distance from the vantage point proves that it lies farther away than the k-th nearest
vector found so far.

The length of a query does not change what it finds, so each is given the length of the vectors,
which brings it closest to what it looks for.

In many dimensions such proofs are rare. ``relax`` multiplies the square of the proven distance,
which falls as the inner product rises: with 1 the search is exact, with more it skips halves that
probably hold nothing near.

Queries are dealt into blocks, and each block meets each shard once. Trees and blocks are cut
to ``BYTES`` of memory each. Scores are sums of products in double precision on the original
vectors, so equal vectors have equal scores.

Defined results: vectors that are NULL, empty, zero or hold NULL or non-finite components take
no part; vectors of different lengths never meet; an exactly repeated row counts once; a row
never finds rows with its own vec_id; queries without any other vector have no result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import usable_vector

#: Memory for the vectors of a shard or a block of queries, and vectors in a shard at most.
BYTES, SHARD = 64 << 20, 8_192
#: Vectors of a leaf, and queries that are compared with it at once.
LEAF, STRIP = 64, 2_048
#: Vantage points tried for each node, and vectors that they are tried on.
TRIED, TRIED_ON = 5, 200
#: Slack for rounding, relative to the squared lengths.
_SLACK = 1e-9
#: Squared lengths below this are too imprecise to divide by.
_LEAST_SQUARE = 1e-280


@dataclass
class Node:
    """The vectors from ``start`` to ``end``, in two halves with their least and greatest distances."""

    start: int
    end: int
    vantage: int = -1
    halves: list[tuple[float, float, "Node"]] = field(default_factory=list)


class Tree:
    """A vantage-point tree over the rows of ``x``; ``order`` lists them leaf by leaf."""

    def __init__(self, x: np.ndarray):
        squares = (x * x).sum(axis=1)
        self.x, self.square = x, squares.max()
        self.spare = np.sqrt(self.square - squares)
        self.order, self.random = np.arange(len(x)), np.random.default_rng(len(x))
        self.root = self._node(0, len(x))

    def _apart(self, one: int, many: np.ndarray) -> np.ndarray:
        inner = self.x[many] @ self.x[one] + self.spare[many] * self.spare[one]
        return np.sqrt(np.maximum(2 * (self.square - inner), 0))

    def _node(self, start: int, end: int) -> Node:
        node = Node(start, end)
        if end - start <= LEAF:
            return node
        own = self.order[start:end]
        some = self.random.choice(own, min(TRIED_ON, len(own)), replace=False)
        node.vantage = max(some[:TRIED], key=lambda v: self._apart(v, some).std())
        apart = self._apart(node.vantage, own)
        half = len(own) // 2
        ranked = np.argsort(apart, kind="stable")  # partitions are ordered differently on other processors
        self.order[start:end], apart = own[ranked], apart[ranked]
        for a, b in ((0, half), (half, len(own))):
            node.halves.append((apart[a:b].min(), apart[a:b].max(), self._node(start + a, start + b)))
        return node


class Search:
    """The ``k`` best vectors of a tree for each row of ``queries``."""

    def __init__(self, tree: Tree, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, relax: float):
        self.tree, self.ids, self.queries, self.own, self.relax = tree, ids, queries, own, np.sqrt(relax)
        squares = (queries * queries).sum(axis=1)
        self.slack = _SLACK * (squares + tree.square)
        precise = np.minimum(squares, tree.square) > _LEAST_SQUARE
        self.squares = np.where(precise, tree.square, squares)
        self.scale = np.where(precise, np.sqrt(tree.square) / np.sqrt(np.maximum(squares, _LEAST_SQUARE)), 1.0)
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.home = np.zeros(len(queries), np.int64)
        self._go_home(tree.root, np.arange(len(queries)))
        self._visit(tree.root, np.arange(len(queries)))

    def _apart(self, rows: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Distance of queries, at their new length, from vectors with these inner products."""
        return np.sqrt(np.maximum(self.squares[rows] + self.tree.square - 2 * self.scale[rows] * inner, 0))

    def _distance(self, rows: np.ndarray, vantage: int) -> np.ndarray:
        return self._apart(rows, self.queries[rows] @ self.tree.x[vantage])

    def _radius(self, rows: np.ndarray) -> np.ndarray:
        """Distance of the k-th best vector so far."""
        return self._apart(rows, self.score[rows, -1] - self.slack[rows])

    @staticmethod
    def _gap(half: tuple[float, float, Node], away: np.ndarray) -> np.ndarray:
        """Least distance from a half that the triangle inequality allows."""
        return np.maximum(np.maximum(half[0] - away, away - half[1]), 0)

    def _go_home(self, node: Node, rows: np.ndarray) -> None:
        """Lead each query to the leaf on its side of all vantage points, for a first result."""
        if not len(rows):
            return
        if node.vantage < 0:
            self.home[rows] = node.start
            self._compare(node, rows)
            return
        away = self._distance(rows, node.vantage)
        near = self._gap(node.halves[0], away) <= self._gap(node.halves[1], away)
        self._go_home(node.halves[0][2], rows[near])
        self._go_home(node.halves[1][2], rows[~near])

    def _visit(self, node: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if node.vantage < 0:
            self._compare(node, rows[self.home[rows] != node.start])
            return
        away = self._distance(rows, node.vantage)
        for half in node.halves:
            self._visit(half[2], rows[self.relax * self._gap(half, away) <= self._radius(rows)])

    def _compare(self, node: Node, rows: np.ndarray) -> None:
        k, leaf = self.score.shape[1], self.tree.order[node.start : node.end]
        for part in (rows[i : i + STRIP] for i in range(0, len(rows), STRIP)):
            rough = self.queries[part] @ self.tree.x[leaf].T
            rough[self.own[part][:, None] == self.ids[leaf]] = -np.inf
            least = self.score[part, -1]
            if len(leaf) > k:
                least = np.maximum(least, np.partition(rough, len(leaf) - k, axis=1)[:, len(leaf) - k])
            i, j = np.nonzero((rough >= (least - self.slack[part])[:, None]) & (rough > -np.inf))
            if not len(i):
                continue
            hit, place = np.unique(i, return_inverse=True)
            exact = (self.queries[part[i]] * self.tree.x[leaf[j]]).sum(axis=1)
            held = np.repeat(np.arange(len(hit)), k)
            owner = np.concatenate([held, place])
            score = np.concatenate([self.score[part[hit]].ravel(), exact])
            found = np.concatenate([self.found[part[hit]].ravel(), self.ids[leaf[j]]])
            best = np.lexsort([found, -score, owner])
            first = np.searchsorted(owner[best], np.arange(len(hit)))
            best = best[first[:, None] + np.arange(k)]
            self.score[part[hit]], self.found[part[hit]] = score[best], found[best]


def _searched(k: int, relax: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("vec_id", kind="stable")
        x, q = (np.stack(rows["embedding"].to_numpy()).astype(np.float64) for rows in (vectors, queries))
        own = queries["vec_id"].to_numpy()
        search = Search(Tree(x), vectors["vec_id"].to_numpy(), q, own, k, relax)
        i, j = np.nonzero(search.score > -np.inf)
        return pd.DataFrame(
            {"query_id": own[i], "query": queries["query"].to_numpy()[i], "vec_id": search.found[i, j], "score": search.score[i, j]}
        )

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20, relax: float = 1.0, shard: int = SHARD) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest of ``vectors`` (vec_id, embedding).

    ``queries`` marks the rows to search for; all rows are searched. Nearest first, ties by
    the smaller vec_id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & usable_vector(F.col("embedding"))
    )
    # Of equal vectors only the k + 1 with the smallest ids can be among anyone's k nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (
        rows.withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= k + 1)
        .select("vec_id", "embedding").distinct().withColumn("size", F.size("embedding")).checkpoint()
    )
    asked = rows.where("asks").select("vec_id", "embedding").distinct().withColumns(
        {"size": F.size("embedding"), "query": F.xxhash64("embedding")}
    )
    held = distinct.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size")).first()
    fit = max(1, BYTES // (8 * max(1, held["size"] or 1)))
    shards, blocks = -(-held["n"] // min(shard, fit)) or 1, -(-asked.count() // fit) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumns(
            {own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}
        )

    keys = ["size", "shard", "block"]
    found = (
        dealt(distinct, "shard", shards, "block", blocks).groupBy(*keys)
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInPandas(_searched(k, relax), "query_id long, query long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
