"""Nearest vectors against a comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import vantage_points


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors of different lengths; many equal ones, so that ties decide."""
    chance = np.random.default_rng(3)
    x = chance.standard_normal((8, 12))[chance.integers(0, 8, 900)] + 0.4 * chance.standard_normal((900, 12))
    x[100:160] = x[100]
    return {int(i): v for i, v in enumerate(x)}


def nearest_of(vectors, query, k):
    scores = sorted((-(v * vectors[query]).sum(), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def search(spark, vectors, **options):
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string")
    found = vantage_points.nearest(table, F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect()
    out = {}
    for r in found:
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx((vectors[r.query_id] * vectors[r.vec_id]).sum(), abs=1e-12) and r["rank"] == len(out[r.query_id])
    return out


def test_exact_search(spark, vectors):
    found = search(spark, vectors, k=7, shard=250)
    assert found == {q: nearest_of(vectors, q, 7) for q in vectors if q % 10 == 0}


def test_relaxed_search_finds_most(spark, vectors):
    found = search(spark, vectors, k=7, relax=2.0)
    right = [len(set(found[q]) & set(nearest_of(vectors, q, 7))) / 7 for q in found]
    assert np.mean(right) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]),
            (5, [1.0, None]), (6, []), (7, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (0, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vantage_points.nearest(table, F.lit(True), k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 1, 0.0), (0, 1, 1, 2.0), (1, 1, 0, 2.0), (1, 2, 0, 0.0)
    ]
    assert vantage_points.nearest(table.limit(0), F.lit(True)).count() == 0
