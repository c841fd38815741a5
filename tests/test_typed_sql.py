"""Catalogue and rating analyses against plain SQL run by DuckDB over the stored typed tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from marquee import jobs
from marquee.plans import catalogue_sql as sql
from marquee.sources.publish import Warehouse

TABLES = {
    "movies": jobs.load_movies, "keywords": jobs.load_keywords, "credits": jobs.load_credits,
    "links": jobs.load_links, "ratings": jobs.load_ratings,
}
EXACT = [
    (jobs.movies_per_genre, sql.MOVIES_PER_GENRE),
    (jobs.genre_revenue_by_year, sql.GENRE_REVENUE_BY_YEAR),
    (jobs.top_keywords, sql.TOP_KEYWORDS),
    (jobs.keyword_cooccurrence, sql.KEYWORD_COOCCURRENCE),
    (jobs.director_genre_counts, sql.DIRECTOR_GENRE_COUNTS),
    (jobs.collection_summary, sql.COLLECTION_SUMMARY),
    (jobs.company_revenue, sql.COMPANY_REVENUE),
    (jobs.country_decade_counts, sql.COUNTRY_DECADE_COUNTS),
    (jobs.language_by_year, sql.LANGUAGE_BY_YEAR),
    (jobs.genre_roi, sql.GENRE_ROI),
    (jobs.duplicate_movie_ids, sql.DUPLICATE_MOVIE_IDS),
    (jobs.top_rated_movies_min_votes, sql.TOP_RATED_MOVIES),
    (jobs.genre_mean_rating_by_year, sql.GENRE_MEAN_RATING_BY_YEAR),
    (jobs.median_rating_per_genre, sql.MEDIAN_RATING_PER_GENRE),
    (jobs.director_mean_rating, sql.DIRECTOR_MEAN_RATING),
    (jobs.movie_pair_similarity, sql.MOVIE_PAIR_SIMILARITY),
]
#: Estimates may be off by 5%, or by 2 below 40.
ESTIMATED = [
    (jobs.approx_distinct_raters_per_movie, sql.DISTINCT_RATERS_PER_MOVIE),
    (jobs.approx_distinct_users_per_month, sql.DISTINCT_USERS_PER_MONTH),
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def stored(request, spark, data_dir, tmp_path_factory):
    """A delivery's folder, and a database that sees its typed tables."""
    source, folder = f"{data_dir}/{request.param}", str(tmp_path_factory.mktemp("typed"))
    db = duckdb.connect()
    for name, load in TABLES.items():
        load(spark, source, folder)
        [version] = Warehouse(folder).versions(spark, f"load_{name}")
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{version}/*.parquet', hive_partitioning = false)")
    return source, db


def _rows(rows):
    plain = [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in rows]
    return sorted(plain, key=lambda r: [(x is None, "" if x is None else x) for x in r if not isinstance(x, float)])


def _compare(spark, stored, job, query, close):
    source, db = stored
    got, expected = _rows(job(spark, source).collect()), _rows(db.execute(query).fetchall())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(close(a, b) for a, b in zip(g, e)), (g, e)


@pytest.mark.parametrize("job, query", EXACT, ids=lambda x: getattr(x, "__name__", ""))
def test_exact(spark, stored, job, query):
    def close(a, b):
        return math.isclose(a, b, rel_tol=1e-9) if isinstance(b, float) else a == b

    _compare(spark, stored, job, query, close)


@pytest.mark.parametrize("job, query", ESTIMATED, ids=lambda x: getattr(x, "__name__", ""))
def test_estimates(spark, stored, job, query):
    def close(a, b):
        return abs(a - b) <= max(2, 0.05 * b) if isinstance(b, int) else a == b

    source, db = stored
    got = {r[0]: r[1:] for r in job(spark, source).collect()}
    expected = {r[0]: r[1:] for r in db.execute(query).fetchall()}
    assert got.keys() == expected.keys()
    assert all(close(a, b) for k in got for a, b in zip(got[k], expected[k]))
