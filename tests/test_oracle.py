"""Rating analyses against plain SQL run by DuckDB over the same raw tables."""

import math

import duckdb
import pytest

from marquee import jobs
from marquee.plans import ratings_sql

CASES = {
    "load_ratings": (jobs.load_ratings, ratings_sql.LOAD_RATINGS),
    "load_links": (jobs.load_links, ratings_sql.LOAD_LINKS),
    "rating_histogram": (jobs.rating_histogram, ratings_sql.RATING_HISTOGRAM),
    "movie_rating_stats": (jobs.movie_rating_stats, ratings_sql.MOVIE_RATING_STATS),
    "duplicate_ratings": (jobs.duplicate_ratings, ratings_sql.DUPLICATE_RATINGS),
    "rating_value_check": (jobs.rating_value_check, ratings_sql.RATING_VALUE_CHECK),
    "orphan_ratings": (jobs.orphan_ratings, ratings_sql.ORPHAN_RATINGS),
    "user_activity": (jobs.user_activity, ratings_sql.USER_ACTIVITY),
    "ratings_per_month": (jobs.ratings_per_month, ratings_sql.RATINGS_PER_MONTH),
    "movie_rating_trend_by_year": (jobs.movie_rating_trend_by_year, ratings_sql.MOVIE_RATING_TREND_BY_YEAR),
    "latest_rating_per_user_movie": (jobs.latest_rating_per_user_movie, ratings_sql.LATEST_RATING_PER_USER_MOVIE),
    "daily_trending_movies": (jobs.daily_trending_movies, ratings_sql.DAILY_TRENDING_MOVIES),
    "movie_rating_median": (jobs.movie_rating_median, ratings_sql.MOVIE_RATING_MEDIAN),
    "user_sessions": (jobs.user_sessions, ratings_sql.USER_SESSIONS),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if v is not None and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _canon(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, sf, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("user_ratings", "film_links"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    expected = _canon(con.execute(sql).fetchall())
    got = _canon(tuple(r) for r in job(spark, folder).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert a == b, (g, e)
