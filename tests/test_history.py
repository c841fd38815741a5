"""Past values of ratings and the catalogue's history against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import history
from marquee.sources.publish import Warehouse


def test_features_know_only_earlier_ratings(spark):
    # made-up ratings over a few periods, with equal times, repeats and NULL values
    rows = [(u, m, None if (u + m + t) % 7 == 0 else (t * m) % 10 / 2, t * 800_000 + t // 9)
            for u in range(4) for m in range(3) for t in range(0, 14, 1 + (u + m) % 3)] * 2
    ratings = spark.createDataFrame(rows, "userid int, movieid int, r double, timestamp long").select(
        "userid", "movieid", F.col("r").cast("decimal(3,1)").alias("rating"), "timestamp"
    )

    def past(row, place):
        before = [r for r in rows if r[place] == row[place] and r[3] < row[3]]
        rated = [r[2] for r in before if r[2] is not None]
        return len(rated), pytest.approx(sum(rated) / len(rated)) if rated else None, max((r[3] for r in before), default=None)

    found = history.rating_history_features(ratings).collect()
    assert Counter(r[:2] + (r[3],) for r in found) == Counter(r[:2] + (r[3],) for r in rows)
    for r in found:
        row = (r.userid, r.movieid, r.rating, r.timestamp)
        assert (r.prior_movie_ratings, r.prior_movie_mean) == past(row, 1)[:2]
        n, mean, last = past(row, 0)
        assert (r.prior_user_ratings, r.prior_user_mean, r.idle_seconds) == (n, mean, None if last is None else r.timestamp - last)


def test_history_of_two_deliveries(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    one = jobs.load_movies(spark, source).distinct()
    two = jobs.load_movie_delivery(spark, source).distinct()
    for _ in range(2):  # the second time changes nothing
        found = jobs.movie_history(spark, source, scratch)
        assert found.where("valid_from = 1").drop("valid_from", "valid_to").exceptAll(one).isEmpty()
        assert found.where("valid_to IS NULL").drop("valid_from", "valid_to").exceptAll(two).isEmpty()
        assert found.where("valid_from = 1").count() == one.count() and found.where("valid_to IS NULL").count() == two.count()
    again = history.take_delivery(Warehouse(scratch), jobs.load_movies(spark, source), 3)
    assert again.where("valid_to IS NULL").count() == one.count()
    assert again.where("valid_from = 3 AND valid_to IS NULL").count() == found.where("valid_to = 2").count()


def test_profile(spark, data_dir):
    found = {(r.table_name, r.column_name): r for r in jobs.profile_tables(spark, f"{data_dir}/sf0.001").collect()}
    assert len(found) == 36
    links = spark.read.parquet(f"{data_dir}/sf0.001/film_links.parquet").collect()
    r = found["film_links", "tmdbId"]
    cells = [x.tmdbId for x in links if x.tmdbId is not None]
    assert (r.row_count, r.null_cells, r.min_length, r.max_length, r.min_value) == (
        len(links), len(links) - len(cells), min(map(len, cells)), max(map(len, cells)), None)
    r = found["film_links", "movieId"]
    assert (r.min_length, r.min_value, r.max_value) == (None, min(x.movieId for x in links), max(x.movieId for x in links))
    assert abs(r.distinct_values - len(links)) <= 0.05 * len(links)


def test_features_shuffle_ratings_once_by_user(spark):
    ratings = spark.createDataFrame([(1, 2, 5)], "userid int, movieid int, timestamp long")
    ratings = ratings.selectExpr("userid", "movieid", "cast(3 as decimal(3,1)) rating", "timestamp")
    plan = history.rating_history_features(ratings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(userid") == 1
