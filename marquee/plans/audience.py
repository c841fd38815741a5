"""Who rates what, and how far the ratings can be trusted to reach the right movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.skew import join_unique
from marquee.operators.stats import exact_mean
from marquee.plans.ratings import genre_bridge, latest_rating_per_user_movie, utc_month


def rating_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users of each starting month who rate in later months.

    A user's months are collected after repeats are gone: at most one entry a calendar month.
    """
    months = ratings.groupBy("userid").agg(F.collect_set(utc_month("timestamp")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", after.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Everyone is active in the month they start in, so that count is the cohort's size.
    everyone = F.max("active_users").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone)


def user_genre_profile(ratings: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: number and mean of their current ratings, beside their overall mean.

    A few movies draw a large part of all ratings, so single ratings meet their movie's genres
    in a join that leaves those ratings where they are.
    """
    current = latest_rating_per_user_movie(ratings).where(F.col("rating").isNotNull()).checkpoint()
    genres = genre_bridge(links, movies).groupBy("movieid").agg(F.collect_list("genre_id").alias("genre_ids"))
    overall = current.groupBy("userid").agg(exact_mean("rating").alias("user_mean"))
    per_genre = (
        join_unique(current, genres, "movieid")
        .select("userid", "rating", F.explode("genre_ids").alias("genre_id"))
        .groupBy("userid", "genre_id")
        .agg(F.count(F.lit(1)).alias("ratings"), exact_mean("rating").alias("mean_rating"))
    )
    return per_genre.join(overall, "userid").select("userid", "genre_id", "ratings", "mean_rating", "user_mean")


def link_route_check(links: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Whether a link's IMDb number and TMDB id lead to the same movie, and the ratings at stake."""
    ids = movies.where(F.col("id").isNotNull())
    by_imdb = ids.groupBy(F.col("imdb_id_clean").alias("imdbid")).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    by_tmdb = ids.select(F.col("id").alias("tmdbid"), F.lit(True).alias("known")).distinct()
    counts = ratings.groupBy("movieid").agg(F.count(F.lit(1)).alias("rating_rows"))
    imdb, tmdb = F.col("first").isNotNull(), F.col("known").isNotNull()
    same = (F.col("first") == F.col("tmdbid")) & (F.col("last") == F.col("tmdbid"))
    verdict = (
        F.when(~imdb & ~tmdb, "none")
        .when(~tmdb, "imdb_only")
        .when(~imdb, "tmdb_only")
        .when(same, "same")
        .otherwise("conflict")
    )
    return (
        links.join(by_imdb, "imdbid", "left")
        .join(by_tmdb, "tmdbid", "left")
        .join(counts, "movieid", "left")
        .select("movieid", verdict.alias("verdict"), F.coalesce("rating_rows", F.lit(0)).alias("rating_rows"))
    )
