"""The three report tables built from the typed loads.

* genre popularity per release year,
* best rating (and greatest title) per release year, through the IMDb-number bridge,
* director credits flagged as horror and/or science fiction.

All three are declarative plans. Ratings, the large table, are reduced to one row per
movie before any join, so neither the join nor a heavily rated movie becomes a hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas


def genre_popularity_by_year(movies: DataFrame) -> DataFrame:
    """Movies per genre and release year with their mean popularity.

    Each genre element of a dated row counts once (repeated rows count again). Groups are
    keyed by genre id, year and name; the id is then dropped and identical rows merged,
    so two ids of one name merge only when their count and mean also agree.
    """
    elements = movies.where(F.col("release_date").isNotNull()).select(
        F.year("release_date").alias("year"),
        F.col("popularity"),
        F.explode("genres").alias("g"),
    )
    grouped = elements.groupBy(
        F.col("g.id").alias("genre_id"), F.col("year"), F.col("g.name").alias("genre")
    ).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("popularity").cast("decimal(38,16)").alias("avg_popular"),
    )
    return grouped.select("genre", "movie_count", "year", "avg_popular").distinct()


def _rated_movie_years(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Dated movie rows joined through links to their ratings, one row per (movie row, movieid).

    Ratings are reduced to their maximum per movieid first: the maximum does not change
    when rows repeat, and the reduction removes the skew of heavily rated movies.
    """
    best = ratings.groupBy("movieid").agg(F.max("rating").alias("rating"))
    dated = movies.where(F.col("release_date").isNotNull()).select(
        F.year("release_date").alias("year"), "original_title", "imdb_id_clean"
    )
    bridged = dated.join(
        links.select("imdbid", "movieid"), dated["imdb_id_clean"] == links["imdbid"], "inner"
    )
    return bridged.join(best, "movieid", "inner").select("year", "original_title", "rating")


def best_rated_by_year(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year: highest single rating and, independently, the greatest title."""
    joined = _rated_movie_years(movies, links, ratings)
    return joined.groupBy("year").agg(
        F.max("original_title").alias("movie_name"),
        F.max("rating").alias("max_rating"),
    ).select("movie_name", "max_rating", "year")


def best_rated_by_year_argmax(
    movies: DataFrame, links: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Per release year: highest rating and the least title of a row carrying it.

    One aggregate: the minimum of (-rating, title is NULL, title) picks the highest
    rating, then non-NULL titles, then the least title in binary order.
    """
    joined = _rated_movie_years(movies, links, ratings).where(F.col("rating").isNotNull())
    pick = F.min(
        F.struct(
            (-F.col("rating")).alias("neg"),
            F.col("original_title").isNull().alias("no_title"),
            F.col("original_title").alias("title"),
        )
    )
    return joined.groupBy("year").agg(pick.alias("p")).select(
        F.col("p.title").alias("movie_name"),
        (-F.col("p.neg")).cast("decimal(3,1)").alias("max_rating"),
        "year",
    )


def director_credits(credits: DataFrame) -> DataFrame:
    """Distinct (director name, movie id) pairs: crew elements whose job is exactly Director."""
    crew = credits.select("id", F.explode("crew").alias("e"))
    return (
        crew.where(F.col("e.job") == "Director")
        .select(F.col("e.name").alias("directors"), "id")
        .distinct()
    )


def _flagged_movies(movies: DataFrame, horror_id: int, scifi_id: int) -> DataFrame:
    """Per movie id its distinct (genre, title, revenue) as horror and as science fiction.

    One pass over the movies serves both genres. The lists hold an id's versions, not its copies.
    """
    elements = movies.select("id", "original_title", "revenue", F.explode("genres").alias("g"))
    entry = F.struct(F.col("g.name").alias("genre"), "original_title", "revenue")
    return (
        elements.where(F.col("g.id").isin(horror_id, scifi_id) & F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.collect_set(F.when(F.col("g.id") == horror_id, entry)).alias("h"),
            F.collect_set(F.when(F.col("g.id") == scifi_id, entry)).alias("s"),
        )
    )


def director_genre_flags(
    credits: DataFrame,
    movies: DataFrame,
    horror_id: int = schemas.HORROR_ID,
    scifi_id: int = schemas.SCIFI_ID,
) -> DataFrame:
    """Every director credit, left-joined to the horror and science-fiction movies.

    One row per combination of matches; the movie id is not output, so rows may repeat.
    """
    joined = (
        director_credits(credits)
        .join(_flagged_movies(movies, horror_id, scifi_id), "id", "left")
        .select("directors", F.explode_outer("h").alias("h"), "s")
        .select("directors", "h", F.explode_outer("s").alias("s"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "directors",
        F.col("s.original_title").alias("scifi_movie_name"),
        F.col("h.original_title").alias("horror_movie_name"),
        F.col("h.genre").isNotNull().alias("horror"),
        F.col("s.genre").isNotNull().alias("scifi"),
        F.coalesce("h.revenue", zero).alias("horror_revenue"),
        F.coalesce("s.revenue", zero).alias("scifi_revenue"),
    )
