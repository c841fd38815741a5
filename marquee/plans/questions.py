"""Parameterised questions over the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_genre_of_year(genre_popularity: DataFrame, year: int = 2017) -> DataFrame:
    """Genres whose mean popularity in ``year`` equals that year's highest; all ties kept."""
    of_year = genre_popularity.where(F.col("year") == year)
    # One year holds one row per genre name, so this window is small by construction.
    best = F.max("avg_popular").over(Window.partitionBy("year"))
    return of_year.withColumn("_best", best).where(F.col("avg_popular") == F.col("_best")).drop("_best")


def _horror_totals(flags: DataFrame) -> DataFrame:
    return (
        flags.where(F.col("horror") & ~F.col("scifi"))
        .groupBy("directors", "horror_movie_name", "scifi_movie_name")
        .agg(F.sum("horror_revenue").alias("total_revenue"))
        .where(F.col("total_revenue") != 0)
    )


def _top(totals: DataFrame, k: int) -> DataFrame:
    return (
        totals.orderBy(
            F.col("total_revenue").desc(),
            F.col("directors").asc_nulls_first(),
            F.col("horror_movie_name").asc_nulls_first(),
        )
        .limit(k)
        .select(
            "directors",
            "horror_movie_name",
            F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        )
    )


def top_horror_directors_by_revenue(flags: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` (director, horror title) pairs by revenue among horror, not sci-fi, credits."""
    return _top(_horror_totals(flags), k)


def top_horror_only_directors(flags: DataFrame, k: int = 5) -> DataFrame:
    """As :func:`top_horror_directors_by_revenue`, minus directors of any sci-fi movie."""
    scifi_directors = (
        flags.where(F.col("scifi") & F.col("directors").isNotNull()).select("directors").distinct()
    )
    return _top(_horror_totals(flags).join(scifi_directors, "directors", "left_anti"), k)


def best_rated_in_years(best_rated: DataFrame, lo: int = 1910, hi: int = 1919) -> DataFrame:
    """Rows of the best-rated report whose year lies in ``[lo, hi]``."""
    return best_rated.where(F.col("year").between(lo, hi)).select(
        "movie_name", F.col("max_rating").alias("rating"), "year"
    )


def standing_answers(genre_popularity: DataFrame, best_rated: DataFrame, flags: DataFrame) -> DataFrame:
    """The three standing questions answered from the reports, one row per answer row."""

    def rows(answers: DataFrame, question: str, **columns: str) -> DataFrame:
        types = {"name": "string", "title": "string", "year": "int", "value": "decimal(38,16)"}
        return answers.select(
            F.lit(question).alias("question"),
            *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
        )

    return (
        rows(top_genre_of_year(genre_popularity), "top_genre_of_year", name="genre", year="year", value="avg_popular")
        .union(rows(top_horror_directors_by_revenue(flags), "top_horror_directors_by_revenue",
                    name="directors", title="horror_movie_name", value="total_revenue"))
        .union(rows(best_rated_in_years(best_rated), "best_rated_in_years",
                    title="movie_name", year="year", value="rating"))
    )
