"""Analyses of the movie catalogue itself: genres, keywords, directors, companies.

Movie rows may repeat, or differ between versions of one id. Analyses that count movies
count distinct ids; analyses that add money first settle one value per id (its largest),
then sum, so a repeated row never inflates a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalize_title
from marquee.operators.components import connected_components
from marquee.operators.pairs import pair_statistics
from marquee.operators.ranking import top_k
from marquee.operators.stats import sorted_rank_median
from marquee.plans.ratings import director_links


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def per_movie_money(movies: DataFrame) -> DataFrame:
    """(id, budget, revenue, first_date, last_date): largest budget and revenue per id."""
    return (
        movies.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max("budget").alias("budget"),
            F.max("revenue").alias("revenue"),
            F.min("release_date").alias("first_date"),
            F.max("release_date").alias("last_date"),
        )
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Distinct movie ids per (genre id, genre name), dated or not."""
    g = movies.select("id", F.explode("genres").alias("g"))
    return g.groupBy(
        F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")
    ).agg(F.count_distinct("id").alias("movie_count"))


def genre_revenue_by_year(movies: DataFrame) -> DataFrame:
    """Per genre id and release year: distinct movies, total budget and revenue.

    Each (movie id, genre id) is settled to one dated row first: the one with the
    largest revenue, then the largest budget.
    """
    g = movies.where(F.col("release_date").isNotNull() & F.col("id").isNotNull()).select(
        "id", "budget", "revenue", "release_date", F.explode("genres").alias("g")
    ).where(F.col("g.id").isNotNull())
    settled = g.groupBy("id", F.col("g.id").alias("genre_id")).agg(
        F.max(F.struct("revenue", "budget", "release_date")).alias("_p")
    )
    return settled.groupBy("genre_id", F.year("_p.release_date").alias("year")).agg(
        F.count_distinct("id").alias("movies"),
        _money_sum("_p.budget").alias("total_budget"),
        _money_sum("_p.revenue").alias("total_revenue"),
    )


def top_keywords(keywords: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` keyword ids on the most distinct movies, ties by smaller id."""
    pairs = keywords.select("id", F.explode("keywords").alias("kw")).where(
        F.col("kw.id").isNotNull()
    )
    counts = pairs.groupBy(F.col("kw.id").alias("keyword_id")).agg(
        F.count_distinct("id").alias("movies")
    )
    return top_k(counts, [F.col("movies").desc(), F.col("keyword_id").asc()], k)


def director_filmography(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Per director name: movies, how many are catalogued, their years and total revenue."""
    d = director_links(credits)
    m = per_movie_money(movies).select(
        "id",
        "revenue",
        F.year("first_date").alias("_y0"),
        F.year("last_date").alias("_y1"),
        F.lit(True).alias("_in"),
    )
    j = d.join(m, "id", "left")
    return j.groupBy("directors").agg(
        F.count_distinct("id").alias("movies"),
        F.count_distinct(F.when(F.col("_in"), F.col("id"))).alias("matched"),
        F.min("_y0").cast("int").alias("first_year"),
        F.max("_y1").cast("int").alias("last_year"),
        _money_sum("revenue").alias("total_revenue"),
    )


def director_genre_counts(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Per director name and genre id: distinct movies of that genre they directed."""
    genres = (
        movies.select("id", F.explode("genres").alias("g"))
        .where(F.col("g.id").isNotNull() & F.col("id").isNotNull())
        .select("id", F.col("g.id").alias("genre_id"))
        .distinct()
    )
    return (
        director_links(credits)
        .join(genres, "id")
        .groupBy("directors", "genre_id")
        .agg(F.count_distinct("id").alias("movies"))
    )


def collection_summary(movies: DataFrame) -> DataFrame:
    """Per collection id: a name, distinct movies, release span and total revenue."""
    c = movies.where(F.col("belongs_to_collection.id").isNotNull()).select(
        F.col("belongs_to_collection.id").alias("collection_id"),
        F.col("belongs_to_collection.name").alias("collection_name"),
        "id",
        "release_date",
        "revenue",
    )
    per_movie = c.groupBy("collection_id", "id").agg(
        F.max("collection_name").alias("collection_name"),
        F.min("release_date").alias("_d0"),
        F.max("release_date").alias("_d1"),
        F.max("revenue").alias("revenue"),
    )
    return per_movie.groupBy("collection_id").agg(
        F.max("collection_name").alias("collection_name"),
        F.count("id").alias("movies"),
        F.min("_d0").alias("first_release"),
        F.max("_d1").alias("last_release"),
        _money_sum(F.when(F.col("id").isNotNull(), F.col("revenue"))).alias("total_revenue"),
    )


def company_revenue(movies: DataFrame) -> DataFrame:
    """Per production company id: distinct movies and their total budget and revenue."""
    listed = (
        movies.select("id", F.explode("production_companies").alias("c"))
        .where(F.col("c.id").isNotNull())
        .select(F.col("c.id").alias("company_id"), "id")
        .distinct()
    )
    j = listed.join(per_movie_money(movies).select("id", "budget", "revenue"), "id", "left")
    return j.groupBy("company_id").agg(
        F.count("id").alias("movies"),
        _money_sum("budget").alias("total_budget"),
        _money_sum("revenue").alias("total_revenue"),
    )


def country_decade_counts(movies: DataFrame) -> DataFrame:
    """Distinct movies per production country code and release decade."""
    c = movies.where(F.col("release_date").isNotNull()).select(
        "id",
        (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("decade"),
        F.explode("production_countries").alias("pc"),
    )
    return c.groupBy(F.col("pc.iso_3166_1").alias("country"), "decade").agg(
        F.count_distinct("id").alias("movies")
    )


def language_by_year(movies: DataFrame) -> DataFrame:
    """Distinct movies per original language and release year."""
    return (
        movies.where(F.col("release_date").isNotNull())
        .groupBy("original_language", F.year("release_date").alias("year"))
        .agg(F.count_distinct("id").alias("movies"))
    )


def genre_roi(movies: DataFrame) -> DataFrame:
    """Per genre id: movies with positive budget and revenue, and their median revenue/budget."""
    money = per_movie_money(movies).where((F.col("budget") > 0) & (F.col("revenue") > 0))
    genres = (
        movies.select("id", F.explode("genres").alias("g"))
        .where(F.col("g.id").isNotNull())
        .select("id", F.col("g.id").alias("genre_id"))
        .distinct()
    )
    ratios = genres.join(money, "id").select(
        "genre_id", (F.col("revenue").cast("double") / F.col("budget").cast("double")).alias("roi")
    )
    med = sorted_rank_median(ratios, ["genre_id"], "roi")
    return med.select(
        "genre_id", F.col("value_count").alias("movies"), F.col("median").alias("median_roi")
    )


def duplicate_titles_by_year(movies: DataFrame) -> DataFrame:
    """Normalised (title, release year) pairs carried by two or more distinct movie ids."""
    keyed = (
        movies.where(
            F.col("release_date").isNotNull()
            & F.col("original_title").isNotNull()
            & F.col("id").isNotNull()
        )
        .select(
            normalize_title(F.col("original_title")).alias("title_key"),
            F.year("release_date").alias("year"),
            "id",
        )
        .distinct()
    )
    return (
        keyed.groupBy("title_key", "year")
        .agg(F.count(F.lit(1)).alias("movies"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("movies") >= 2)
    )


def director_collaboration_components(credits: DataFrame) -> DataFrame:
    """Directors grouped into connected groups linked by co-directing a movie.

    Each movie links its directors to the least name among them (a star, never all
    pairs); components are then found by :func:`connected_components`.
    """
    d = director_links(credits)
    least = d.groupBy("id").agg(F.min("directors").alias("_hub"))
    edges = (
        d.join(least, "id")
        .where(F.col("directors") != F.col("_hub"))
        .select(F.col("directors").alias("a"), F.col("_hub").alias("b"))
    )
    nodes = d.select(F.col("directors").alias("node")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("directors"), "component", "size"
    )


def keyword_cooccurrence(keywords: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` keyword-id pairs carried together by the most distinct movie ids.

    The pairs among the ``k`` most common keywords set a bound: a keyword on fewer movies than
    the last of their ``k`` best pairs cannot enter the result and is left out.
    """
    carried = (
        keywords.select("id", F.explode("keywords").alias("kw"))
        .where(F.col("kw.id").isNotNull() & F.col("id").isNotNull())
        .select("id", F.col("kw.id").alias("keyword_id"))
        .distinct()
        .checkpoint()
    )

    def best(rows: DataFrame, least: int) -> DataFrame:
        pairs = pair_statistics(rows, "id", "keyword_id", min_common=least).select(
            F.col("a").alias("keyword_a"), F.col("b").alias("keyword_b"), F.col("n").alias("movies")
        )
        return top_k(pairs, [F.col("movies").desc(), F.col("keyword_a").asc(), F.col("keyword_b").asc()], k)

    counts = carried.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("movies"))
    common = top_k(counts, [F.col("movies").desc(), F.col("keyword_id").asc()], k)
    found = best(carried.join(F.broadcast(common), "keyword_id", "left_semi"), 1)
    pairs, least = found.agg(F.count(F.lit(1)), F.min("movies")).first()
    return best(carried, least if pairs == k else 1)
