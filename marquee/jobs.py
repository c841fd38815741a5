"""Runnable jobs, one per published table or question.

Every job takes a Spark session and one raw delivery, either the folder of its Parquet
files or a :class:`Delivery` (``Delivery(folder, fmt="csv")`` for CSV), and returns a
DataFrame; nothing is collected to the driver.

Loads and reports publish their table in ``warehouse_dir`` and return the stored rows.
Without that folder, and for other jobs that must write (exports, merges, streams), a
fresh one is taken in the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import (
    audience,
    catalogue,
    changes,
    connections,
    history,
    loads,
    quality,
    questions,
    ratings,
    refresh,
    reports,
)
from marquee.session import new_work_dir
from marquee.sources import catalog, sinks
from marquee.sources.csv_texts import read_csv_texts
from marquee.sources.layout import RAW_NAMES, Delivery
from marquee.sources.publish import Warehouse
from marquee.sources.raw import stream_source


def _delivery(source: str | Delivery) -> Delivery:
    return source if isinstance(source, Delivery) else Delivery(source)


def _warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(folder or new_work_dir(spark, "warehouse"))


# Loads ----------------------------------------------------------------------
def load_movies(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_dir)
    refresh.publish_movies(spark, _delivery(source_dir).raw_movies(spark), wh)
    return wh.current(spark, "load_movies")


def movie_load_rejects(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_dir)
    refresh.publish_movies(spark, _delivery(source_dir).raw_movies(spark), wh)
    return wh.current(spark, refresh.REJECTS)


def load_movies_blind_repair(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return loads.load_movies(_delivery(source_dir).raw_movies(spark), parse="blind")


def load_keywords(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    typed = _delivery(source_dir).keywords(spark)
    return refresh.publish_table(spark, typed, "load_keywords", _warehouse(spark, warehouse_dir))


def load_credits(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    typed = _delivery(source_dir).credits(spark)
    return refresh.publish_table(spark, typed, "load_credits", _warehouse(spark, warehouse_dir))


def load_links(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    typed = _delivery(source_dir).links(spark)
    return refresh.publish_table(spark, typed, "load_links", _warehouse(spark, warehouse_dir))


def load_ratings(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    typed = _delivery(source_dir).ratings(spark)
    return refresh.publish_table(spark, typed, "load_ratings", _warehouse(spark, warehouse_dir))


# Reports --------------------------------------------------------------------
def genre_popularity_by_year(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None
) -> DataFrame:
    report = reports.genre_popularity_by_year(_delivery(source_dir).movies(spark))
    return refresh.publish_table(spark, report, "genre_popularity_by_year", _warehouse(spark, warehouse_dir))


def best_rated_by_year(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None
) -> DataFrame:
    d = _delivery(source_dir)
    report = reports.best_rated_by_year(d.movies(spark), d.links(spark), d.ratings(spark))
    return refresh.publish_table(spark, report, "best_rated_by_year", _warehouse(spark, warehouse_dir))


def best_rated_by_year_argmax(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return reports.best_rated_by_year_argmax(d.movies(spark), d.links(spark), d.ratings(spark))


def director_genre_flags(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None
) -> DataFrame:
    d = _delivery(source_dir)
    report = reports.director_genre_flags(d.credits(spark), d.movies(spark))
    return refresh.publish_table(spark, report, "director_genre_flags", _warehouse(spark, warehouse_dir))


# Questions ------------------------------------------------------------------
def _report(spark: SparkSession, source: str | Delivery, folder: str | None, name: str) -> DataFrame:
    """The stored report in the warehouse ``folder``; without one, the report as part of the question."""
    if folder:
        return Warehouse(folder).current(spark, name)
    d = _delivery(source)
    if name == "genre_popularity_by_year":
        return reports.genre_popularity_by_year(d.movies(spark))
    if name == "best_rated_by_year":
        return reports.best_rated_by_year(d.movies(spark), d.links(spark), d.ratings(spark))
    return reports.director_genre_flags(d.credits(spark), d.movies(spark))


def top_genre_of_year(
    spark: SparkSession, source_dir: str | Delivery, year: int = 2017, warehouse_dir: str | None = None
) -> DataFrame:
    return questions.top_genre_of_year(_report(spark, source_dir, warehouse_dir, "genre_popularity_by_year"), year)


def top_horror_directors_by_revenue(
    spark: SparkSession, source_dir: str | Delivery, k: int = 5, warehouse_dir: str | None = None
) -> DataFrame:
    return questions.top_horror_directors_by_revenue(_report(spark, source_dir, warehouse_dir, "director_genre_flags"), k)


def top_horror_only_directors(
    spark: SparkSession, source_dir: str | Delivery, k: int = 5, warehouse_dir: str | None = None
) -> DataFrame:
    return questions.top_horror_only_directors(_report(spark, source_dir, warehouse_dir, "director_genre_flags"), k)


def best_rated_in_years(
    spark: SparkSession, source_dir: str | Delivery, lo: int = 1910, hi: int = 1919, warehouse_dir: str | None = None
) -> DataFrame:
    return questions.best_rated_in_years(_report(spark, source_dir, warehouse_dir, "best_rated_by_year"), lo, hi)


# Catalogue analyses -----------------------------------------------------------
def movies_per_genre(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.movies_per_genre(_delivery(source_dir).movies(spark))


def genre_revenue_by_year(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.genre_revenue_by_year(_delivery(source_dir).movies(spark))


def top_keywords(spark: SparkSession, source_dir: str | Delivery, k: int = 100) -> DataFrame:
    return catalogue.top_keywords(_delivery(source_dir).keywords(spark), k)


def director_filmography(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return catalogue.director_filmography(d.credits(spark), d.movies(spark))


def director_genre_counts(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return catalogue.director_genre_counts(d.credits(spark), d.movies(spark))


def collection_summary(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.collection_summary(_delivery(source_dir).movies(spark))


def company_revenue(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.company_revenue(_delivery(source_dir).movies(spark))


def country_decade_counts(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.country_decade_counts(_delivery(source_dir).movies(spark))


def language_by_year(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.language_by_year(_delivery(source_dir).movies(spark))


def genre_roi(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.genre_roi(_delivery(source_dir).movies(spark))


def duplicate_titles_by_year(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.duplicate_titles_by_year(_delivery(source_dir).movies(spark))


def director_collaboration_components(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return catalogue.director_collaboration_components(_delivery(source_dir).credits(spark))


# Rating analyses --------------------------------------------------------------
def movie_rating_stats(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.movie_rating_stats(_delivery(source_dir).ratings(spark))


def top_rated_movies_min_votes(
    spark: SparkSession, source_dir: str | Delivery, k: int = 100, min_votes: int = 50
) -> DataFrame:
    d = _delivery(source_dir)
    return ratings.top_rated_movies_min_votes(
        d.ratings(spark), d.links(spark), d.movies(spark), k, min_votes
    )


def rating_histogram(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.rating_histogram(_delivery(source_dir).ratings(spark))


def ratings_per_month(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.ratings_per_month(_delivery(source_dir).ratings(spark))


def approx_distinct_users_per_month(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.approx_distinct_users_per_month(_delivery(source_dir).ratings(spark))


def approx_distinct_raters_per_movie(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.approx_distinct_raters_per_movie(_delivery(source_dir).ratings(spark))


def user_activity(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.user_activity(_delivery(source_dir).ratings(spark))


def latest_rating_per_user_movie(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.latest_rating_per_user_movie(_delivery(source_dir).ratings(spark))


def movie_rating_trend_by_year(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.movie_rating_trend_by_year(_delivery(source_dir).ratings(spark))


def movie_rating_median(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.movie_rating_median(_delivery(source_dir).ratings(spark))


def genre_mean_rating_by_year(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return ratings.genre_mean_rating_by_year(d.ratings(spark), d.links(spark), d.movies(spark))


def median_rating_per_genre(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return ratings.median_rating_per_genre(d.ratings(spark), d.links(spark), d.movies(spark))


def director_mean_rating(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return ratings.director_mean_rating(
        d.ratings(spark), d.links(spark), d.movies(spark), d.credits(spark)
    )


def user_sessions(spark: SparkSession, source_dir: str | Delivery, gap: int = 1800) -> DataFrame:
    return ratings.user_sessions(_delivery(source_dir).ratings(spark), gap)


def daily_trending_movies(spark: SparkSession, source_dir: str | Delivery, k: int = 10) -> DataFrame:
    return ratings.daily_trending_movies(_delivery(source_dir).ratings(spark), k)


def stratified_rating_sample(
    spark: SparkSession, source_dir: str | Delivery, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    raw = _delivery(source_dir).raw_ratings(spark)
    row_id = F.struct("_metadata.file_name", "_metadata.row_index").alias("row_id")
    return ratings.stratified_rating_sample(loads.load_ratings(raw, row_id), fraction, seed)


# Data quality -----------------------------------------------------------------
def _loaded(spark: SparkSession, source_dir: str | Delivery, folder: str | None, *load_jobs) -> Warehouse:
    """The warehouse in ``folder``, or a fresh one that the given loads fill."""
    if folder is None:
        folder = new_work_dir(spark, "warehouse")
        for load in load_jobs:
            load(spark, source_dir, folder)
    return Warehouse(folder)


def reconcile_counts(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare a delivery's rows with the tables in ``warehouse_dir``; without it, load them first."""
    d = _delivery(source_dir)
    wh = _loaded(spark, d, warehouse_dir, load_movies, load_keywords, load_credits, load_links, load_ratings)
    raw = {name: getattr(d, name.replace("load", "raw"))(spark) for name in refresh.LOADS}
    stored = {name: wh.current(spark, name) for name in refresh.LOADS}
    return quality.reconcile_counts(raw, stored, {"load_movies": wh.current(spark, refresh.REJECTS)})


def reconcile_sums(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare a delivery's totals with the tables in ``warehouse_dir``; without it, load them first."""
    d = _delivery(source_dir)
    wh = _loaded(spark, d, warehouse_dir, load_movies, load_ratings)
    return quality.reconcile_sums(
        d.raw_movies(spark), d.raw_ratings(spark), wh.current(spark, "load_movies"), wh.current(spark, "load_ratings")
    )


def profile_tables(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    """What the columns of the five raw tables hold."""
    d = _delivery(source_dir)
    return quality.profile({name: spark.read.parquet(d.path(kind)) if d.fmt != "csv" else getattr(d, f"raw_{kind}")(spark)
                            for kind, name in RAW_NAMES.items()})


def nested_parse_failures(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return quality.nested_parse_failures(
        d.raw_movies(spark), d.raw_keywords(spark), d.raw_credits(spark)
    )


def duplicate_movie_ids(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return quality.duplicate_movie_ids(_delivery(source_dir).movies(spark))


def unlinked_movies(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return quality.unlinked_movies(d.movies(spark), d.links(spark))


def orphan_credits(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return quality.orphan_credits(d.credits(spark), d.movies(spark))


def orphan_ratings(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return ratings.orphan_ratings(d.ratings(spark), d.links(spark))


def rating_value_check(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.rating_value_check(_delivery(source_dir).ratings(spark))


def duplicate_ratings(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return ratings.duplicate_ratings(_delivery(source_dir).ratings(spark))


# Publishing and export ----------------------------------------------------------
def refresh_all(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    """Run the daily refresh into ``warehouse_dir`` (a fresh shared folder by default)."""
    wh = _warehouse(spark, warehouse_dir)
    tag = refresh.refresh_all(spark, _delivery(source_dir), wh)
    return refresh.published_counts(spark, wh, tag)


def load_tables_strict(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the loads so that one bad cell stops its table and keeps the previous version."""
    return refresh.load_strictly(spark, _delivery(source_dir), _warehouse(spark, warehouse_dir))


def publish_sql_tables(
    spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None, database: str = "default"
) -> DataFrame:
    """Run the refresh, offer its tables to SQL users by name and count what each column holds."""
    wh = _warehouse(spark, warehouse_dir)
    refresh.refresh_all(spark, _delivery(source_dir), wh)
    tables = refresh.LOADS + refresh.REPORTS
    for table in tables:
        catalog.offer(spark, wh, table, database)
    return catalog.filled_columns(spark, tables, database)


def load_audit_log(spark: SparkSession, source_dir: str | Delivery, warehouse_dir: str | None = None) -> DataFrame:
    """Run the refresh and return its audit rows."""
    wh = _warehouse(spark, warehouse_dir)
    tag = refresh.refresh_all(spark, _delivery(source_dir), wh)
    return refresh.audit_rows(spark, wh, tag)


def export_movies_csv(
    spark: SparkSession, source_dir: str | Delivery, sep: str = ",", out_dir: str | None = None
) -> DataFrame:
    """Write the typed movies as delimited text and read the folder back."""
    from pyspark.sql.types import StructType

    path = out_dir or new_work_dir(spark, "movies_csv")
    sinks.write_delimited(_delivery(source_dir).movies(spark), path, sep)
    return sinks.read_delimited(spark, path, StructType.fromDDL(schemas.MOVIES), sep)


DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def export_ratings_jdbc(
    spark: SparkSession,
    source_dir: str | Delivery,
    url: str | None = None,
    table: str = "ratings",
    mode: str = "replace",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Bulk-write the typed ratings to a database table and read it back.

    Without ``url`` the target is an embedded Derby database in the shared work folder,
    which only this Spark process can open.
    """
    if url is None:
        url = f"jdbc:derby:{new_work_dir(spark, 'ratings_db')};create=true"
        properties = DERBY_DRIVER
    sinks.write_jdbc(_delivery(source_dir).ratings(spark), url, table, mode, properties)
    return sinks.read_jdbc(spark, url, table, properties, split_by="userid")


# Streams ------------------------------------------------------------------------
def _ratings_stream(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming.ratings import rating_stream

    source = stream_source(spark, source_dir, "user_ratings")
    return rating_stream(spark, source["path"], source.get("pathGlobFilter"))


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_load_ratings(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming import ratings as st

    target, ck = _stream_dirs(spark, "stream_load_ratings")
    st.stream_load(_ratings_stream(spark, source_dir), target, ck)
    return spark.read.parquet(target)


def stream_daily_rating_counts(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming import ratings as st

    target, ck = _stream_dirs(spark, "stream_daily_counts")
    st.daily_totals(_ratings_stream(spark, source_dir), target, ck)
    return st.read_daily_totals(spark, target)


def stream_movie_rating_totals(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming import ratings as st

    target, ck = _stream_dirs(spark, "stream_movie_totals")
    st.movie_totals(_ratings_stream(spark, source_dir), target, ck)
    return st.read_movie_totals(spark, target)


def stream_dedupe_ratings(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming import ratings as st

    target, ck = _stream_dirs(spark, "stream_dedupe")
    st.dedupe_to_table(_ratings_stream(spark, source_dir), target, ck)
    return spark.read.parquet(target)


def stream_latest_rating_upsert(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming import ratings as st

    target, ck = _stream_dirs(spark, "stream_latest")
    st.latest_upsert(_ratings_stream(spark, source_dir), target, ck)
    return st.current_ratings(target).read(spark)


def stream_hourly_counts_watermark(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.streaming import ratings as st

    target, ck = _stream_dirs(spark, "stream_hourly")
    st.hourly_counts(_ratings_stream(spark, source_dir), target, ck)
    return spark.read.parquet(target)


def load_arriving_files(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Add arriving CSV files (table ``film_arrivals``) to the four typed tables they belong to.

    Without ``warehouse_dir`` the tables are loaded first.
    """
    from marquee.streaming import arrivals

    wh = _loaded(spark, source_dir, warehouse_dir, load_credits, load_keywords, load_links, load_ratings)
    stream = arrivals.arrival_stream(spark, source_dir)
    arrivals.load_arrivals(stream, wh, f"{wh.root}/_arrivals_progress")
    return arrivals.arrival_counts(spark, wh)


def stream_enriched_ratings(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Give arriving ratings their movie's title and genres, also where the link arrives later.

    Without ``warehouse_dir`` the delivered movies and the links known so far are loaded first.
    """
    from marquee.streaming import arrivals, enrichment

    wh = _loaded(spark, source_dir, warehouse_dir, load_movie_delivery, load_links)
    enrichment.enrich_arrivals(arrivals.arrival_stream(spark, source_dir), wh, f"{wh.root}/_enrichment_progress")
    return enrichment.enriched_ratings(spark, wh)


# Models ---------------------------------------------------------------------------
def predict_movie_revenue(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    from marquee.plans import revenue

    return revenue.predict_movie_revenue(_delivery(source_dir).movies(spark))


def predict_held_out_ratings(spark: SparkSession, source_dir: str | Delivery, seed: int = 7) -> DataFrame:
    from marquee.plans import recommend

    return recommend.predict_held_out_ratings(_delivery(source_dir).ratings(spark), seed=seed)


def recommend_movies_per_user(spark: SparkSession, source_dir: str | Delivery, k: int = 10) -> DataFrame:
    from marquee.plans import recommend

    return recommend.recommend_movies_per_user(_delivery(source_dir).ratings(spark), k)


# Pair statistics ----------------------------------------------------------------------
def movie_pair_similarity(spark: SparkSession, source_dir: str | Delivery, min_common: int = 20) -> DataFrame:
    return ratings.movie_pair_similarity(_delivery(source_dir).ratings(spark), min_common)


def keyword_cooccurrence(spark: SparkSession, source_dir: str | Delivery, k: int = 100) -> DataFrame:
    return catalogue.keyword_cooccurrence(_delivery(source_dir).keywords(spark), k)


# Connections and audience -----------------------------------------------------------------
def movie_attributes(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return connections.movie_attributes(d.movies(spark), d.keywords(spark), d.credits(spark))


def director_collaboration_pairs(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return connections.director_collaboration_pairs(_delivery(source_dir).credits(spark))


def movie_keyword_similarity(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return connections.movie_keyword_similarity(_delivery(source_dir).keywords(spark))


def actor_separation(spark: SparkSession, source_dir: str | Delivery, source: int | None = None) -> DataFrame:
    return connections.actor_separation(_delivery(source_dir).credits(spark), source)


def rating_cohort_retention(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return audience.rating_cohort_retention(_delivery(source_dir).ratings(spark))


def user_genre_profile(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return audience.user_genre_profile(d.ratings(spark), d.links(spark), d.movies(spark))


def rating_history_features(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    return history.rating_history_features(_delivery(source_dir).ratings(spark))


def link_route_check(spark: SparkSession, source_dir: str | Delivery) -> DataFrame:
    d = _delivery(source_dir)
    return audience.link_route_check(d.links(spark), d.movies(spark), d.ratings(spark))


# New deliveries of CSV files ------------------------------------------------------------------
def _delivered(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw movie rows and quarantined records of the table ``film_deliveries`` (file, text)."""
    files = spark.read.parquet(f"{source_dir}/film_deliveries.parquet")
    return read_csv_texts(files, schemas.RAW_MOVIE_COLUMNS)


def quarantine_overlong_csv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered CSV records with more fields than their file's header."""
    return _delivered(spark, source_dir)[1]


def load_movie_delivery(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the delivered CSV files as the movies table, with its rejects."""
    wh = _warehouse(spark, warehouse_dir)
    refresh.publish_movies(spark, _delivered(spark, source_dir)[0], wh)
    return wh.current(spark, "load_movies")


def movie_delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies that the delivered CSV files add, remove or change."""
    new = loads.load_movies(_delivered(spark, source_dir)[0])
    return changes.movie_delivery_changes(_delivery(source_dir).movies(spark), new)


def movie_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The catalogue as it stood after the first delivery and after the delivered CSV files."""
    wh = _warehouse(spark, warehouse_dir)
    history.take_delivery(wh, _delivery(source_dir).movies(spark), 1)
    return history.take_delivery(wh, loads.load_movies(_delivered(spark, source_dir)[0]), 2)


def daily_report_run(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the delivered CSV files, rebuild the three reports and answer the standing questions."""
    wh = _warehouse(spark, warehouse_dir)
    refresh.report_run(spark, _delivered(spark, source_dir)[0], _delivery(source_dir), wh)
    return questions.standing_answers(
        *[wh.current(spark, name) for name in refresh.REPORTS]
    )
