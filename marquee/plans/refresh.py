"""The daily full refresh: five loads, then three reports, published together.

Every table is written as a new version first; the reports are built from the new
load versions only after all five loads have succeeded; finally one append to the
publication log makes all versions current at once. A run that fails at any step raises
and publishes nothing, leaving the previous tables readable. A run repeated under an
already committed run tag does nothing; a run restarted after a stop rewrites its own
unpublished version folders, so nothing is duplicated.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.plans import loads, quality, reports
from marquee.sources.layout import Delivery
from marquee.sources.publish import Warehouse

LOADS = ["load_movies", "load_keywords", "load_credits", "load_links", "load_ratings"]
REPORTS = ["genre_popularity_by_year", "best_rated_by_year", "director_genre_flags"]
REJECTS = "movie_load_rejects"


def run_tag_of(run_id: str, prefix: str = "refresh_") -> str:
    """A folder- and table-safe tag: ``- : . +`` in the run id become ``_``."""
    return prefix + run_id.translate(str.maketrans("-:.+", "____"))


def new_tag(name: str) -> str:
    return run_tag_of(datetime.now(timezone.utc).isoformat(), f"{name}_")


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows_read")), obs


def write_movies(raw: DataFrame, warehouse: Warehouse, tag: str) -> None:
    """Write the typed movies and the refused rows in one pass over the raw ones."""
    warehouse.write_split(loads.decided_movies(raw), "refused", "load_movies", REJECTS, tag)


def publish_movies(spark: SparkSession, raw: DataFrame, warehouse: Warehouse) -> None:
    """Load the movies and make them and their rejects current together."""
    tag = new_tag("load_movies")
    write_movies(raw, warehouse, tag)
    warehouse.commit(spark, tag)


#: Column by whose ranges a report is stored, as questions ask for single years.
SORTED_BY = {"genre_popularity_by_year": "year", "best_rated_by_year": "year"}


def publish_table(
    spark: SparkSession, df: DataFrame, name: str, warehouse: Warehouse, mode: str = "replace"
) -> DataFrame:
    """Write ``df`` as the current version of table ``name`` and return the stored rows.

    ``mode``: replace the table, append to it, or create it and fail if it exists.
    """
    tag = new_tag(name)
    warehouse.write_version(df, name, tag, mode=mode, sort_by=SORTED_BY.get(name))
    warehouse.commit(spark, tag)
    return warehouse.current(spark, name)


def write_reports(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, credits: DataFrame, warehouse: Warehouse, tag: str
) -> None:
    """Write the three reports over typed tables."""
    of_movies, read = _counted(movies, f"r1_{tag}")
    report = reports.genre_popularity_by_year(of_movies)
    warehouse.write_version(report, "genre_popularity_by_year", tag, read=read, sort_by="year")
    of_movies, read = _counted(movies, f"r2_{tag}")
    report = reports.best_rated_by_year(of_movies, links, ratings)
    warehouse.write_version(report, "best_rated_by_year", tag, read=read, sort_by="year")
    of_credits, read = _counted(credits, f"r3_{tag}")
    report = reports.director_genre_flags(of_credits, movies)
    warehouse.write_version(report, "director_genre_flags", tag, read=read)


def report_run(spark: SparkSession, raw_movies: DataFrame, delivery: Delivery, warehouse: Warehouse) -> None:
    """Load new movies and rebuild the reports with them; all become current together."""
    tag = new_tag("reports")
    write_movies(raw_movies, warehouse, tag)
    movies = warehouse.version(spark, "load_movies", tag)
    write_reports(movies, delivery.links(spark), delivery.ratings(spark), delivery.credits(spark), warehouse, tag)
    warehouse.commit(spark, tag)


def load_strictly(spark: SparkSession, delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Run the five loads; a cell that cannot be loaded stops its table, not the others.

    Movie rows whose adult cell is not True or False are left out first, as fragments of broken
    lines. Bad cells are counted while a table is written, so each cell is parsed once; a
    version with any is never published, and the table keeps its previous one. Returns
    (table_name, published, row_count, bad_column) with the rows now stored.
    """
    tag, bad = new_tag("strict"), {}
    checked = quality.checked_loads(
        delivery.raw_movies(spark), delivery.raw_keywords(spark), delivery.raw_credits(spark)
    )
    for name in LOADS:
        if name not in checked:
            warehouse.write_version(getattr(delivery, name.removeprefix("load_"))(spark), name, tag)
            continue
        rows, failures = checked[name]
        seen = Observation(f"bad_{name}_{tag}")
        counted = rows.observe(seen, *[F.count_if(failed).alias(c) for c, failed in failures.items()])
        if name == "load_movies":
            # an observation counts the rows below it, so rows are left out above
            counted = counted.where(F.col(loads.REJECT_COLUMN).isNull())
        columns = [f.name for f in StructType.fromDDL(warehouse.tables[name])]
        written = warehouse.write_version(counted.select(*columns), name, tag)
        bad[name] = min((c for c, n in seen.get.items() if n), default=None)
        if bad[name]:
            warehouse.pending.remove(written)
    warehouse.commit(spark, tag)
    stored = warehouse.log(spark).groupBy("table_name").agg(F.max_by("rows_written", "committed_ms").alias("row_count"))
    outcome = [(name, not bad.get(name), bad.get(name)) for name in LOADS]
    return (
        spark.createDataFrame(outcome, "table_name string, published boolean, bad_column string")
        .join(stored, "table_name", "left")
        .select("table_name", "published", F.coalesce("row_count", F.lit(0)).alias("row_count"), "bad_column")
    )


def refresh_all(
    spark: SparkSession, delivery: Delivery, warehouse: Warehouse, run_id: str | None = None
) -> str:
    """Run the whole refresh; returns the run tag whose versions are now current."""
    run_id = run_id or datetime.now(timezone.utc).isoformat()
    tag = run_tag_of(run_id)
    if warehouse.log(spark).where(F.col("run_tag") == tag).limit(1).count() > 0:
        return tag
    warehouse.pending = []

    write_movies(delivery.raw_movies(spark), warehouse, tag)
    for name, raw_df, load in (
        ("load_keywords", delivery.raw_keywords(spark), loads.load_keywords),
        ("load_credits", delivery.raw_credits(spark), loads.load_credits),
        ("load_links", delivery.raw_links(spark), loads.load_links),
        ("load_ratings", delivery.raw_ratings(spark), loads.load_ratings),
    ):
        counted, obs = _counted(raw_df, f"{name}_read")
        warehouse.write_version(load(counted), name, tag, read=obs)

    # Reports read the new load versions, written above.
    def version(name: str) -> DataFrame:
        return warehouse.version(spark, name, tag)

    write_reports(
        version("load_movies"), version("load_links"), version("load_ratings"), version("load_credits"),
        warehouse, tag,
    )
    warehouse.commit(spark, tag)
    return tag


def published_counts(spark: SparkSession, warehouse: Warehouse, tag: str) -> DataFrame:
    """(table_name, row_count) of the eight tables published by run ``tag``."""
    return (
        warehouse.log(spark)
        .where((F.col("run_tag") == tag) & F.col("table_name").isin(LOADS + REPORTS))
        .select("table_name", F.col("rows_written").alias("row_count"))
    )


def audit_rows(spark: SparkSession, warehouse: Warehouse, tag: str | None = None) -> DataFrame:
    """The audit log: one row per table and run (all runs unless ``tag`` is given)."""
    log = warehouse.log(spark).where(F.col("table_name").isin(LOADS + REPORTS))
    if tag is not None:
        log = log.where(F.col("run_tag") == tag)
    return log.select(
        "run_tag", "table_name", "rows_read", "rows_written", "rows_rejected",
        "started_at", "finished_at",
    )
