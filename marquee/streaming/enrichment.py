"""Arriving ratings with title and genres of their movie, whose link may arrive later.

Each micro-batch adds the ratings whose movie has a link to one table and keeps the others in a
second one, from where a later link fetches them. Both tables, the new links and the names of
the files become current with one append to the publication log, so ratings wait across
restarts and a file that is seen again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators.skew import join_unique
from marquee.plans import loads
from marquee.sources.csv_texts import read_csv_texts
from marquee.sources.publish import APPEND, Warehouse

ENRICHED, WAITING, FILES = "enriched_ratings", "waiting_ratings", "enriched_files"
_LOADS = {"links": loads.load_links, "ratings": loads.load_ratings}


def movie_facts(links: DataFrame, movies: DataFrame) -> DataFrame:
    """(movieid, original_title, genre_ids) of each linked movie: its greatest title and all its genres."""
    of_movies = movies.select(F.col("imdb_id_clean").alias("imdbid"), "original_title", F.explode_outer("genres.id").alias("genre"))
    return (
        links.where("movieid IS NOT NULL").select("movieid", "imdbid").distinct()
        .join(of_movies, "imdbid", "left")
        .groupBy("movieid")
        .agg(F.max("original_title").alias("original_title"), F.array_sort(F.collect_set("genre")).alias("genre_ids"))
    )


def enrich(files: DataFrame, warehouse: Warehouse, tag: str) -> None:
    """Take in new files (file, kind, text) of links and ratings."""
    spark = files.sparkSession
    files = files.where(F.col("kind").isin(*_LOADS)).dropDuplicates(["file"])
    if warehouse.versions(spark, FILES):
        files = files.join(warehouse.current(spark, FILES).select("file"), "file", "left_anti")
    if files.isEmpty():
        return
    seen = Observation(f"links_{tag}")
    links, ratings = (
        load(read_csv_texts(files.where(F.col("kind") == kind), schemas.RAW_COLUMNS[kind], counts)[0])
        for (kind, load), counts in zip(_LOADS.items(), (seen, None))
    )
    before = warehouse.current(spark, "load_links").select("movieid", "imdbid").distinct()
    warehouse.write_version(links, "load_links", tag, read=seen, rejected=seen, mode=APPEND)
    arrived = warehouse.version(spark, "load_links", tag).select("movieid", "imdbid").distinct()
    stored = warehouse.versions(spark, ENRICHED)
    if stored:
        ratings = ratings.unionByName(warehouse.current(spark, WAITING))
        # a movie with a further link may have another title and more genres
        further = arrived.join(before, ["movieid", "imdbid"], "left_anti").join(before, "movieid", "left_semi")
        if not further.isEmpty():
            ratings = ratings.unionByName(warehouse.current(spark, ENRICHED).select(*ratings.columns))
            stored = []
    facts = movie_facts(before.union(arrived), warehouse.current(spark, "load_movies"))
    # the join reads its rows several times, so files are parsed once before it
    found = join_unique(ratings.checkpoint(), facts, "movieid", "left").withColumn("waits", F.col("genre_ids").isNull())
    written, _ = warehouse.write_split(found, "waits", ENRICHED, WAITING, tag)
    if stored:
        written.mode, written.adds_to = APPEND, stored[0]
    warehouse.write_version(files.select("file", "kind"), FILES, tag, mode=APPEND)
    warehouse.commit(spark, tag)


def enrich_arrivals(stream: DataFrame, warehouse: Warehouse, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Enrich arriving ratings micro-batch by micro-batch, from where the last run stopped.

    The warehouse holds the movies and the links known so far.
    """

    def batch(files: DataFrame, number: int) -> None:
        query = files.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        enrich(files, warehouse, f"enriched_{query}_{number}")

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def enriched_ratings(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """All ratings that have arrived; those still waiting have no title and no genres."""
    if not warehouse.versions(spark, ENRICHED):
        return spark.createDataFrame([], schemas.ENRICHED_RATINGS)
    waiting = warehouse.current(spark, WAITING).select(
        "*", F.lit(None).cast("string").alias("original_title"), F.array().cast("array<bigint>").alias("genre_ids")
    )
    return warehouse.current(spark, ENRICHED).unionByName(waiting)
