"""Structured Streaming jobs over arriving ratings files.

Every job reads the raw ratings folder as a file stream, types the rows with the same
expressions as the batch load, and keeps its progress in a checkpoint folder, so a
stopped job resumes where it stopped. Outputs are either Spark's exactly-once file sink
or idempotent upserts made in ``foreachBatch``: replaying a micro-batch after a failure
gives the same table again.

State sizes: running totals keep one row per day or per movie; de-duplication keeps each
distinct row seen, on the executors' disks and in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators.stats import mean_from_parts
from marquee.plans.loads import load_ratings
from marquee.plans.ratings import latest_rating_per_user_movie, utc_day
from marquee.sources.tables import KeyedTable

ALL_COLUMNS = ["userid", "movieid", "rating", "timestamp"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: State on the executors' disks. Counting its rows would look every new one up a second time,
#: and a batch uploads what it changed instead of the whole state.
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: Micro-batches after which a keyed table's changes are merged into one folder.
MERGE_EVERY = 50


def rating_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Typed ratings from a folder of arriving raw Parquet files."""
    reader = spark.readStream.schema(schemas.RAW_RATINGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return load_ratings(reader.parquet(source))


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def _start(writer, once: bool, checkpoint: str):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def stream_load(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append typed ratings to ``target`` through the exactly-once file sink."""
    w = _start(stream.writeStream.format("parquet").outputMode("append"), once, checkpoint)
    return _run(w.start(target), once)


def _replace_by_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Reduce to one row per key, the row of the latest micro-batch winning."""

    def reduce(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in keys]
        best = F.max(F.struct("_epoch", *[c for c in others if c != "_epoch"]))
        out = df.groupBy(*keys).agg(best.alias("_w"))
        return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])

    return reduce


def _totals(target: str, keys: list[str]) -> KeyedTable:
    return KeyedTable(target, _replace_by_key(keys))


def _upserts(table: KeyedTable, tag_batches: bool = False) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch into ``table``, with its number in ``_epoch`` if asked for."""

    def apply(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch.withColumn("_epoch", F.lit(epoch).cast("bigint")) if tag_batches else batch)
        if epoch % MERGE_EVERY == MERGE_EVERY - 1:
            table.merge_changes(batch.sparkSession)

    return apply


def running_totals(
    stream: DataFrame,
    keys: list[str],
    aggs: list,
    target: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Stateful totals per key; each micro-batch's updated rows are upserted by key."""
    agg = stream.groupBy(*keys).agg(*aggs)
    w = agg.writeStream.outputMode("update").foreachBatch(_upserts(_totals(target, keys), tag_batches=True))
    return _run(_start(w, once, checkpoint).start(), once)


def daily_totals(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    days = stream.withColumn("day", utc_day("timestamp"))
    return running_totals(
        days,
        ["day"],
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum("rating").cast("decimal(20,1)").alias("rating_sum"),
            F.count("rating").alias("ratings"),
        ],
        target,
        checkpoint,
        once,
    )


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    t = _totals(target, ["day"]).read(spark)
    return t.select(
        "day", "rows", "rating_sum", mean_from_parts("rating_sum", "ratings").alias("mean_rating")
    )


def movie_totals(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    return running_totals(
        stream,
        ["movieid"],
        [
            F.count(F.lit(1)).alias("rows"),
            F.count("rating").alias("ratings"),
            F.sum("rating").alias("rating_sum"),
        ],
        target,
        checkpoint,
        once,
    )


def read_movie_totals(spark: SparkSession, target: str) -> DataFrame:
    t = _totals(target, ["movieid"]).read(spark)
    return t.select(
        "movieid", "rows", "ratings", mean_from_parts("rating_sum", "ratings").alias("mean_rating")
    )


def dedupe_to_table(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append only first occurrences of each exact row (NULL equal to NULL).

    Rows seen are kept as keyed state in RocksDB, so a batch costs no scan of earlier ones.
    """
    session = stream.sparkSession
    before = {name: session.conf.get(name, None) for name in ROCKSDB}
    for name, value in ROCKSDB.items():  # a query keeps the settings that it starts with
        session.conf.set(name, value)
    try:
        fresh = stream.select(*ALL_COLUMNS).dropDuplicates(ALL_COLUMNS)
        w = _start(fresh.writeStream.format("parquet").outputMode("append"), once, checkpoint)
        query = w.start(target)
    finally:
        for name, value in before.items():
            session.conf.unset(name) if value is None else session.conf.set(name, value)
    return _run(query, once)


def current_ratings(target: str) -> KeyedTable:
    """The table of current ratings per (user, movie) in folder ``target``."""
    return KeyedTable(target, latest_rating_per_user_movie)


def latest_upsert(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the current rating per (user, movie); a late event never replaces a newer one."""
    w = stream.writeStream.foreachBatch(_upserts(current_ratings(target)))
    return _run(_start(w, once, checkpoint).start(), once)


def hourly_counts(
    stream: DataFrame, target: str, checkpoint: str, once: bool = True, delay: str = "1 day"
) -> StreamingQuery:
    """Event-time hourly counts, emitted once the watermark passes the hour.

    Events older than the watermark (``delay`` behind the latest event seen) are dropped.
    """
    timed = stream.withColumn("event_time", F.timestamp_seconds("timestamp"))
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "rows")
    )
    w = _start(counts.writeStream.format("parquet").outputMode("append"), once, checkpoint)
    return _run(w.start(target), once)
