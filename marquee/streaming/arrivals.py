"""Raw CSV files that arrive one by one, added to the typed tables.

A file comes as a row (file, kind, text); its kind names the raw table it belongs to. Each
micro-batch writes its typed rows beside the tables they belong to, and one append to the
publication log makes the rows and the names of their files current together. A file whose
name is known adds nothing, so neither a restart nor a second run takes a file in twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.plans import loads
from marquee.sources.csv_texts import read_csv_texts
from marquee.sources.publish import APPEND, Warehouse
from marquee.sources.raw import stream_source

FILES = "arrived_files"
ARRIVALS = "file string, kind string, arrived bigint, text string"
LOADS = {
    "credits": loads.load_credits, "keywords": loads.load_keywords, "links": loads.load_links, "ratings": loads.load_ratings,
}


def arrival_stream(spark: SparkSession, folder: str, name: str = "film_arrivals") -> DataFrame:
    """The stream of arriving files in table ``name`` of ``folder``."""
    return spark.readStream.schema(ARRIVALS).format("parquet").options(**stream_source(spark, folder, name)).load()


def take_in(files: DataFrame, warehouse: Warehouse, tag: str) -> None:
    """Add the records of new files (file, kind, text) to the tables of their kinds."""
    spark = files.sparkSession
    if warehouse.versions(spark, FILES):
        files = files.join(warehouse.current(spark, FILES).select("file"), "file", "left_anti")
    files = files.where(F.col("kind").isin(*LOADS)).dropDuplicates(["file"])
    for kind in [r["kind"] for r in files.select("kind").distinct().collect()]:
        seen = Observation(f"{kind}_{tag}")
        rows, _ = read_csv_texts(files.where(F.col("kind") == kind), schemas.RAW_COLUMNS[kind], seen)
        warehouse.write_version(LOADS[kind](rows), f"load_{kind}", tag, read=seen, rejected=seen, mode=APPEND)
    if warehouse.pending:
        warehouse.write_version(files.select("file", "kind"), FILES, tag, mode=APPEND)
    warehouse.commit(spark, tag)


def load_arrivals(stream: DataFrame, warehouse: Warehouse, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Take in arriving files micro-batch by micro-batch, from where the last run stopped."""

    def batch(files: DataFrame, number: int) -> None:
        query = files.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        take_in(files, warehouse, f"arrivals_{query}_{number}")

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def arrival_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per typed table: files taken in, their added and quarantined records, and all rows now stored."""
    files = warehouse.current(spark, FILES) if warehouse.versions(spark, FILES) else spark.createDataFrame([], "file string, kind string")
    taken = files.groupBy(F.concat(F.lit("load_"), F.col("kind")).alias("table_name")).agg(F.count(F.lit(1)).alias("files"))
    log, added = warehouse.log(spark), F.col("adds_to").isNotNull()
    current = [p for kind in LOADS for p in warehouse.versions(spark, f"load_{kind}")]
    return (
        log.where(F.col("path").isin(current)).groupBy("table_name")
        .agg(F.sum(F.when(added, F.col("rows_written")).otherwise(0)).alias("added"),
             F.sum(F.when(added, F.col("rows_rejected")).otherwise(0)).alias("quarantined"),
             F.sum("rows_written").alias("row_count"))
        .join(taken, "table_name", "left")
        .select("table_name", F.coalesce("files", F.lit(0)).alias("files"), "added", "quarantined", "row_count")
    )
