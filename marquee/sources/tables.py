"""Maintained tables on plain Parquet: keyed upserts and column backfills.

Keyed table: an upsert writes only its own rows, as a new folder, and publishes them with one
append to the publication log. Readers reduce all published rows to one per key, so a merge
costs as much as its batch, a merge that dies publishes nothing, and a repeated batch changes
nothing. Folders are merged into one from time to time, which keeps reads short.

Backfill: a column is added to a catalog table's schema, then a filled copy is written
to a new location and the table is repointed, so readers never see a half-filled table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.publish import Warehouse

_MERGED, _CHANGES = "merged", "changes"


@dataclass
class KeyedTable:
    """One row per key in the folder ``root``.

    ``reduce`` turns any rows into one row per key (for example, latest event wins). It must
    give the same rows whatever the order and however often a row is repeated.
    """

    root: str
    reduce: Callable[[DataFrame], DataFrame]

    def upsert(self, batch: DataFrame) -> None:
        """Merge the rows of ``batch`` into the table."""
        self._publish(batch, _CHANGES)

    def merge_changes(self, spark: SparkSession) -> None:
        """Write the current rows as one folder; upserts published meanwhile still count.

        One process merges at a time; any number may upsert.
        """
        paths = self.folders(spark)
        self._publish(self._rows(spark, paths), _MERGED, paths)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of each key."""
        return self._rows(spark, self.folders(spark))

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            raise LookupError(f"nothing was ever published in {self.root}")
        rows = spark.read.parquet(*paths)
        return self.reduce(rows) if len(paths) > 1 else rows

    def folders(self, spark: SparkSession) -> list[str]:
        """The last merged folder and those whose rows no merged folder holds.

        A merge names the folders it has read, so an upsert that was being published at the
        time still counts.
        """
        log = Warehouse(self.root).log(spark).where(F.col("table_name").isin(_MERGED, _CHANGES))
        held = log.select(F.explode("merged").alias("path"))
        return [r["path"] for r in log.select("path").join(held, "path", "left_anti").collect()]

    def _publish(self, rows: DataFrame, part: str, merged: list[str] | None = None) -> None:
        warehouse, tag = Warehouse(self.root), uuid.uuid4().hex
        warehouse.write_version(self.reduce(rows), part, tag).merged = merged
        warehouse.commit(rows.sparkSession, tag)


def backfill_column(
    spark: SparkSession, table: str, column: str, ddl_type: str, fill: Column
) -> None:
    """Add ``column`` to catalog table ``table`` and fill it for every row.

    The schema change comes first (old files read the column as NULL); the filled
    copy is then written beside the old data and the table is repointed to it.
    """
    if column not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {ddl_type})")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == "Location"
    ).select("data_type").first()[0]
    filled = spark.table(table).withColumn(column, fill.cast(ddl_type))
    new_location = f"{location.rstrip('/')}_filled_{uuid.uuid4().hex[:8]}"
    filled.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.sql(f"REFRESH TABLE {table}")
