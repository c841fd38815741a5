"""Readers for the raw catalogue files.

Raw files arrive either as headed CSV text or as Parquet copies of those cells. Every
loader reads its file with an all-text (or as-delivered) schema, by header name rather
than by position, so a reordered file still loads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_csv(path: str, fmt: str | None) -> bool:
    return (fmt or "").lower() == "csv" or path.lower().rstrip("/").endswith(".csv")


def read_text_table(
    spark: SparkSession,
    path: str,
    columns: list[str],
    fmt: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a raw table with every listed column as text, selected by header name.

    CSV is read with doubled-quote escaping; ``multiline`` allows quoted line breaks,
    which also makes each file a single split, so leave it off for large flat files.
    Columns missing from the file read as NULL.
    """
    if _is_csv(path, fmt):
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    present = set(df.columns)
    return df.select(
        [
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in columns
        ]
    )


def stream_source(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Options of a file stream over raw table ``name``: a folder of Parquet files, or files of that name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(path) and system.getFileStatus(path).isDirectory():
        return {"path": path.toString()}
    return {"path": folder, "pathGlobFilter": f"{name}*"}
