"""Headed CSV files read by Spark, whatever order each file has its columns in.

The first line of each file tells its columns; files with the same order are read together by
that order, and all rows are put together by name. Spark splits large files over many tasks
unless quoted fields may hold line breaks, which only a reader from the start can tell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.csv_texts import split_records

_RECORD = "_record"


def headers(spark: SparkSession, path: str) -> dict[tuple[str | None, ...], list[str]]:
    """Files under ``path`` by the columns that their first line names."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found: dict[tuple[str | None, ...], list[str]] = {}
    listed = system.listFiles(root, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName()[:1] in "_.":
            continue
        stream = system.open(file)
        codec = codecs.getCodec(file)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        first = (lines.readLine() or "").removeprefix("\ufeff")
        lines.close()
        names = tuple(next(split_records(first), ("", []))[1])
        found.setdefault(names, []).append(file.toString())
    return found


def _read(spark: SparkSession, names: tuple[str | None, ...], files: list[str], columns: list[str], line_breaks: bool) -> DataFrame:
    fields = [f"_{i} string" for i in range(len(names))]
    rows = (
        spark.read.schema(", ".join([*fields, f"{_RECORD} string"]))
        .options(header=True, escape='"', multiLine=line_breaks, mode="PERMISSIVE", columnPruning=False)
        .option("columnNameOfCorruptRecord", _RECORD)
        .csv(files)
    )
    place = {name: i for i, name in enumerate(names)}
    # Spark keeps the text of records with more or fewer fields than there are columns. Quoted
    # parts hold no separators, so the commas outside them tell how many fields there are. Spark
    # refuses to read such texts without any other column, hence the first field's empty start.
    text = F.coalesce(F.col(_RECORD), F.left(F.col("_0"), F.lit(0)))
    bare = F.regexp_replace(text, '"[^"]*"', "")
    n = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    return rows.select(
        *[F.nullif(F.col(f"_{place[c]}"), F.lit("")).alias(c) if c in place else F.lit(None).cast("string").alias(c) for c in columns],
        F.col("_metadata.file_path").alias("_file"),
        F.when(n > len(names), F.rtrim(text, F.lit("\r\n"))).alias(_RECORD),
        n.alias("_fields"),
        F.lit(len(names)).alias("_expected"),
    )


def read_csv_files(
    spark: SparkSession, path: str, columns: list[str], line_breaks: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantined records) of the CSV files under ``path``.

    Rows hold ``columns`` as text; fields that a short record or a file lacks are NULL, and so
    are empty ones. Records with more fields than their header are quarantined with their own
    text. Say so if quoted fields may hold ``line_breaks``: each file is then one task's work.
    """
    parts = [_read(spark, names, files, columns, line_breaks) for names, files in headers(spark, path).items()]
    if not parts:
        raise FileNotFoundError(f"no CSV files under {path}")
    records = reduce(DataFrame.unionByName, parts)
    quarantined = records.where(F.col(_RECORD).isNotNull()).select(
        F.col("_file").alias("file"), F.col(_RECORD).alias("record"),
        F.col("_fields").alias("fields"), F.col("_expected").alias("expected_fields"),
    )
    return records.where(F.col(_RECORD).isNull()).select(*columns), quarantined
