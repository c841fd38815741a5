"""Where the five raw files of one delivery live, and their typed loads.

A delivery is a folder holding one file (or folder of files) per raw table. The names
are the raw table names; the format is Parquet unless ``fmt='csv'``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import loads
from marquee.sources.csv_files import read_csv_files
from marquee.sources.raw import read_text_table

RAW_NAMES = {
    "movies": "film_meta",
    "credits": "film_credits",
    "keywords": "film_keywords",
    "links": "film_links",
    "ratings": "user_ratings",
}


#: Session setting with the number of partitions to parse nested cells in. Parsing costs far
#: more than moving the text, so it helps where a file comes as one split; unset, files are
#: parsed as they are split.
PARSE_PARTITIONS = "spark.marquee.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many partitions as the session asks for, if it does."""
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


@dataclass(frozen=True)
class Delivery:
    """One delivery folder of raw catalogue files.

    Movies hold prose, whose line breaks keep a CSV file from being split over tasks; set
    ``line_breaks`` to False for deliveries without any.
    """

    folder: str
    fmt: str = "parquet"
    line_breaks: bool = True

    def path(self, kind: str) -> str:
        ext = ".csv" if self.fmt == "csv" else ".parquet"
        return f"{self.folder.rstrip('/')}/{RAW_NAMES[kind]}{ext}"

    # Raw tables -------------------------------------------------------------
    def _csv(self, spark: SparkSession, kind: str) -> tuple[DataFrame, DataFrame]:
        return read_csv_files(spark, self.path(kind), schemas.RAW_COLUMNS[kind], self.line_breaks and kind == "movies")

    def _raw(self, spark: SparkSession, kind: str) -> DataFrame:
        """Raw cells. Over-long CSV records are left out (see :meth:`quarantined`)."""
        return self._csv(spark, kind)[0] if self.fmt == "csv" else spark.read.parquet(self.path(kind))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """(kind, file, record, fields, expected_fields): CSV records with more fields than their header."""
        return reduce(
            DataFrame.unionAll, [self._csv(spark, kind)[1].select(F.lit(kind).alias("kind"), "*") for kind in RAW_NAMES]
        )

    def raw_movies(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "csv":
            return spread(self._raw(spark, "movies"))
        return spread(read_text_table(spark, self.path("movies"), schemas.RAW_MOVIE_COLUMNS, self.fmt))

    def raw_credits(self, spark: SparkSession) -> DataFrame:
        return spread(self._raw(spark, "credits"))

    def raw_keywords(self, spark: SparkSession) -> DataFrame:
        return spread(self._raw(spark, "keywords"))

    def raw_links(self, spark: SparkSession) -> DataFrame:
        return self._raw(spark, "links")

    def raw_ratings(self, spark: SparkSession) -> DataFrame:
        return self._raw(spark, "ratings")

    # Typed loads ------------------------------------------------------------
    def movie_rows(self, spark: SparkSession) -> DataFrame:
        return loads.movie_rows(self.raw_movies(spark))

    def movies(self, spark: SparkSession) -> DataFrame:
        return loads.load_movies(self.raw_movies(spark))

    def credits(self, spark: SparkSession) -> DataFrame:
        return loads.load_credits(self.raw_credits(spark))

    def keywords(self, spark: SparkSession) -> DataFrame:
        return loads.load_keywords(self.raw_keywords(spark))

    def links(self, spark: SparkSession) -> DataFrame:
        return loads.load_links(self.raw_links(spark))

    def ratings(self, spark: SparkSession) -> DataFrame:
        return loads.load_ratings(self.raw_ratings(spark))
