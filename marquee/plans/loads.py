"""The five loads: raw catalogue files to typed tables.

Each load is one narrow pass (scan, parse, cast, project) with no shuffle, so it scales
with the number of input splits. The movie load also decides, per row, whether to refuse
it and why; kept and refused rows come out of the same pass (see :func:`movie_rows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.casts import (
    cast_failed,
    strip_prefixed_id,
    to_bool_word,
    to_decimal,
    to_iso_date,
    to_long,
    to_rounded_int,
)
from marquee.functions.literals import (
    parse_blind_repair,
    parse_python_literal,
    python_literal_as_json_text,
)
from marquee.functions.text import bounded_text, scrub_text

# Columns a movie row is refused for when a present cell does not cast, in the order
# they are checked (after adult). The first failing one is reported.
MOVIE_CHECKED_COLUMNS = [
    "budget", "id", "popularity", "release_date", "revenue", "runtime", "video",
    "vote_average", "vote_count",
]

_TYPE_WORDS = {
    "id": "a whole number",
    "budget": "an exact decimal",
    "popularity": "an exact decimal",
    "release_date": "a yyyy-MM-dd date",
    "revenue": "an exact decimal",
    "runtime": "a number",
    "video": "True or False",
    "vote_average": "a decimal with one place",
    "vote_count": "a number",
}

REJECT_COLUMN = "_reject_column"
REJECT_REASON = "_reject_reason"
RAW_ID = "_raw_id"


def _typed_movie_columns(
    raw: DataFrame, parse: str = "literal"
) -> tuple[dict[str, Column], dict[str, Column]]:
    nested = set(schemas.MOVIE_NESTED)
    s = {c: scrub_text(F.col(c)) for c in schemas.RAW_MOVIE_COLUMNS if c not in nested}
    parser = parse_python_literal if parse == "literal" else parse_blind_repair
    typed = {
        "adult": to_bool_word(s["adult"]),
        "budget": to_decimal(s["budget"], 18, 2),
        "homepage": s["homepage"],
        "id": to_long(s["id"]),
        "imdb_id": s["imdb_id"],
        "original_language": bounded_text(s["original_language"], 5),
        "original_title": s["original_title"],
        "overview": s["overview"],
        "popularity": to_decimal(s["popularity"], 38, 12),
        "poster_path": s["poster_path"],
        "release_date": to_iso_date(s["release_date"]),
        "revenue": to_decimal(s["revenue"], 18, 2),
        "runtime": to_rounded_int(s["runtime"]),
        "status": bounded_text(s["status"], 30),
        "tagline": s["tagline"],
        "title": bounded_text(s["title"], 100),
        "video": to_bool_word(s["video"]),
        "vote_average": to_decimal(s["vote_average"], 3, 1),
        "vote_count": to_rounded_int(s["vote_count"]),
    }
    for c, shape in schemas.MOVIE_NESTED.items():
        typed[c] = parser(F.col(c), shape)
    typed["imdb_id_clean"] = strip_prefixed_id(s["imdb_id"])
    return typed, s


def movie_rows(
    raw: DataFrame, parse: str = "literal", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Typed movie columns plus the refusal decision for every raw row.

    Adds ``_raw_id`` (the id cell as written), ``_reject_column`` (NULL when kept) and
    ``_reject_reason``; ``carry`` names further input columns passed through unchanged.
    ``parse='blind'`` repairs nested cells by turning every apostrophe into a double
    quote, for comparison with loaders that do so.
    """
    typed, scrubbed = _typed_movie_columns(raw, parse)
    reject = F.when(typed["adult"].isNull(), F.lit("adult"))
    reason = F.when(
        typed["adult"].isNull(),
        F.concat(
            F.lit("adult is "),
            F.coalesce(F.concat(F.lit("'"), F.col("adult"), F.lit("'")), F.lit("NULL")),
            F.lit(", not exactly True or False"),
        ),
    )
    for c in MOVIE_CHECKED_COLUMNS:
        bad = cast_failed(scrubbed[c], typed[c])
        reject = reject.when(bad, F.lit(c))
        reason = reason.when(
            bad,
            F.concat(
                F.lit(c + " value '"), F.col(c),
                F.lit("' is not " + _TYPE_WORDS[c]),
            ),
        )
    cols = [typed[c].alias(c) for c in schemas.MOVIE_COLUMNS]
    return raw.select(
        *cols,
        F.col("id").alias(RAW_ID),
        reject.alias(REJECT_COLUMN),
        reason.alias(REJECT_REASON),
        *[F.col(c) for c in carry],
    )


def kept_movies(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(REJECT_COLUMN).isNull()).select(*schemas.MOVIE_COLUMNS)


def refused_movies(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(REJECT_COLUMN).isNotNull()).select(
        F.col(RAW_ID).alias("raw_id"),
        F.col(REJECT_COLUMN).alias("column"),
        F.col(REJECT_REASON).alias("reason"),
    )


def decided_movies(raw: DataFrame) -> DataFrame:
    """Every raw row with the columns of the typed movies and of the refusals; ``refused`` tells which it is."""
    refused = F.col(REJECT_COLUMN).isNotNull()
    return movie_rows(raw).select(
        *schemas.MOVIE_COLUMNS,
        F.when(refused, F.col(RAW_ID)).alias("raw_id"),
        F.col(REJECT_COLUMN).alias("column"),
        F.col(REJECT_REASON).alias("reason"),
        refused.alias("refused"),
    )


def load_movies(raw: DataFrame, parse: str = "literal") -> DataFrame:
    """Typed movies table: kept rows only, repeated rows staying."""
    return kept_movies(movie_rows(raw, parse))


def movie_load_rejects(raw: DataFrame) -> DataFrame:
    """Rows the movie load refuses, with the first failing column and a reason."""
    return refused_movies(movie_rows(raw))


def load_keywords(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed keywords: ``id`` unchanged, ``keywords`` parsed as a list of (id, name)."""
    return raw.select(
        F.col("id").try_cast("bigint").alias("id"),
        parse_python_literal(F.col("keywords").cast("string"), schemas.ID_NAME).alias("keywords"),
        *[F.col(c) for c in carry],
    )


def load_credits(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed credits: ``cast`` kept as JSON text, ``crew`` as (name, job) pairs."""
    return raw.select(
        python_literal_as_json_text(F.col("cast").cast("string")).alias("cast_json"),
        parse_python_literal(F.col("crew").cast("string"), schemas.CREW).alias("crew"),
        F.col("id").try_cast("bigint").alias("id"),
        *[F.col(c) for c in carry],
    )


def load_links(raw: DataFrame) -> DataFrame:
    """Typed links with three integer ids; ``tmdbId`` such as ``123.0`` rounds half to even."""
    imdb = scrub_text(F.col("imdbId").cast("string"))
    tmdb = scrub_text(F.col("tmdbId").cast("string"))
    return raw.select(
        F.col("movieId").try_cast("int").alias("movieid"),
        to_long(imdb).alias("imdbid"),
        F.bround(to_decimal(tmdb, 38, 6), 0).try_cast("bigint").alias("tmdbid"),
    )


def load_ratings(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed ratings, no range checks and no de-duplication; ``more`` columns are added."""
    return raw.select(
        F.col("userId").try_cast("int").alias("userid"),
        F.col("movieId").try_cast("int").alias("movieid"),
        F.col("rating").try_cast("decimal(3,1)").alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("timestamp"),
        *more,
    )
