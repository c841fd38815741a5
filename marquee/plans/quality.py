"""Data-quality checks: reconciliation of loads with their sources, and integrity probes.

Every check is an aggregate or an anti-join over the full tables; none samples rows.
Reconciliations compare the raw files with the tables that were published from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.casts import to_decimal
from marquee.functions.text import scrub_text
from marquee.plans import loads


COUNTS = ["source_rows", "target_rows", "rejected_rows"]


def reconcile_counts(
    raw: dict[str, DataFrame], stored: dict[str, DataFrame], rejected: dict[str, DataFrame]
) -> DataFrame:
    """Raw, stored and refused rows per load; ``ok`` when refusals explain the gap.

    Each argument maps a load's name to rows; loads that refuse nothing need no entry in
    ``rejected``. Stored rows are counted in the published tables, so lost rows show.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), *[(F.col("n") if c == column else F.lit(0)).alias(c) for c in COUNTS]
        )
        for column, side in zip(COUNTS, (raw, stored, rejected))
        for name, df in side.items()
    ]
    diff = F.col("source_rows") - F.col("target_rows")
    return (
        reduce(DataFrame.unionAll, counts)
        .groupBy("table_name")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .select("*", diff.alias("diff"), (diff == F.col("rejected_rows")).alias("ok"))
    )


def _raw_number(c: str) -> Column:
    return to_decimal(scrub_text(F.col(c).cast("string")), 38, 10)


def _sums(df: DataFrame, table: str, columns: dict[str, str], alias: str) -> DataFrame:
    """(table_name, column_name, exact sum) for each column and the expression it is named for."""
    totals = df.agg(*[F.sum(e).cast("decimal(38,2)").alias(c) for c, e in columns.items()])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias(alias)) for c in columns]
    return totals.select(F.inline(F.array(*rows)))


def reconcile_sums(
    raw_movies: DataFrame, raw_ratings: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Exact totals of money, rating and time columns: raw cells versus the stored tables.

    Source sums cover the raw rows the load keeps, NULL cells skipped. ``ok`` is true
    when both sums are equal or both NULL.
    """
    with_raw = raw_movies.select(
        *schemas.RAW_MOVIE_COLUMNS,
        _raw_number("budget").alias("_src_budget"),
        _raw_number("revenue").alias("_src_revenue"),
    )
    kept = loads.movie_rows(with_raw, carry=("_src_budget", "_src_revenue")).where(
        F.col(loads.REJECT_COLUMN).isNull()
    )
    numbers = raw_ratings.select(
        F.col("rating").try_cast("decimal(38,10)").alias("rating"),
        F.col("timestamp").try_cast("decimal(38,0)").alias("timestamp"),
    )
    rated, money = {c: c for c in ("rating", "timestamp")}, {c: c for c in ("budget", "revenue")}
    source = _sums(kept, "load_movies", {c: f"_src_{c}" for c in money}, "source_sum").unionAll(
        _sums(numbers, "load_ratings", rated, "source_sum")
    )
    target = _sums(movies, "load_movies", money, "target_sum").unionAll(
        _sums(ratings, "load_ratings", rated, "target_sum")
    )
    same = F.col("source_sum").eqNullSafe(F.col("target_sum"))
    return source.join(target, ["table_name", "column_name"]).select("*", same.alias("ok"))


def _present(raw: Column) -> Column:
    return raw.isNotNull() & (raw != "nan")


def _failures(df: DataFrame, table: str, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Stack (table, column, present, failed) rows from one pass over ``df``."""
    aggs = []
    for name, raw, typed in pairs:
        p = _present(F.col(raw))
        aggs += [
            F.count_if(p).alias(f"p_{name}"),
            F.count_if(p & F.col(typed).isNull()).alias(f"f_{name}"),
        ]
    counted = df.agg(*aggs)
    return counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(name).alias("column_name"),
                        F.col(f"p_{name}").alias("present_cells"),
                        F.col(f"f_{name}").alias("failed_cells"),
                    )
                    for name, _, _ in pairs
                ]
            )
        )
    )


#: Nested columns of each load, and the raw columns they are parsed from.
NESTED = {
    "load_movies": {c: c for c in schemas.MOVIE_NESTED},
    "load_keywords": {"keywords": "keywords"},
    "load_credits": {"cast_json": "cast", "crew": "crew"},
}


def _beside_raw(raw_movies: DataFrame, raw_keywords: DataFrame, raw_credits: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of the loads with nested columns, each such cell beside its raw one (``_raw_``)."""
    raw = {"load_movies": raw_movies, "load_keywords": raw_keywords, "load_credits": raw_credits}
    load = {"load_movies": loads.movie_rows, "load_keywords": loads.load_keywords, "load_credits": loads.load_credits}
    carried = {name: {f"_raw_{c}": F.col(c).cast("string") for c in NESTED[name].values()} for name in raw}
    return {name: load[name](df.withColumns(carried[name]), carry=tuple(carried[name])) for name, df in raw.items()}


def nested_parse_failures(
    raw_movies: DataFrame, raw_keywords: DataFrame, raw_credits: DataFrame
) -> DataFrame:
    """Per nested column: raw cells present (not NULL, not ``nan``) and how many failed."""
    rows = _beside_raw(raw_movies, raw_keywords, raw_credits)
    rows["load_movies"] = rows["load_movies"].where(F.col(loads.REJECT_COLUMN).isNull())
    return reduce(
        DataFrame.unionByName,
        [_failures(df, name, [(c, f"_raw_{raw}", c) for c, raw in NESTED[name].items()]) for name, df in rows.items()],
    )


def checked_loads(
    raw_movies: DataFrame, raw_keywords: DataFrame, raw_credits: DataFrame
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Typed rows of the loads that can meet bad cells, and for each column whether its cell is bad.

    Movie rows keep their refusal; those refused for their adult cell are fragments of broken
    lines and have no bad cells.
    """
    out = {}
    for name, df in _beside_raw(raw_movies, raw_keywords, raw_credits).items():
        failed = {c: _present(F.col(f"_raw_{raw}")) & F.col(c).isNull() for c, raw in NESTED[name].items()}
        if name == "load_movies":
            kept = F.col(loads.REJECT_COLUMN).isNull()
            failed = {c: kept & bad for c, bad in failed.items()}
            failed |= {c: F.col(loads.REJECT_COLUMN).eqNullSafe(c) for c in loads.MOVIE_CHECKED_COLUMNS}
        out[name] = df, failed
    return out


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids on two or more typed rows, with the number of distinct row versions.

    Only rows of repeated ids are compared column by column, so the full-row
    de-duplication shuffles a small subset.
    """
    movies = movies.where(F.col("id").isNotNull())
    repeated = (
        movies.groupBy("id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
    )
    rows = movies.join(repeated.select("id"), "id", "left_semi")
    versions = rows.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, "id")


def unlinked_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Typed movie rows that no link reaches through the IMDb number."""
    return movies.join(
        links.select("imdbid"), F.col("imdb_id_clean") == F.col("imdbid"), "left_anti"
    ).select("id", "original_title", "imdb_id_clean")


def orphan_credits(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Credit ids missing from the typed movies, with their number of credit rows."""
    counts = credits.groupBy("id").agg(F.count(F.lit(1)).alias("credit_rows"))
    known = movies.select("id").where(F.col("id").isNotNull())
    return counts.join(known, "id", "left_anti")


def find_differences(source: DataFrame, copy: DataFrame, buckets: int = 1 << 16) -> DataFrame:
    """Distinct rows that two tables hold unequally often, with both numbers of occurrences.

    Both sides are first reduced to one digest for each bucket of row hashes. Only rows of
    buckets whose digests differ are compared, so equal tables cost no shuffle of their rows.
    """
    columns = source.columns
    sides = [df.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(buckets)).alias("_bucket")) for df in (source, copy)]

    def digests(side: DataFrame, sign: int) -> DataFrame:
        # sums of hashes don't depend on order, but on how often a row occurs
        row = F.xxhash64(F.lit(7), *columns).cast("decimal(20,0)")
        return side.groupBy("_bucket").agg(F.sum(row * sign).alias("hashes"), F.count(F.lit(1)).cast("long").alias("n")).withColumn("n", F.col("n") * sign)

    unequal = (
        digests(sides[0], 1).unionAll(digests(sides[1], -1)).groupBy("_bucket")
        .agg(F.sum("hashes").alias("hashes"), F.sum("n").alias("n")).where("hashes != 0 OR n != 0").select("_bucket")
    )
    rows = [
        side.join(F.broadcast(unequal), "_bucket", "left_semi").select(*columns, *[F.lit(int(i == j)).alias(n) for j, n in enumerate(("source_rows", "copy_rows"))])
        for i, side in enumerate(sides)
    ]
    return (
        rows[0].unionAll(rows[1]).groupBy(*columns)
        .agg(F.sum("source_rows").alias("source_rows"), F.sum("copy_rows").alias("copy_rows"))
        .where("source_rows != copy_rows")
    )


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the tables: NULL cells, distinct values, text lengths or value range.

    Each table is read once. Distinct values are estimated within about one percent.
    """

    def of(table: str, df: DataFrame) -> DataFrame:
        columns = []
        for field in df.schema:
            c, text = F.col(f"`{field.name}`"), field.dataType.simpleString() == "string"
            length, value = (F.length(c), F.lit(None)) if text else (F.lit(None), c)
            columns.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                F.count_if(c.isNull()).alias("null_cells"), F.approx_count_distinct(c, 0.01).alias("distinct_values"),
                F.min(length.cast("int")).alias("min_length"), F.max(length.cast("int")).alias("max_length"),
                F.min(value.cast("double")).alias("min_value"), F.max(value.cast("double")).alias("max_value"),
            ))
        return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    return reduce(DataFrame.unionAll, [of(table, df) for table, df in tables.items()])
