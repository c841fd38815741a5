"""What was known when: the catalogue across deliveries, and each rating's past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources.publish import Warehouse

MOVIE_HISTORY = "movie_history"
#: Seconds over which one task looks at the ratings of a movie.
PERIOD = 30 * 86_400


def take_delivery(warehouse: Warehouse, movies: DataFrame, number: int) -> DataFrame:
    """Bring the stored history up to delivery ``number``, whose typed movies are given.

    The history holds each distinct row once, with the first delivery that has it (``valid_from``)
    and the first that no longer does (``valid_to``, NULL while it lasts). It is replaced as a
    whole once complete. A delivery that was taken in before changes nothing.
    """
    spark, tag, columns = movies.sparkSession, f"{MOVIE_HISTORY}_{number}", movies.columns
    warehouse.tables[MOVIE_HISTORY] = f"{schemas.MOVIES}, valid_from int, valid_to int"
    if warehouse.log(spark).where(F.col("run_tag") == tag).isEmpty():
        new = movies.select("*", F.lit(None).cast("int").alias("valid_from"), F.lit(True).alias("there"))
        ended = None
        if warehouse.versions(spark, MOVIE_HISTORY):
            known = warehouse.current(spark, MOVIE_HISTORY)
            ended = known.where("valid_to IS NOT NULL")
            new = new.unionAll(known.where("valid_to IS NULL").select(*columns, "valid_from", F.lit(False)))
        history = new.groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("there").alias("there")).select(
            *columns, F.coalesce("valid_from", F.lit(number)).alias("valid_from"),
            F.when(~F.col("there"), F.lit(number)).alias("valid_to"),
        )
        warehouse.write_version(history.unionAll(ended) if ended else history, MOVIE_HISTORY, tag)
        warehouse.commit(spark, tag)
    return warehouse.current(spark, MOVIE_HISTORY)


def _with_past(rows: DataFrame, key: str, past: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add aggregates over the rows of the same ``key`` with a smaller timestamp.

    ``past`` maps a name to an aggregate of rows and the one that combines its results. A key's
    rows are dealt by period: within a period they are looked at in order, and earlier periods
    come as one row each, so that the ratings of a popular movie spread over many tasks.
    """
    rows = rows.withColumn("period", F.floor(F.col("timestamp") / PERIOD))
    within = Window.partitionBy(key, "period").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy(key, "period").agg(*[one.alias(n) for n, (one, _) in past.items()])
    before = periods.select(key, "period", *[both.over(earlier).alias(f"{n}_before") for n, (_, both) in past.items()])
    return rows.withColumns({n: one.over(within) for n, (one, _) in past.items()}).join(before, [key, "period"], "left").drop("period")


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and mean of earlier ones of its movie and user, and the user's idle time.

    Ratings of the same second don't count for each other, so no feature knows the future.
    """

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    rows = _with_past(
        ratings, "movieid", {"n": (F.count("rating"), F.sum("n")), "sum": (F.sum("rating"), F.sum("sum"))}
    )
    # Only the totals go on to the users, in the few bytes that they need.
    rows = rows.select(
        *ratings.columns, total("n").cast("long").alias("movie_n"), total("sum").cast("decimal(18,1)").alias("movie_sum")
    )
    # No user rates nearly as much as a popular movie is rated, so a user's ratings stay together.
    past = Window.partitionBy("userid").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "user_n": F.count("rating").over(past), "user_sum": F.sum("rating").over(past), "last": F.max("timestamp").over(past)
    })
    features = []
    for side in ("movie", "user"):
        n = F.col(f"{side}_n")
        mean = F.when(n > 0, F.col(f"{side}_sum").cast("double") / n)
        features += [n.alias(f"prior_{side}_ratings"), mean.alias(f"prior_{side}_mean")]
    return rows.select(*ratings.columns, *features, (F.col("timestamp") - F.col("last")).alias("idle_seconds"))
