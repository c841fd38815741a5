"""Aggregate building blocks that stay exact and skew-safe at any scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean(c: Column | str) -> Column:
    """Mean of non-NULL values: exact decimal sum over count, as double; NULL if none.

    Averaging decimals directly rounds the mean to a few extra places; summing exactly
    and dividing once keeps the double as close to the true mean as it can be.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def mean_from_parts(total: Column | str, count: Column | str) -> Column:
    """Mean from a pre-aggregated exact sum and count; NULL when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, F.try_divide(t.cast("double"), n.cast("double")))


def histogram_median(
    df: DataFrame, keys: list[str], value: str, count: str | None = None, how: str = "mean"
) -> DataFrame:
    """Exact median per group for values from a small, fixed domain (such as star ratings).

    The data is first reduced to one row per (group, value) with its count, which
    map-side aggregation does before any shuffle, so even a group holding a large share
    of all rows becomes a handful of rows. A window then walks each group's histogram,
    whose length is bounded by the value domain, not by the data.

    ``how='mean'`` averages the two middle values of an even count; ``how='lower'``
    returns the lower middle value, which is always a value present in the group.
    Returns ``keys + [value_count, median]``.
    """
    weight = F.col(count) if count else F.lit(1)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.sum(weight).alias("_c"))
    )
    w = Window.partitionBy(*keys).orderBy(value)
    walk = hist.select(
        *keys,
        value,
        "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("_upto") - F.col("_c") < rank) & (F.col("_upto") >= rank)

    picked = walk.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.max(F.when(covers(lo_rank), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi_rank), F.col(value))).alias("_hi"),
    )
    if how == "lower":
        med = F.col("_lo")
    else:
        med = (F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2
    return picked.select(*keys, F.col("n").alias("value_count"), med.alias("median"))


def sorted_rank_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per group for continuous values, without one task per group.

    Rows are range-partitioned and sorted by (keys, value), so a large group spreads
    over many partitions. A row's rank within its group is its position in the sorted
    partition plus the number of the group's rows in earlier partitions; those offsets
    come from a per-(group, partition) count table whose size is bounded by the number
    of partitions, not rows. The one or two middle rows of each group are then averaged.
    Returns ``keys + [value_count, median]``.
    """
    vals = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v")
    )
    ordered = vals.orderBy(*keys, "_v").withColumn("_mid", F.monotonically_increasing_id())
    # Both uses below must see the same positions, so they are fixed once.
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).checkpoint()
    parts = ordered.groupBy(*keys, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    wk = Window.partitionBy(*keys).orderBy("_pid")
    parts = parts.select(
        *keys,
        "_pid",
        "_first",
        (F.sum("_cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    ).fillna(0, subset=["_before"])
    o = ordered.alias("o")
    p = parts.alias("p")
    on = [F.col(f"o.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    ranked = o.join(p, on + [F.col("o._pid") == F.col("p._pid")]).select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.col("o._v").alias("_v"),
        F.col("p._n").alias("_n"),
        (F.col("p._before") + (F.col("o._mid") - F.col("p._first")) + 1).alias("_rank"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*keys).agg(
        F.first("_n").alias("value_count"), F.avg("_v").alias("median")
    )
