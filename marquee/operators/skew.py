"""Joins whose keys are unevenly frequent, such as ratings with the few movies everyone rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(rows: DataFrame, key: str, most: int = 1_000) -> DataFrame:
    """Values of ``key`` that hold over one in ``most`` rows each, so fewer than ``most`` values."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    # the total is one row, so this join adds a column and no rows
    return counts.join(F.broadcast(total), F.col("n") * most > F.col("total")).select(key)


def join_unique(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", most: int = 1_000) -> DataFrame:
    """Join ``rows`` to ``table``, which has at most one row per ``key`` (``how``: inner or left).

    Rows of frequent keys stay in the tasks that read them: their few table rows are broadcast,
    fewer than ``most``. All other rows are shuffled, and none of their keys holds more than
    one in ``most`` rows. ``rows`` is read more than once, so it should be cheap or stored.
    """
    frequent = F.broadcast(frequent_keys(rows, key, most))
    few = F.broadcast(table.join(frequent, key, "left_semi"))
    here = rows.join(frequent, key, "left_semi").join(few, key, how)
    return here.unionByName(rows.join(frequent, key, "left_anti").join(table, key, how))
