"""Sessionisation by inactivity gap, without a window over each user's raw events.

A session is a maximal run of one entity's events whose consecutive times differ by at
most ``gap``. Cut the time axis into buckets of width ``gap``. Any two events in one
bucket are within ``gap`` of each other, so a session can only start at the first event
of a bucket, and it does exactly when the previous bucket is empty or ended more than
``gap`` earlier. So the events are first reduced to one row per (entity, bucket); a
window over those rows carries each session's start forward. The number of buckets per
entity is bounded by the covered time span divided by ``gap``, however many events a
busy entity has; the event rows themselves only ever go through aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_buckets(events: DataFrame, entity: str, time: str, gap: int, distinct_of: str | None = None) -> DataFrame:
    """One row per (entity, bucket): its rows, last time, distinct values and the start of its session."""
    values = F.collect_set(distinct_of) if distinct_of else F.lit(None)
    buckets = events.groupBy(entity, F.floor(F.col(time) / gap).alias("_b")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(time).alias("_first"), F.max(time).alias("_last"), values.alias("_values")
    )
    w = Window.partitionBy(entity).orderBy("_b")
    prev_b = F.lag("_b").over(w)
    prev_last = F.lag("_last").over(w)
    starts = (prev_b.isNull()) | (prev_b != F.col("_b") - 1) | (
        F.col("_first") - prev_last > gap
    )
    flagged = buckets.select(entity, "_b", "_rows", "_last", "_values", F.when(starts, F.col("_first")).alias("_s"))
    carried = F.last("_s", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.select(entity, "_rows", "_last", "_values", carried.alias("session_start"))


def sessionize(
    events: DataFrame, entity: str, time: str, gap: int, distinct_of: str | None = None
) -> DataFrame:
    """One row per session: entity, session_start, session_end, rows and distinct count.

    ``distinct_of`` names a column whose distinct values are counted per session.
    """
    sessions = session_buckets(events.where(F.col(time).isNotNull()), entity, time, gap, distinct_of)
    # The buckets' rows lie together by entity, so they are not shuffled again.
    distinct = F.size(F.array_distinct(F.flatten(F.collect_list("_values")))).cast("long")
    return sessions.groupBy(entity, "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_rows").alias("rows"),
        *([distinct.alias("distinct_count")] if distinct_of else []),
    )
