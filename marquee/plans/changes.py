"""What a new delivery changes in the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(*columns: str) -> Column:
    """Equal exactly where the values are equal, NULLs and nested lists included."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def movie_delivery_changes(current: DataFrame, new: DataFrame) -> DataFrame:
    """Movie ids whose set of distinct rows differs, and the columns that differ.

    ``change`` is added, removed or changed. Columns are compared by their distinct values per
    id, and only for the ids found changed.
    """
    columns = current.columns
    both = (
        current.withColumn("_new", F.lit(False))
        .unionByName(new.withColumn("_new", F.lit(True)))
        .where(F.col("id").isNotNull())
        .checkpoint()  # or every digest would parse its cells again
    )
    sides = [F.min("_new").alias("lo"), F.max("_new").alias("hi")]
    ids = (
        both.groupBy("id", _digest(*columns).alias("row"))
        .agg(*sides)
        .groupBy("id")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max(F.col("lo") == F.col("hi")).alias("differs"))
        .where("differs")
    )
    change = F.when(F.col("lo"), "added").when(~F.col("hi"), "removed").otherwise("changed")
    ids = ids.select("id", change.alias("change"))
    cells = F.array(*[F.struct(F.lit(c).alias("name"), _digest(c).alias("value")) for c in columns])
    differing = (
        both.join(ids.where("change = 'changed'"), "id", "left_semi")
        .select("id", "_new", F.inline(cells))
        .groupBy("id", "name", "value")
        .agg(*sides)
        .where("lo = hi")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("name")).alias("changed_columns"))
    )
    none = F.array().cast("array<string>")
    return ids.join(differing, "id", "left").select(
        "id", "change", F.coalesce("changed_columns", none).alias("changed_columns")
    )
