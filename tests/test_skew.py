"""Joins with a key that most rows share; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.skew import frequent_keys, join_unique


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_dominant_key_stay_spread(spark, how):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = F.when(F.col("id") % 10 < 6, 1).when(F.col("id") % 10 == 9, None).otherwise(F.col("id"))
    rows = spark.range(0, 8_000, numPartitions=8).withColumn("movieid", key)
    table = spark.range(0, 8_000, 2).union(spark.range(1, 2)).select(F.col("id").alias("movieid"), (F.col("id") * 2).alias("value"))
    assert [r.movieid for r in frequent_keys(rows, "movieid").collect()] == [1]
    joined = join_unique(rows, table, "movieid", how)
    tasks = joined.where("movieid = 1").select(F.spark_partition_id()).distinct().count()
    plain = rows.join(table, "movieid", how)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks == 8
    assert sorted(map(tuple, joined.select(*plain.columns).collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
