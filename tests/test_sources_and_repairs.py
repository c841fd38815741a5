"""Broken cells, odd files, repeated runs and rows without ids; all rows are made up."""

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions.literals import parse_python_literal
from marquee.operators.stats import sorted_rank_median
from marquee.plans import catalogue
from marquee.sources.publish import Warehouse, has_data
from marquee.sources.raw import read_text_table

ITEM = "struct<id:bigint,name:string>"


@pytest.mark.parametrize(
    "cell, schema, expected",
    [
        ("{'id': 1, 'name': 'A'}", ITEM, (1, "A")),
        ("{'id': 1, 'name': 'A", ITEM, None),
        ("{'id': 1, 'name': 'A'} trailing", ITEM, None),
        ("[{'id': 1, 'name': 'A'}]", ITEM, None),
        ("{'id': 1, 'name': 'A'}", f"array<{ITEM}>", None),
        ("[{'id': 1, 'name': 'A'}]", f"array<{ITEM}>", [(1, "A")]),
        ("{'id': 1, 'name': 'x\\U0001F600\\xe9'}", ITEM, (1, "x😀é")),
    ],
)
def test_only_whole_literals_parse(spark, cell, schema, expected):
    row = spark.createDataFrame([(cell,)], "c string").select(parse_python_literal(F.col("c"), schema)).first()[0]
    assert row == expected


def test_rows_without_id_keep_their_company_and_collection(spark):
    rows = [
        (None, [(7, "Lone")], (5, "Set"), Decimal(1), Decimal(2)),
        (1, [(8, "Both")], (6, "Other"), Decimal(3), Decimal(4)),
        (1, [(8, "Both")], (6, "Other"), Decimal(5), None),
    ]
    movies = spark.createDataFrame(
        rows,
        f"id int, production_companies array<{ITEM}>, belongs_to_collection {ITEM}, "
        "budget decimal(20,2), revenue decimal(20,2)",
    ).withColumn("release_date", F.lit("2001-02-03").cast("date"))
    companies = {r.company_id: (r.movies, r.total_budget, r.total_revenue) for r in catalogue.company_revenue(movies).collect()}
    assert companies == {7: (0, 0, 0), 8: (1, 5, 4)}
    collections = {r.collection_id: (r.movies, r.total_revenue) for r in catalogue.collection_summary(movies).collect()}
    assert collections == {5: (0, 0), 6: (1, 4)}


def test_sample_does_not_depend_on_splits(spark, data_dir):
    rows = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows.append(sorted(map(tuple, jobs.stratified_rating_sample(spark, f"{data_dir}/sf0.01", 0.05).collect()), key=str))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    total = jobs.load_ratings(spark, f"{data_dir}/sf0.01").count()
    assert rows[0] == rows[1] and abs(len(rows[0]) - 0.05 * total) < 4 * (0.05 * total) ** 0.5


def test_csv_columns_are_found_by_name(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('b,a\n"two, 2",1\n')
    assert read_text_table(spark, f"{scratch}/a.csv", ["a", "b", "c"]).first() == ("1", "two, 2", None)


def test_a_died_write_counts_as_no_data(spark, scratch):
    os.makedirs(f"{scratch}/t/_temporary/0")
    assert not has_data(spark, f"{scratch}/t") and not has_data(spark, f"{scratch}/none")
    spark.range(3).withColumn("_bucket", F.lit(1)).write.partitionBy("_bucket").parquet(f"{scratch}/u")
    assert has_data(spark, f"{scratch}/u")


def test_audit_times_are_instants(spark, scratch):
    warehouse = Warehouse(scratch)
    before = datetime.now(timezone.utc).timestamp()
    warehouse.write_version(spark.range(2).toDF("x"), "t", "run1")
    warehouse.commit(spark, "run1")
    started = warehouse.log(spark).select(F.unix_micros("started_at")).first()[0] / 1e6
    assert before - 1 <= started <= before + 120


def test_median_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    df = spark.createDataFrame([(k, float(v)) for k in range(5) for v in range(k + 3)], "k int, v double")
    found = {r.k: r["median"] for r in sorted_rank_median(df, ["k"], "v").collect()}
    spark.conf.unset("spark.sql.exchange.reuse")
    assert found == {k: (k + 2) / 2 for k in range(5)}
