"""CSV deliveries with columns in any order and broken records; all cells are made up."""

import os

import pytest

from marquee import jobs, schemas
from marquee.sources.csv_files import read_csv_files
from marquee.sources.layout import RAW_NAMES, Delivery
from marquee.sources.publish import Warehouse
from marquee.streaming import arrivals


def write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)


@pytest.fixture()
def delivery(scratch):
    """One good, one short and one over-long record in each of the five files."""
    for kind, name in RAW_NAMES.items():
        columns = schemas.RAW_COLUMNS[kind]
        cells = ["1"] * len(columns)
        rows = [columns, cells, cells[:-1], [*cells, "left, over"]]
        write(scratch, f"{name}.csv", "\n".join(",".join(f'"{c}"' if "," in c else c for c in r) for r in rows) + "\n")
    return Delivery(scratch, fmt="csv")


def test_over_long_records_of_every_table_are_quarantined(spark, delivery):
    found = {r.kind: (r.fields - r.expected_fields, r.record[-14:]) for r in delivery.quarantined(spark).collect()}
    assert found == {kind: (1, '1,"left, over"') for kind in RAW_NAMES}
    for kind in RAW_NAMES:
        rows = getattr(delivery, f"raw_{kind}")(spark).collect()
        last = schemas.RAW_COLUMNS[kind][-1]
        assert sorted(str(r[last]) for r in rows) == ["1", "None"]


def test_files_may_order_their_columns_differently(spark, scratch):
    write(scratch, "links/a.csv", "movieId,imdbId,tmdbId\n1,0000002,3\n4,,\n")
    write(scratch, "links/b.csv", '﻿tmdbId,movieId,new\n"5",6,"x ""y"", z"\n7,8,9,\n')
    rows, bad = read_csv_files(spark, f"{scratch}/links", schemas.RAW_COLUMNS["links"])
    assert sorted(map(tuple, rows.collect()), key=str) == [("1", "0000002", "3"), ("4", None, None), ("6", None, "5")]
    assert [(r.record, r.fields, r.expected_fields) for r in bad.collect()] == [("7,8,9,", 4, 3)]


def test_line_breaks_in_quoted_fields(spark, scratch):
    write(scratch, "a.csv", 'id,keywords\n1,"two\nlines, ""both"""\n2,"a\nb",3\n')
    rows, bad = read_csv_files(spark, f"{scratch}/a.csv", ["id", "keywords"], line_breaks=True)
    assert list(map(tuple, rows.collect())) == [("1", 'two\nlines, "both"')]
    assert [r.record for r in bad.collect()] == ['2,"a\nb",3']


def test_a_large_file_without_line_breaks_is_read_by_several_tasks(spark, scratch):
    write(scratch, "a.csv", "id,keywords\n" + "".join(f"{i},[]\n" for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    rows, _ = read_csv_files(spark, f"{scratch}/a.csv", ["id", "keywords"])
    parts, count = rows.rdd.getNumPartitions(), rows.count()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts > 4 and count == 20_000


def test_arriving_files_are_taken_in_once(spark, scratch, data_dir):
    for load in (jobs.load_credits, jobs.load_keywords, jobs.load_links, jobs.load_ratings):
        load(spark, f"{data_dir}/sf0.001", f"{scratch}/tables")
    wh, before = Warehouse(f"{scratch}/tables"), {}
    before["links"] = wh.current(spark, "load_links").count()
    files = [("l1", "links", 1, "tmdbId,imdbId,movieId\n7,0000008,9\n7,0000008,9\n1,2,3,4\n"), ("r1", "ratings", 2, "userId\n")]

    def arrive(number, rows, progress="p"):
        spark.createDataFrame(rows, arrivals.ARRIVALS).coalesce(1).write.parquet(f"{scratch}/in/film_arrivals.parquet/{number}")
        stream = spark.readStream.schema(arrivals.ARRIVALS).parquet(f"{scratch}/in/film_arrivals.parquet/*")
        arrivals.load_arrivals(stream, wh, f"{scratch}/{progress}")
        return {r.table_name: tuple(r)[1:] for r in arrivals.arrival_counts(spark, wh).collect()}

    assert arrive(1, files)["load_links"] == (1, 2, 1, before["links"] + 2)
    assert arrive(2, [("l2", "links", 3, "movieId\n5")])["load_links"] == (2, 3, 1, before["links"] + 3)
    again = arrive(3, [files[0]], progress="lost")  # progress was lost, so every file is seen again
    assert again["load_links"] == (2, 3, 1, before["links"] + 3) and again["load_ratings"][:3] == (1, 0, 0)
    assert wh.current(spark, "load_links").where("imdbid = 8 AND movieid = 9 AND tmdbid = 7").count() == 2
