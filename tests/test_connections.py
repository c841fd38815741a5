"""Connections, audience and delivery analyses against answers worked out by hand or brute force."""

import itertools
import random
import re
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee import jobs
from marquee.plans import audience, changes
from marquee.sources.csv_texts import read_csv_texts, split_records
from marquee.sources.layout import Delivery
from tests.golden import write_delivery


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pairs_and_attributes_of_the_small_catalogue(spark, tmp_path):
    delivery = write_delivery(str(tmp_path))
    assert rows(jobs.director_collaboration_pairs(spark, delivery)) == [("Ada", "Bo", 1)]
    got = rows(jobs.movie_attributes(spark, delivery).where("movie_id = 10"))
    assert got == [
        (10, "crew", None, "Ada", "Director"), (10, "crew", None, "Wen", "Writer"),
        (10, "genre", "27", "Horror", None), (10, "keyword", "10", "attic steps", None),
    ]
    assert rows(jobs.movie_attributes(spark, delivery).where("movie_id = 99")) == [(99, "crew", None, "Cy", "Director")]
    profile = {(u, g): (n, m, o) for u, g, n, m, o in jobs.user_genre_profile(spark, delivery).collect()}
    assert profile[100, 878] == (2, 4.75, pytest.approx(24 / 6)) and profile[101, 27] == (1, 3.0, 3.0)


def test_cohorts_match_brute_force(spark):
    draw = random.Random(6)
    data = [(draw.randrange(30), draw.randrange(0, 3 * 365 * 86400)) for _ in range(300)] * 2
    ratings = spark.createDataFrame(data, "userid int, timestamp long")
    months = defaultdict(set)
    for user, t in data:
        day = date.fromordinal(date(1970, 1, 1).toordinal() + t // 86400)
        months[user].add(day.year * 12 + day.month - 1)
    active, size = defaultdict(int), defaultdict(int)
    for seen in months.values():
        size[min(seen)] += 1
        for m in seen:
            active[min(seen), m - min(seen)] += 1
    expected = {(date(c // 12, c % 12 + 1, 1), a): (n, size[c]) for (c, a), n in active.items()}
    assert {(c, a): (n, s) for c, a, n, s in audience.rating_cohort_retention(ratings).collect()} == expected


def test_link_routes(spark):
    links = spark.createDataFrame(
        [(1, 11, 101), (2, 12, 999), (3, 13, 103), (4, 14, 101), (5, 15, None), (6, 16, 106)],
        "movieid int, imdbid long, tmdbid long",
    )
    movies = spark.createDataFrame(
        [(101, 11), (101, 11), (102, 12), (103, None), (104, 14), (106, 16), (107, 16), (None, 15)],
        "id long, imdb_id_clean long",
    )
    ratings = spark.createDataFrame([(1,), (1,), (4,)], "movieid int")
    assert rows(audience.link_route_check(links, movies, ratings)) == [
        (1, "same", 2), (2, "imdb_only", 0), (3, "tmdb_only", 0), (4, "conflict", 1), (5, "none", 0), (6, "conflict", 0),
    ]


def test_delivery_changes(spark):
    shape = "id long, title string, tags array<string>"
    old = [(1, "a", ["x"]), (1, "a", ["x"]), (2, "b", None), (3, "c", ["x", "y"]), (4, "d", []), (None, "n", None), (6, None, None)]
    new = [(1, "a", ["x"]), (2, "b", []), (3, "C", ["y", "x"]), (5, "e", None), (None, "m", None), (6, None, None)]
    old, new = spark.createDataFrame(old, shape), spark.createDataFrame(new, shape)
    assert rows(changes.movie_delivery_changes(old, new)) == [
        (2, "changed", ["tags"]), (3, "changed", ["tags", "title"]), (4, "removed", []), (5, "added", []),
    ]
    assert changes.movie_delivery_changes(old, old).count() == 0


def test_csv_files_are_read_by_their_own_header(spark):
    # Made-up files: other column order, quoted commas and line breaks, short and over-long records.
    files = [
        ("one", 'a,b,c\n1,"two, ""2""\nnext",\\n\n\n4\n5,6,7,\n'),
        ("two", "c,a\r\nx,y\r\n"),
        ("none", ""), ("head", "a,b,c"), ("null", None),
    ]
    good, over = read_csv_texts(spark.createDataFrame(files, "file string, text string"), ["a", "b", "c"])
    assert rows(good) == [("1", 'two, "2"\nnext', "\\n"), ("4", None, None), ("y", None, "x")]
    assert rows(over) == [("one", "5,6,7,", 4, 3)]
    assert list(split_records('"' + "x," * 100_000 + '"'))[0][1] == ["x," * 100_000]


def test_movies_load_from_csv_with_reordered_columns(spark, tmp_path):
    delivery = write_delivery(str(tmp_path))
    raw = Delivery(delivery).raw_movies(spark).toPandas()
    raw[sorted(raw.columns, reverse=True)].to_csv(f"{delivery}/film_meta.csv", index=False)
    loaded = jobs.load_movies(spark, Delivery(delivery, fmt="csv"))
    assert rows(loaded) == rows(jobs.load_movies(spark, delivery)) and loaded.count() == 7


def test_loads_publish_movies_and_rejects_together(spark, tmp_path, data_dir):
    warehouse = str(tmp_path / "warehouse")
    kept = jobs.load_movies(spark, f"{data_dir}/sf0.001", warehouse).count()
    refused = jobs.movie_load_rejects(spark, f"{data_dir}/sf0.001", warehouse).count()
    assert kept + refused == spark.read.parquet(f"{data_dir}/sf0.001/film_meta.parquet").count()
    answers = jobs.daily_report_run(spark, f"{data_dir}/sf0.01", warehouse)
    assert {r["question"] for r in answers.collect()} <= {
        "top_genre_of_year", "top_horror_directors_by_revenue", "best_rated_in_years"
    }


def test_a_bad_cell_stops_its_table_and_keeps_the_previous_one(spark, tmp_path):
    delivery, warehouse = write_delivery(str(tmp_path)), str(tmp_path / "warehouse")
    first = {r[0]: r[1:] for r in jobs.load_tables_strict(spark, delivery, warehouse).collect()}
    assert first["load_movies"] == (True, 7, None) and all(r[0] for r in first.values()) and len(first) == 5
    # Made up: one keyword cell is cut off, and one more keyword row arrives.
    path = f"{delivery}/film_keywords.parquet"
    table = pq.read_table(path).to_pylist()
    pq.write_table(pa.Table.from_pylist([*table, {"id": 1, "keywords": "[{'id': 1, 'na"}]), path)
    again = {r[0]: r[1:] for r in jobs.load_tables_strict(spark, delivery, warehouse).collect()}
    assert again["load_keywords"] == (False, 7, "keywords") and again["load_credits"] == first["load_credits"]


def test_tasks_take_in_one_delivered_file_at_a_time(spark):
    files = spark.createDataFrame([(f"{i}.csv", f"a\n{i}\n") for i in range(5)], "file string, text string")
    read, _ = read_csv_texts(files, ["a"])
    assert "FlatMapGroupsInArrow" in read._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["a"] for r in read.collect()) == list("01234")
