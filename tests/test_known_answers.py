"""Loads, checks, stored tables, streams and models on small invented rows with known answers."""

import json
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import catalogue, loads, quality
from marquee.plans.refresh import LOADS, REPORTS
from marquee.sources.tables import backfill_column
from marquee.streaming import ratings as st
from tests.golden import write_delivery
from tests.test_loads import _raw

NAMED = "[{'id': 7, 'name': %s}]"


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(str(tmp_path_factory.mktemp("golden")))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keywords_and_credits(spark):
    raw = spark.createDataFrame(
        [(1, NAMED % '"it\'s"'), (2, "[]"), (3, None), (4, "[{'id': 7, 'na"), (None, NAMED % "None")], "id long, keywords string"
    )
    assert _sorted(loads.load_keywords(raw)) == sorted(
        [(1, [(7, "it's")]), (2, []), (3, None), (4, None), (None, [(7, None)])], key=str
    )
    crew = "[{'job': 'Director', 'name': 'A\\xa0B', 'gender': 2}, {'job': 'Writer', 'name': None}]"
    raw = spark.createDataFrame([("[{'order': 0, 'name': \"O'Hara\"}]", crew, 5), ("[{'order'", "nan", 6)], "cast string, crew string, id long")
    first, second = loads.load_credits(raw).orderBy("id").collect()
    assert json.loads(first.cast_json) == [{"order": 0, "name": "O'Hara"}]
    assert first.crew == [("A\xa0B", "Director"), (None, "Writer")]
    assert tuple(second) == (None, None, 6)


def test_what_a_blind_quote_swap_loses(spark):
    raw = _raw(spark, [{"id": "1", "genres": NAMED % "'Plain'"}, {"id": "2", "genres": NAMED % '"It\'s"'}, {"id": "3", "genres": NAMED % "None"}])
    found = {r.id: r.genres for r in loads.load_movies(raw, parse="blind").collect()}
    assert found == {1: [(7, "Plain")], 2: None, 3: None}
    found = {r.id: r.genres for r in loads.load_movies(raw).collect()}
    assert found == {1: [(7, "Plain")], 2: [(7, "It's")], 3: [(7, None)]}


def test_failed_cells_are_counted(spark):
    movies = _raw(spark, [{"genres": "[{'id': 1"}, {"genres": "nan"}, {"genres": None}, {"belongs_to_collection": "{'id': 1, 'na"}])
    keywords = spark.createDataFrame([(1, "[]"), (2, "[{")], "id long, keywords string")
    credits = spark.createDataFrame([("[]", None, 1)], "cast string, crew string, id long")
    found = {r[:2]: r[2:] for r in map(tuple, quality.nested_parse_failures(movies, keywords, credits).collect())}
    assert found["load_movies", "genres"] == (2, 1)
    assert found["load_movies", "belongs_to_collection"] == (1, 1)
    assert found["load_keywords", "keywords"] == (2, 1)
    assert found["load_credits", "crew"] == (0, 0)


def test_titles_that_differ_in_form_only(spark):
    titles = [(1, "Ｆog  Lantern"), (2, " fog\xa0lantern "), (2, "FOG LANTERN"), (3, "Fog Lanterns"), (None, "fog lantern"), (4, None)]
    movies = spark.createDataFrame(titles, "id long, original_title string").withColumn("release_date", F.lit("1999-01-01").cast("date"))
    assert _sorted(catalogue.duplicate_titles_by_year(movies)) == [("fog lantern", 1999, 2, [1, 2])]


def test_refresh_and_its_log(spark, delivery, scratch):
    rows = {"load_movies": 7, "load_keywords": 7, "load_credits": 8, "load_links": 6, "load_ratings": 8,
            "genre_popularity_by_year": 4, "best_rated_by_year": 2, "director_genre_flags": 8}
    assert dict(jobs.refresh_all(spark, delivery, scratch).collect()) == rows
    log = jobs.load_audit_log(spark, delivery, scratch).collect()
    assert {r.table_name: r.rows_written for r in log} == rows and set(rows) == set(LOADS + REPORTS)
    assert all(r.started_at <= r.finished_at and r.rows_rejected == 0 for r in log)


def test_reconciliation_finds_lost_and_changed_rows(spark, delivery, scratch):
    jobs.refresh_all(spark, delivery, scratch)
    assert all(r.ok for r in jobs.reconcile_counts(spark, delivery, scratch).collect())
    assert all(r.ok for r in jobs.reconcile_sums(spark, delivery, scratch).collect())
    kept = jobs.Delivery(delivery).ratings(spark).where("rating < 5")
    jobs.refresh.publish_table(spark, kept, "load_ratings", jobs.Warehouse(scratch))
    counts = {r.table_name: (r.source_rows, r.target_rows, r.ok) for r in jobs.reconcile_counts(spark, delivery, scratch).collect()}
    assert counts.pop("load_ratings") == (8, 5, False) and all(ok for *_, ok in counts.values())
    sums = {r.column_name: (r.source_sum, r.target_sum, r.ok) for r in jobs.reconcile_sums(spark, delivery, scratch).collect()}
    assert sums["rating"] == (D("32.00"), D("17.00"), False) and sums["revenue"] == (D("1900.00"), D("1900.00"), True)


def test_backfill(spark, scratch):
    spark.createDataFrame([(1, "tt7"), (2, None)], "id int, code string").write.parquet(f"{scratch}/t")
    spark.sql(f"CREATE TABLE backfilled USING parquet LOCATION '{scratch}/t'")
    try:
        for _ in range(2):
            backfill_column(spark, "backfilled", "number", "bigint", F.substring("code", 3, 9))
            assert _sorted(spark.table("backfilled")) == [(1, "tt7", 7), (2, None, None)]
    finally:
        spark.sql("DROP TABLE backfilled")


def test_totals_over_streams(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def arrive(name, rows):
        columns = zip(("userId", "movieId", "rating", "timestamp"), zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))
        pq.write_table(pa.table({c: pa.array(v, t) for c, v, t in columns}), f"{scratch}/in/{name}.parquet")
        stream = st.rating_stream(spark, f"{scratch}/in")
        st.movie_totals(stream, f"{scratch}/movies", f"{scratch}/movies_ck")
        st.hourly_counts(stream, f"{scratch}/hours", f"{scratch}/hours_ck")

    day = 86_400
    arrive("a", [(1, 10, 4.0, 60), (2, 10, None, 120), (1, 11, 3.0, 3700)])
    arrive("b", [(3, 10, 5.0, 30), (1, 12, 1.0, 9 * day)])
    arrive("c", [(1, 12, 2.0, 9 * day)])
    assert _sorted(st.read_movie_totals(spark, f"{scratch}/movies")) == [(10, 3, 2, 4.5), (11, 1, 1, 3.0), (12, 2, 2, 1.5)]
    hours = spark.read.parquet(f"{scratch}/hours").select(F.unix_timestamp("hour_start"), "rows")
    assert _sorted(hours) == [(0, 3), (3600, 1)]
