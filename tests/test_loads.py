"""The movie load on invented dirty rows: refusals, casts, text rules."""

from decimal import Decimal as D

from marquee.plans import loads
from marquee.schemas import RAW_MOVIE_COLUMNS


def _raw(spark, rows):
    base = {c: None for c in RAW_MOVIE_COLUMNS}
    base.update(adult="False", id="1", video="False", genres="[]")
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_MOVIE_COLUMNS) for r in full],
                                 ", ".join(f"{c} string" for c in RAW_MOVIE_COLUMNS))


def test_refusals_and_casts(spark):
    raw = _raw(spark, [
        {"id": "1", "imdb_id": "tt0000012", "runtime": "81.5", "vote_count": "82.5",
         "title": "T" * 120, "original_title": "NA", "overview": 'He said "hi"\\n\tthere\r\n',
         "popularity": "1.433478e-05", "belongs_to_collection": "{'id': 3, 'name': 'Banana Saga', 'poster_path': None, 'backdrop_path': None}"},
        {"id": "2", "imdb_id": "0", "release_date": "1995-02-30"},
        {"id": "3", "adult": " - prose in the adult cell"},
        {"id": "4", "adult": None},
        {"id": "5", "imdb_id": None, "release_date": "1995", "budget": "/path.jpg"},
        {"id": "6", "imdb_id": "tt12ab", "video": "yes"},
        {"id": "7", "runtime": "0.0", "vote_average": "7.7", "revenue": "123"},
    ])
    rows = loads.movie_rows(raw)
    kept = {r["id"]: r for r in loads.kept_movies(rows).collect()}
    refused = {r["raw_id"]: r["column"] for r in loads.refused_movies(rows).collect()}
    assert refused == {"2": "release_date", "3": "adult", "4": "adult", "5": "budget", "6": "video"}
    assert set(kept) == {1, 7}
    one = kept[1]
    assert one["imdb_id_clean"] == 12 and one["runtime"] == 82 and one["vote_count"] == 82
    assert len(one["title"]) == 100 and one["original_title"] == "NA"
    assert one["overview"] == "He said hithere"
    assert one["popularity"] == D("0.000014334780")
    assert one["belongs_to_collection"]["name"] == "Banana Saga"
    assert kept[7]["vote_average"] == D("7.7") and kept[7]["runtime"] == 0


def test_links_and_ratings(spark):
    links = spark.createDataFrame([(1, "0114709", "862.0"), (2, "0000012", None)],
                                  "movieId long, imdbId string, tmdbId string")
    got = [tuple(r) for r in loads.load_links(links).orderBy("movieid").collect()]
    assert got == [(1, 114709, 862), (2, 12, None)]
    ratings = spark.createDataFrame([(1, 2, 5.5, 10), (1, 2, None, 11), (1, 2, 0.0, 12)],
                                    "userId long, movieId long, rating double, timestamp long")
    got = [r["rating"] for r in loads.load_ratings(ratings).orderBy("timestamp").collect()]
    assert got == [D("5.5"), None, D("0.0")]
