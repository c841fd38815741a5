"""Arriving ratings find their movie, whichever comes first."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from marquee import jobs, schemas
from marquee.plans.revenue import predict_movie_revenue
from marquee.sources.publish import Warehouse
from marquee.streaming import arrivals, enrichment


def table(spark, ddl, *rows):
    """Typed rows, given as dicts; other columns are NULL."""
    names = [f.name for f in spark.createDataFrame([], ddl).schema]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def test_ratings_wait_for_their_link(spark, scratch):
    wh = Warehouse(f"{scratch}/tables")
    movies = table(
        spark, schemas.MOVIES,
        {"imdb_id_clean": 1, "original_title": "Aa", "genres": [(5, "x"), (3, "y"), (None, "z")]},
        {"imdb_id_clean": 1, "original_title": "Éa", "genres": [(5, "x")]},
        {"imdb_id_clean": 2, "original_title": None, "genres": None},
        {"imdb_id_clean": 3, "original_title": "Zz", "genres": [(9, "w")]},
        {"imdb_id_clean": None, "original_title": "Nobody's", "genres": [(1, "v")]},
    )
    links = table(spark, schemas.LINKS, {"movieid": 10, "imdbid": 1}, {"movieid": 20, "imdbid": 77})
    for name, rows in (("load_movies", movies), ("load_links", links)):
        wh.write_version(rows, name, "first")
    wh.commit(spark, "first")

    def arrive(number, *files, progress="p"):
        rows = [(name, kind, number, text) for name, kind, text in files]
        spark.createDataFrame(rows, arrivals.ARRIVALS).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        stream = spark.readStream.schema(arrivals.ARRIVALS).parquet(f"{scratch}/in/*")
        enrichment.enrich_arrivals(stream, wh, f"{scratch}/{progress}")
        found = enrichment.enriched_ratings(spark, wh).collect()
        return sorted((r.userid, r.movieid or 0, r.original_title, tuple(r.genre_ids)) for r in found)

    ratings = "userId,movieId,rating,timestamp\n1,10,4.0,5\n1,10,4.0,5\n2,20,3.0\n3,30,1.0,5\n4,40,1.0,5\n5,,1.0,5\n6,10,1.0,5,9\n"
    first = [(1, 10, "Éa", (3, 5)), (1, 10, "Éa", (3, 5)), (2, 20, None, ())]
    waiting = [(3, 30, None, ()), (4, 40, None, ()), (5, 0, None, ())]
    assert arrive(1, ("r1", "ratings", ratings)) == first + waiting
    assert wh.current(spark, enrichment.WAITING).count() == 3
    later = [(3, 30, "Zz", (9,)), *waiting[1:]]
    assert arrive(2, ("l1", "links", "movieId,imdbId,tmdbId\n30,0000003,1\n30,0000003,1\n,0000001,1\n")) == first + later
    # a second link of a movie adds what it leads to
    both = [(1, 10, "Éa", (3, 5, 9))] * 2 + first[2:]
    assert sorted(arrive(3, ("l2", "links", "movieId,imdbId,tmdbId\n10,0000003,1\n"))) == both + later
    # progress was lost, so every file is seen again
    assert arrive(4, ("k1", "keywords", "id,keywords\n1,[]\n"), progress="lost") == both + later


def test_revenue_is_predicted_from_what_is_known_before_release(spark, data_dir):
    movies = jobs.load_movies(spark, f"{data_dir}/sf0.1")
    late = F.coalesce(F.col("release_date") >= "2010-01-01", F.lit(False))
    found = {r.id: r for r in predict_movie_revenue(movies).collect()}
    mean = movies.where(~late & (F.col("budget") > 0) & (F.col("revenue") > 0)).agg(F.exp(F.avg(F.log("revenue")))).first()[0]

    def error(guess):
        return sum(math.log(guess(r) / float(r.revenue)) ** 2 for r in found.values())

    assert len(found) >= 100 and error(lambda r: r.prediction) < error(lambda r: mean)
    known = movies.groupBy("id").agg(F.min("release_date").alias("first")).where("first >= '2010-01-01'").select("id")
    other = movies.join(known.withColumn("new", F.lit(True)), "id", "left").withColumns({
        "revenue": F.when(F.col("new") & (F.col("revenue") > 0), 7).otherwise(F.col("revenue")).cast("decimal(18,2)"),
        "popularity": F.when(F.col("new"), 1).otherwise(F.col("popularity")),
        "vote_count": F.when(F.col("new"), 1).otherwise(F.col("vote_count")),
    })
    changed = {r.id: r for r in predict_movie_revenue(other).collect()}
    assert changed.keys() == found.keys() and {r.revenue for r in changed.values()} == {7}
    assert all(abs(changed[i].prediction / r.prediction - 1) < 1e-6 for i, r in found.items())


def test_revenue_without_films_to_learn_from(spark):
    film = {"id": 1, "budget": Decimal(5), "revenue": Decimal(9), "release_date": date(2011, 1, 1)}
    later = table(spark, schemas.MOVIES, film, film | {"budget": Decimal(6)}, film | {"id": None}, film | {"id": 2, "revenue": None})
    assert [tuple(r) for r in predict_movie_revenue(later).collect()] == [(1, Decimal(9), 6.0)]
    one = later.unionByName(table(spark, schemas.MOVIES, film | {"id": 3, "release_date": date(2001, 1, 1)}))
    assert [r.id for r in predict_movie_revenue(one).collect()] == [1]
    assert predict_movie_revenue(later.limit(0)).count() == 0
