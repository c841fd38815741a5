"""A small invented catalogue with hand-computed answers.

Seven movies, their credits, links and ratings, written as raw tables exactly as a
delivery arrives (text cells, nested values as Python literals). All names are made up.
Genre ids: Horror 27, Science Fiction 878, Comedy 35.
"""

import pyarrow as pa
import pyarrow.parquet as pq

from marquee.schemas import RAW_MOVIE_COLUMNS

GENRE = {"Horror": 27, "Science Fiction": 878, "Comedy": 35}

# id, title, release date, popularity, revenue, genres, directors (+ writers), movieid, ratings
MOVIES = [
    (10, "Attic Steps", "2017-03-01", "10.5", "500", ["Horror"], ["Ada", "Ada"], ["Wen"], 1, [5.0, 3.0]),
    (20, "Blue Orbit", "2017-06-15", "30", "900", ["Horror", "Science Fiction"], ["Ada", "Bo"], [], 2, [4.5]),
    (30, "Zinc Garden", "2017-11-30", "4.25", "0", ["Comedy"], ["Cy"], [], 3, [2.0]),
    (40, "Cellar Door", "1915-01-20", "2", "0", ["Horror"], ["Cy"], [], 4, [4.0]),
    (50, "Dust Signal", None, "7", "300", ["Science Fiction"], ["Bo"], [], 5, [5.0]),
    (60, "Empty Reel", "1915-05-05", "1", None, [], None, [], None, []),
    (70, "Fog Lantern", "1915-09-09", None, "200", ["Horror"], ["Di"], [], 7, [3.5]),
]


def _genres(names):
    return repr([{"id": GENRE[n], "name": n} for n in names])


def _crew(directors, writers):
    if directors is None:
        return None
    return repr(
        [{"credit_id": "c", "department": "Directing", "job": "Director", "name": d} for d in directors]
        + [{"credit_id": "w", "department": "Writing", "job": "Writer", "name": w} for w in writers]
    )


def write_delivery(folder):
    movies = {c: [] for c in RAW_MOVIE_COLUMNS}
    credits = {"cast": [], "crew": [], "id": []}
    links = {"movieId": [], "imdbId": [], "tmdbId": []}
    ratings = {"userId": [], "movieId": [], "rating": [], "timestamp": []}
    keywords = {"id": [], "keywords": []}
    for mid, title, date, pop, rev, genres, dirs, writers, movieid, rates in MOVIES:
        row = {c: None for c in RAW_MOVIE_COLUMNS}
        row.update(
            adult="False", budget="0", id=str(mid), original_title=title, title=title,
            release_date=date, popularity=pop, revenue=rev, genres=_genres(genres),
            imdb_id=None if mid == 60 else f"tt{mid:07d}", video="False",
            vote_average="5.0", vote_count="10.0", runtime="90.0", status="Released",
            original_language="en",
        )
        for c in RAW_MOVIE_COLUMNS:
            movies[c].append(row[c])
        credits["cast"].append("[]")
        credits["crew"].append(_crew(dirs, writers))
        credits["id"].append(mid)
        keywords["id"].append(mid)
        keywords["keywords"].append(repr([{"id": mid, "name": title.lower()}]))
        if movieid is not None:
            links["movieId"].append(movieid)
            links["imdbId"].append(f"{mid:07d}")
            links["tmdbId"].append(f"{mid}.0")
            for i, r in enumerate(rates):
                ratings["userId"].append(100 + i)
                ratings["movieId"].append(movieid)
                ratings["rating"].append(r)
                ratings["timestamp"].append(1_500_000_000 + 60 * len(ratings["userId"]))
    # Orphans: a credit for a movie that does not exist, and a rating without a link.
    credits["cast"].append("[]")
    credits["crew"].append(_crew(["Cy"], []))
    credits["id"].append(99)
    ratings["userId"].append(200)
    ratings["movieId"].append(8)
    ratings["rating"].append(5.0)
    ratings["timestamp"].append(1_500_100_000)
    tables = {
        "film_meta": pa.table({c: pa.array(v, pa.string()) for c, v in movies.items()}),
        "film_credits": pa.table(
            {"cast": pa.array(credits["cast"], pa.string()),
             "crew": pa.array(credits["crew"], pa.string()),
             "id": pa.array(credits["id"], pa.int64())}
        ),
        "film_keywords": pa.table(
            {"id": pa.array(keywords["id"], pa.int64()),
             "keywords": pa.array(keywords["keywords"], pa.string())}
        ),
        "film_links": pa.table(
            {"movieId": pa.array(links["movieId"], pa.int64()),
             "imdbId": pa.array(links["imdbId"], pa.string()),
             "tmdbId": pa.array(links["tmdbId"], pa.string())}
        ),
        "user_ratings": pa.table(
            {"userId": pa.array(ratings["userId"], pa.int64()),
             "movieId": pa.array(ratings["movieId"], pa.int64()),
             "rating": pa.array(ratings["rating"], pa.float64()),
             "timestamp": pa.array(ratings["timestamp"], pa.int64())}
        ),
    }
    for name, t in tables.items():
        pq.write_table(t, f"{folder}/{name}.parquet")
    return folder
