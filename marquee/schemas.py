"""Typed schemas (as DDL strings) of the catalogue tables and the raw columns they load from."""

from __future__ import annotations

ID_NAME = "array<struct<id:bigint,name:string>>"
COLLECTION = "struct<id:bigint,name:string,poster_path:string,backdrop_path:string>"
COUNTRIES = "array<struct<iso_3166_1:string,name:string>>"
LANGUAGES = "array<struct<iso_639_1:string,name:string>>"
CREW = "array<struct<name:string,job:string>>"

# Raw movies file: 24 text columns in file order.
RAW_MOVIE_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

# Typed movie columns: the raw columns in file order plus the derived IMDb number.
MOVIE_COLUMNS = RAW_MOVIE_COLUMNS + ["imdb_id_clean"]

# Nested movie columns and the shape each parses into.
MOVIE_NESTED = {
    "belongs_to_collection": COLLECTION,
    "genres": ID_NAME,
    "production_companies": ID_NAME,
    "production_countries": COUNTRIES,
    "spoken_languages": LANGUAGES,
}

MOVIES = (
    "adult boolean, belongs_to_collection " + COLLECTION + ", budget decimal(18,2), "
    "genres " + ID_NAME + ", homepage string, id bigint, imdb_id string, "
    "original_language string, original_title string, overview string, "
    "popularity decimal(38,12), poster_path string, production_companies " + ID_NAME + ", "
    "production_countries " + COUNTRIES + ", release_date date, revenue decimal(18,2), "
    "runtime int, spoken_languages " + LANGUAGES + ", status string, tagline string, "
    "title string, video boolean, vote_average decimal(3,1), vote_count int, "
    "imdb_id_clean bigint"
)

MOVIE_REJECTS = "raw_id string, column string, reason string"

KEYWORDS = (
    "id bigint, keywords " + ID_NAME)

CREDITS = "cast_json string, crew " + CREW + ", id bigint"

LINKS = "movieid int, imdbid bigint, tmdbid bigint"

RATINGS = "userid int, movieid int, rating decimal(3,1), timestamp bigint"

ENRICHED_RATINGS = RATINGS + ", original_title string, genre_ids array<bigint>"

# Raw columns of the other files, in file order.
RAW_COLUMNS = {
    "movies": RAW_MOVIE_COLUMNS,
    "credits": ["cast", "crew", "id"],
    "keywords": ["id", "keywords"],
    "links": ["movieId", "imdbId", "tmdbId"],
    "ratings": ["userId", "movieId", "rating", "timestamp"],
}

# Ratings as typed by files that carry types.
RAW_RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"

# Report tables.
GENRE_POPULARITY = (
    "genre string, movie_count bigint, year int, avg_popular decimal(38,16)"
)
BEST_RATED = "movie_name string, max_rating decimal(3,1), year int"
DIRECTOR_FLAGS = (
    "directors string, scifi_movie_name string, horror_movie_name string, horror boolean, "
    "scifi boolean, horror_revenue decimal(18,2), scifi_revenue decimal(18,2)"
)

#: Declared columns of the published tables. Writes must match them.
TABLES = {
    "load_movies": MOVIES,
    "movie_load_rejects": MOVIE_REJECTS,
    "load_keywords": KEYWORDS,
    "load_credits": CREDITS,
    "load_links": LINKS,
    "load_ratings": RATINGS,
    "genre_popularity_by_year": GENRE_POPULARITY,
    "best_rated_by_year": BEST_RATED,
    "director_genre_flags": DIRECTOR_FLAGS,
    "enriched_ratings": ENRICHED_RATINGS,
    "waiting_ratings": RATINGS,
}

# Genre ids the director report looks for.
HORROR_ID = 27
SCIFI_ID = 878
