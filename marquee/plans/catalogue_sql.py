"""What the catalogue and rating analyses return, as plain SQL over the typed tables.

The tables are named movies, keywords, credits, links and ratings.
"""

#: One row per movie id with its largest budget and revenue.
_MONEY = """
money AS (
  SELECT id, max(budget) AS budget, max(revenue) AS revenue FROM movies WHERE id IS NOT NULL GROUP BY id
)"""

#: Each director's movies once.
_DIRECTED = """
directed AS (
  SELECT DISTINCT e.name AS director, id FROM (SELECT id, unnest(crew) AS e FROM credits)
  WHERE e.job = 'Director' AND e.name IS NOT NULL
)"""

#: The genre ids that each rated movie reaches through its link, once.
_RATED_GENRES = """
rated_genres AS (
  SELECT DISTINCT l.movieid, g.id AS genre_id
  FROM links l JOIN (SELECT imdb_id_clean, unnest(genres) AS g FROM movies) m ON l.imdbid = m.imdb_id_clean
  WHERE g.id IS NOT NULL
)"""

MOVIES_PER_GENRE = """
SELECT g.id, g.name, count(DISTINCT id) FROM (SELECT id, unnest(genres) AS g FROM movies) GROUP BY ALL
"""

GENRE_REVENUE_BY_YEAR = """
WITH listed AS (
  SELECT id, budget, revenue, release_date, unnest(genres).id AS genre_id FROM movies
  WHERE release_date IS NOT NULL AND id IS NOT NULL
), settled AS (
  SELECT * FROM listed WHERE genre_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, genre_id
    ORDER BY revenue DESC NULLS LAST, budget DESC NULLS LAST, release_date DESC) = 1
)
SELECT genre_id, year(release_date), count(*), coalesce(sum(budget), 0), coalesce(sum(revenue), 0)
FROM settled GROUP BY ALL
"""

TOP_KEYWORDS = """
SELECT k.id, count(DISTINCT id) AS movies FROM (SELECT id, unnest(keywords) AS k FROM keywords)
WHERE k.id IS NOT NULL GROUP BY k.id ORDER BY movies DESC, k.id LIMIT 100
"""

KEYWORD_COOCCURRENCE = """
WITH carried AS (
  SELECT DISTINCT id, k.id AS keyword FROM (SELECT id, unnest(keywords) AS k FROM keywords)
  WHERE k.id IS NOT NULL AND id IS NOT NULL
)
SELECT a.keyword, b.keyword, count(*) AS movies
FROM carried a JOIN carried b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword ORDER BY movies DESC, a.keyword, b.keyword LIMIT 100
"""

DIRECTOR_GENRE_COUNTS = f"""
WITH {_DIRECTED}, listed AS (SELECT DISTINCT id, unnest(genres).id AS genre_id FROM movies)
SELECT director, genre_id, count(DISTINCT id) FROM directed JOIN listed USING (id)
WHERE genre_id IS NOT NULL GROUP BY ALL
"""

COLLECTION_SUMMARY = """
WITH members AS (
  SELECT belongs_to_collection.id AS collection, id, max(belongs_to_collection.name) AS name,
         min(release_date) AS first, max(release_date) AS last, max(revenue) AS revenue
  FROM movies WHERE belongs_to_collection.id IS NOT NULL GROUP BY ALL
)
SELECT collection, max(name), count(id), min(first), max(last), coalesce(sum(revenue) FILTER (id IS NOT NULL), 0)
FROM members GROUP BY collection
"""

COMPANY_REVENUE = f"""
WITH {_MONEY}, listed AS (SELECT DISTINCT id, unnest(production_companies).id AS company FROM movies)
SELECT company, count(DISTINCT listed.id), coalesce(sum(budget), 0), coalesce(sum(revenue), 0)
FROM listed LEFT JOIN money USING (id) WHERE company IS NOT NULL GROUP BY company
"""

COUNTRY_DECADE_COUNTS = """
SELECT c.iso_3166_1, year(release_date) // 10 * 10 AS decade, count(DISTINCT id)
FROM (SELECT id, release_date, unnest(production_countries) AS c FROM movies)
WHERE release_date IS NOT NULL GROUP BY ALL
"""

LANGUAGE_BY_YEAR = """
SELECT original_language, year(release_date), count(DISTINCT id)
FROM movies WHERE release_date IS NOT NULL GROUP BY ALL
"""

GENRE_ROI = f"""
WITH {_MONEY}, listed AS (SELECT DISTINCT id, unnest(genres).id AS genre_id FROM movies)
SELECT genre_id, count(*), median(revenue::DOUBLE / budget::DOUBLE)
FROM listed JOIN money USING (id) WHERE budget > 0 AND revenue > 0 AND genre_id IS NOT NULL GROUP BY genre_id
"""

DUPLICATE_MOVIE_IDS = """
SELECT id, count(*), count(DISTINCT movies::VARCHAR) FROM movies
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

TOP_RATED_MOVIES = """
WITH best AS (
  SELECT movieid, count(rating) AS n, avg(rating::DOUBLE) AS mean FROM ratings
  GROUP BY movieid HAVING count(rating) >= 50 ORDER BY mean DESC, movieid LIMIT 100
)
SELECT movieid, any_value(n), any_value(mean), max(original_title)
FROM best LEFT JOIN links USING (movieid) LEFT JOIN movies ON imdbid = imdb_id_clean GROUP BY movieid
"""

GENRE_MEAN_RATING_BY_YEAR = f"""
WITH {_RATED_GENRES}
SELECT genre_id, year(make_timestamp(timestamp * 1000000)), count(rating), avg(rating::DOUBLE)
FROM ratings JOIN rated_genres USING (movieid) GROUP BY ALL
"""

MEDIAN_RATING_PER_GENRE = f"""
WITH {_RATED_GENRES}
SELECT genre_id, count(rating), quantile_disc(rating, 0.5)
FROM ratings JOIN rated_genres USING (movieid) WHERE rating IS NOT NULL GROUP BY genre_id
"""

DIRECTOR_MEAN_RATING = f"""
WITH {_DIRECTED}, reached AS (
  SELECT DISTINCT director, movieid
  FROM directed JOIN movies USING (id) JOIN links ON imdbid = imdb_id_clean
)
SELECT director, count(rating), avg(rating::DOUBLE) FROM reached JOIN ratings USING (movieid) GROUP BY director
"""

MOVIE_PAIR_SIMILARITY = """
WITH latest AS (
  SELECT userid, movieid, rating::DOUBLE AS rating FROM ratings
  QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) = 1
)
SELECT a.movieid, b.movieid, count(*), sum(a.rating * b.rating) / sqrt(sum(a.rating ** 2) * sum(b.rating ** 2))
FROM latest a JOIN latest b ON a.userid = b.userid AND a.movieid < b.movieid
WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL
GROUP BY a.movieid, b.movieid HAVING count(*) >= 20
"""

DISTINCT_RATERS_PER_MOVIE = "SELECT movieid, count(DISTINCT userid) FROM ratings GROUP BY movieid"

DISTINCT_USERS_PER_MONTH = """
SELECT date_trunc('month', make_timestamp(timestamp * 1000000))::DATE, count(*), count(DISTINCT userid)
FROM ratings GROUP BY ALL
"""
