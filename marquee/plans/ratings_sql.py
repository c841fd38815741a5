"""Plain SQL statements of the rating analyses, written against the raw tables.

They state what the DataFrame plans in :mod:`marquee.plans.ratings` return, in a second
engine's dialect (standard SQL as DuckDB runs it), so the plans can be checked against
an independent formulation over the same raw tables ``user_ratings`` and ``film_links``.
"""

TYPED_RATINGS = """
    select cast(userId as integer) as userid, cast(movieId as integer) as movieid,
           cast(rating as decimal(3,1)) as rating, cast("timestamp" as bigint) as "timestamp"
    from user_ratings
"""

LOAD_RATINGS = f"select * from ({TYPED_RATINGS})"

LOAD_LINKS = """
    select cast(movieId as integer) as movieid,
           cast(imdbId as bigint) as imdbid,
           cast(round_even(cast(tmdbId as decimal(38,6)), 0) as bigint) as tmdbid
    from film_links
"""

RATING_HISTOGRAM = f"""
    select rating, count(*) as "rows" from ({TYPED_RATINGS}) group by rating
"""

MOVIE_RATING_STATS = f"""
    select movieid, count(*) as rating_rows, count(rating) as ratings,
           cast(sum(rating) as double) / nullif(count(rating), 0) as mean_rating,
           min(rating) as min_rating, max(rating) as max_rating
    from ({TYPED_RATINGS}) group by movieid
"""

DUPLICATE_RATINGS = f"""
    select userid, movieid, rating, "timestamp", count(*) as copies
    from ({TYPED_RATINGS}) group by all having count(*) >= 2
"""

RATING_VALUE_CHECK = f"""
    select *, case when rating is null then 'null'
                   when rating < 0.5 or rating > 5.0 then 'out_of_range'
                   else 'not_half_step' end as problem
    from ({TYPED_RATINGS})
    where rating is null or rating < 0.5 or rating > 5.0 or rating * 2 <> floor(rating * 2)
"""

ORPHAN_RATINGS = f"""
    select movieid, count(*) as rating_rows from ({TYPED_RATINGS}) r
    where not exists (select 1 from film_links l where cast(l.movieId as integer) = r.movieid)
    group by movieid
"""

USER_ACTIVITY = f"""
    select userid, count(*) as "rows", count(distinct movieid) as movies,
           cast(sum(rating) as double) / nullif(count(rating), 0) as mean_rating,
           make_timestamp(min("timestamp") * 1000000) as first_at,
           make_timestamp(max("timestamp") * 1000000) as last_at
    from ({TYPED_RATINGS}) group by userid
"""

RATINGS_PER_MONTH = f"""
    select cast(date_trunc('month', make_timestamp("timestamp" * 1000000)) as date) as month,
           count(*) as "rows", count(distinct userid) as users, count(distinct movieid) as movies,
           cast(sum(rating) as double) / nullif(count(rating), 0) as mean_rating
    from ({TYPED_RATINGS}) group by 1
"""

MOVIE_RATING_TREND_BY_YEAR = f"""
    select movieid, cast(year(make_timestamp("timestamp" * 1000000)) as integer) as year,
           count(*) as "rows",
           cast(sum(rating) as double) / nullif(count(rating), 0) as mean_rating
    from ({TYPED_RATINGS}) group by 1, 2
"""

LATEST_RATING_PER_USER_MOVIE = f"""
    with r as ({TYPED_RATINGS}),
    last as (select userid, movieid, max("timestamp") as ts from r group by 1, 2)
    select l.userid, l.movieid, max(r.rating) as rating, l.ts as "timestamp"
    from last l join r on r.userid = l.userid and r.movieid = l.movieid and r."timestamp" = l.ts
    group by l.userid, l.movieid, l.ts
"""

DAILY_TRENDING_MOVIES = f"""
    with c as (
        select cast(make_timestamp("timestamp" * 1000000) as date) as day, movieid,
               count(*) as "rows"
        from ({TYPED_RATINGS}) group by 1, 2),
    ranked as (
        select day, cast(row_number() over (partition by day order by "rows" desc, movieid)
               as integer) as rank, movieid, "rows" from c)
    select * from ranked where rank <= 10
"""

MOVIE_RATING_MEDIAN = f"""
    select movieid, count(rating) as ratings, median(cast(rating as double)) as median_rating
    from ({TYPED_RATINGS}) where rating is not null group by movieid
"""

USER_SESSIONS = f"""
    with r as (select userid, movieid, "timestamp" as ts from ({TYPED_RATINGS})),
    marked as (
        select *, case when ts - lag(ts) over (partition by userid order by ts) <= 1800
                       then 0 else 1 end as is_start from r),
    numbered as (
        select *, sum(is_start) over (partition by userid order by ts
                  range between unbounded preceding and current row) as sid from marked)
    select userid, min(ts) as session_start, max(ts) as session_end, count(*) as "rows",
           count(distinct movieid) as movies
    from numbered group by userid, sid
"""
