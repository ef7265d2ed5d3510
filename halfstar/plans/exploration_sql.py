"""DuckDB reference queries for the exploratory analysis jobs."""

from halfstar.plans.shared_sql import (
    DATED_CTE,
    MOVIE_GENRES_CTE,
    RATED_CTE,
    RATED_AT_EXPR,
    SPLIT_CTES,
    enriched_ctes,
)

ENRICHED_RATINGS = """
SELECT user_id, movie_id, rating, rated_ts, title, genres
FROM ratings LEFT JOIN movies USING (movie_id)"""

RATINGS_WITH_TIME_FEATURES = f"""
WITH {enriched_ctes()}
SELECT user_id, movie_id, rating, rated_ts, {RATED_AT_EXPR} AS rated_at, release_year, year_diff
FROM enriched"""

FIRST_RATINGS = f"""
SELECT (row_number() OVER (
           ORDER BY user_id, movie_id, rated_ts NULLS LAST, rating NULLS LAST))::INT AS rank, *
FROM ({ENRICHED_RATINGS})
QUALIFY rank <= 6"""

_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_ts": "bigint",
    "title": "string",
    "genres": "string",
}

COLUMN_SUMMARIES = f"WITH enriched AS ({ENRICHED_RATINGS}) " + " UNION ALL ".join(
    f"""SELECT {position} AS position, '{column}' AS column_name, '{data_type}' AS data_type,
               count(*) AS n_rows, count({column}) AS n_filled
        FROM enriched"""
    for position, (column, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

OVERVIEW = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT [genres]) AS n_genres,
       100 * (1 - n_rows / nullif(n_users::DOUBLE * n_movies, 0)) AS pct_missing,
       avg(rating) AS mean_rating
FROM ratings LEFT JOIN movies USING (movie_id)"""

FORMATTED_OVERVIEW = f"""
WITH texts AS (
    SELECT format('{{:,}}', COLUMNS('^n_')),
           printf('%.2f%%', round_even(pct_missing, 2)) AS pct_missing,
           printf('%.1f', round_even(mean_rating, 1)) AS mean_rating
    FROM ({OVERVIEW}))
FROM texts UNPIVOT INCLUDE NULLS (text FOR figure IN (COLUMNS(*)))"""

MOVIE_STATS = """
SELECT movie_id, title, count(*) AS n, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM ratings LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title"""

USER_STATS = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_rated,
       avg(rating) AS mean_rating
FROM ratings GROUP BY user_id"""

RANKED_GENRE_COMBINATIONS = f"""
WITH {RATED_CTE},
frequent AS (
    SELECT genres, count(*) AS n, avg(rating) AS mean_rating
    FROM rated LEFT JOIN movies USING (movie_id)
    GROUP BY genres
    HAVING n >= 50000 OR n * 180 >= (SELECT count(*) FROM rated))
SELECT *, (row_number() OVER (ORDER BY round(mean_rating, 9), genres NULLS LAST))::INT AS rank
FROM frequent"""

SINGLE_GENRE_STATS = f"""
WITH {MOVIE_GENRES_CTE}
SELECT genre, count(DISTINCT genres) AS n_combinations, count(DISTINCT movie_id) AS n_movies,
       count(rating) AS n, avg(rating) AS mean_rating
FROM ratings JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id)
GROUP BY genre"""

STATS_BY_RELEASE_YEAR = f"""
WITH {RATED_CTE}, {enriched_ctes("rated")}
SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM enriched GROUP BY 1"""

STATS_BY_YEARS_SINCE_RELEASE = f"""
WITH {RATED_CTE}, {enriched_ctes("rated")}
SELECT year_diff, count(*) AS n, avg(rating) AS mean_rating FROM enriched GROUP BY 1"""

MONTHLY_TREND = f"""
WITH {DATED_CTE},
monthly AS (SELECT *, date_trunc('month', {RATED_AT_EXPR})::DATE AS month_start FROM dated),
with_first AS (SELECT *, min(month_start) OVER (PARTITION BY user_id) AS first_month FROM monthly)
SELECT month_start, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (month_start = first_month) AS n_new_users,
       avg(rating) AS mean_rating, avg((rating = floor(rating))::INT) AS whole_star_share,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM with_first
GROUP BY month_start
WINDOW so_far AS (ORDER BY month_start)"""


def _histogram_cte(
    points_sql: str, bin_width: str = "coalesce(nullif(max(x) - min(x), 0) / 29, 0.1)"
) -> str:
    """Build the ``histogram`` CTE from a query that returns ``side`` and ``x``."""
    return f"""
points(side, x) AS MATERIALIZED ({points_sql}),
scales AS (
    SELECT side, {bin_width} AS w, w / 2 + floor((min(x) - w / 2) / w + 1e-8) * w AS origin
    FROM points GROUP BY side),
counts AS (
    SELECT side, greatest(0, ceil((x - origin) / w - 1e-8) - 1)::INT AS bin, count(*) AS n
    FROM points JOIN scales USING (side) GROUP BY 1, 2),
bins AS (SELECT side, unnest(range(max(bin) + 1))::INT AS bin FROM counts GROUP BY side),
histogram AS (
    SELECT side, bin, origin + bin * w AS lo, origin + (bin + 1) * w AS hi, coalesce(n, 0) AS n
    FROM bins JOIN scales USING (side) LEFT JOIN counts USING (side, bin))"""


def _per_entity_sql(agg_expr: str, table: str) -> str:
    entities = ("movie", "user")
    return " UNION ALL ".join(
        f"SELECT '{e}', {agg_expr} FROM {table} GROUP BY {e}_id" for e in entities
    )


RATING_HISTOGRAM = f"""
WITH {RATED_CTE}, {_histogram_cte("SELECT 'all', rating FROM rated", "0.2::DOUBLE")}
SELECT bin, lo, hi, n, (SELECT avg(rating) FROM rated) AS mean_rating FROM histogram"""

MEAN_RATING_HISTOGRAMS = f"""
WITH {RATED_CTE}, {_histogram_cte(_per_entity_sql("avg(rating)", "rated"))}
SELECT * FROM histogram"""

ACTIVITY_HISTOGRAMS = f"""
WITH {_histogram_cte(_per_entity_sql("log10(count(*))", "ratings"))}
SELECT side, bin, pow(10, lo) AS lo, pow(10, hi) AS hi, n FROM histogram"""

_SAMPLED_USERS_CTE = """
drawn_users AS (
    SELECT user_id, count(*) AS n FROM ratings
    GROUP BY user_id ORDER BY md5('1:user_id:' || user_id) LIMIT 100)"""

SAMPLED_USERS = f"""
WITH {_SAMPLED_USERS_CTE}
SELECT (row_number() OVER (ORDER BY user_id))::INT AS slot, user_id, n FROM drawn_users"""

PRESENCE_GRID = f"""
WITH {_SAMPLED_USERS_CTE},
drawn_movies AS (
    SELECT movie_id FROM ratings SEMI JOIN drawn_users USING (user_id)
    GROUP BY movie_id ORDER BY md5('1:movie_id:' || movie_id) LIMIT 100)
SELECT (dense_rank() OVER (ORDER BY u.user_id))::INT AS user_slot,
       (dense_rank() OVER (ORDER BY m.movie_id))::INT AS movie_slot, u.user_id, m.movie_id,
       EXISTS (FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id) AS rated
FROM drawn_users u, drawn_movies m"""

PRESENCE_MATRIX = f"""
SELECT movie_slot, movie_id,
       {", ".join(f"max(1) FILTER (rated AND user_slot = {k}) AS user_{k}" for k in range(1, 101))}
FROM ({PRESENCE_GRID})
GROUP BY movie_slot, movie_id"""

TOP_MOVIE_PRESENCE = f"""
WITH ranked AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
    FROM ratings GROUP BY movie_id)
SELECT user_id, {", ".join(f"max(1) FILTER (rank = {k}) AS top_{k}" for k in range(1, 11))}
FROM ratings JOIN ranked USING (movie_id)
GROUP BY user_id"""

DEVELOPMENT_BREAKDOWNS = f"""
WITH {SPLIT_CTES}, {enriched_ctes("development")},
labelled AS (
    SELECT 'all' AS section, 'all' AS label, * FROM enriched
    UNION ALL SELECT 'genres', genres, * FROM enriched
    UNION ALL SELECT 'release_year', release_year::VARCHAR, * FROM enriched
    UNION ALL SELECT 'year_diff', year_diff::VARCHAR, * FROM enriched)
SELECT section, label, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM labelled
GROUP BY section, label
HAVING section != 'genres' OR n >= 50000 OR n * 180 >= (SELECT count(*) FROM development)"""

_PRECEDING_WINDOW = (
    "ORDER BY rated_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_DAYS_SINCE_FIRST_RATING = (
    "(rated_ts - min(if(rating IS NULL, NULL, rated_ts)) OVER {}) // 86400"
)

RATINGS_WITH_HISTORY = f"""
SELECT *, avg(rating) OVER ({_PRECEDING_WINDOW}) AS past_mean,
       count(rating) OVER m AS movie_n, avg(rating) OVER m AS movie_mean,
       {_DAYS_SINCE_FIRST_RATING.format("m")} AS movie_days,
       count(rating) OVER u AS user_n, avg(rating) OVER u AS user_mean,
       {_DAYS_SINCE_FIRST_RATING.format("u")} AS user_days
FROM ratings WHERE rated_ts IS NOT NULL
WINDOW m AS (PARTITION BY movie_id {_PRECEDING_WINDOW}), u AS (PARTITION BY user_id {_PRECEDING_WINDOW})
UNION ALL BY NAME
SELECT * FROM ratings WHERE rated_ts IS NULL"""
