"""Reference DuckDB queries for the effect estimation jobs."""

from halfstar.plans.shared_sql import (
    DATED_CTE,
    FITTED_MODEL_CTES,
    MOVIE_GENRES_CTE,
    RATED_CTE,
    model,
    scored_cte,
)

_BASELINE_CTES = f"{RATED_CTE}, {model('fit', 'rated', 'SELECT 0::DOUBLE')}"

BASELINE_MOVIE_EFFECTS = (
    f"WITH {_BASELINE_CTES} SELECT movie_id, movie_rows AS n, b_i FROM fit_movies"
)

BASELINE_USER_EFFECTS = (
    f"WITH {_BASELINE_CTES} SELECT user_id, user_rows AS n, b_u FROM fit_users"
)

BASELINE_GENRE_EFFECTS = (
    f"WITH {_BASELINE_CTES} SELECT genres, genre_rows AS n, b_g FROM fit_genres"
)

REGULARIZED_TERMS = f"""
WITH {FITTED_MODEL_CTES}
SELECT 'mu' AS term, 'all' AS label, n_train AS n, mu AS effect FROM fit_mean
UNION ALL SELECT 'movie', movie_id::VARCHAR, movie_rows, b_i FROM fit_movies
UNION ALL SELECT 'user', user_id::VARCHAR, user_rows, b_u FROM fit_users
UNION ALL SELECT 'genres', genres, genre_rows, b_g FROM fit_genres"""

PROBE_PREDICTIONS = f"""
WITH {FITTED_MODEL_CTES}
SELECT p.*, mu + b_i + b_u + b_g AS pred
FROM probe_ratings p
LEFT JOIN fit_movies m USING (movie_id)
LEFT JOIN fit_users USING (user_id)
LEFT JOIN fit_genres g ON g.genres IS NOT DISTINCT FROM m.genres"""

_DATED_FIT_CTES = f"{DATED_CTE}, {model('fit', 'dated')}, {scored_cte('fit', 'dated')}"

FREQUENCY_EFFECTS = f"""
WITH {_DATED_FIT_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, rated_ts // 86400) AS frequency FROM fit_scored)
SELECT frequency, count(DISTINCT (user_id, rated_ts // 86400)) AS n_user_days, count(*) AS n,
       sum(rating - mu - b_i - b_u) / (count(*) + 4.75) AS effect
FROM counted GROUP BY frequency"""

USER_DRIFT_LINES = f"""
WITH {_DATED_FIT_CTES},
points AS (
    SELECT user_id, rating - mu - b_i AS y,
           rated_ts // 86400 - min(rated_ts // 86400) OVER (PARTITION BY user_id) AS x
    FROM fit_scored)
SELECT user_id, count(*) AS n, max(x)::INT AS span_days, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS slope_per_day
FROM points GROUP BY user_id HAVING max(x) > 0"""

GENRE_AFFINITIES = f"""
WITH {FITTED_MODEL_CTES}, {scored_cte("fit", "rated")}, {MOVIE_GENRES_CTE}
SELECT user_id, genre, count(*) AS n, sum(rating - mu - b_i - b_u) / (count(*) + 4.75) AS affinity
FROM fit_scored JOIN movie_genres USING (movie_id)
GROUP BY user_id, genre"""
