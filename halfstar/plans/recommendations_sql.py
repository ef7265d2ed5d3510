"""DuckDB reference queries for the ranking and recommendation jobs."""

from halfstar.plans.shared_sql import FITTED_MODEL_CTES, MOVIE_GENRES_CTE
from halfstar.plans.structure_sql import NEAREST_MOVIES

_SCORES_CTES = f"""
{FITTED_MODEL_CTES},
scores AS (
    SELECT movie_id, title, movie_rows AS n, mean_rating, mu + b_i AS score
    FROM fit_movies
    JOIN (SELECT movie_id, avg(rating) AS mean_rating FROM rated GROUP BY 1) USING (movie_id)
    LEFT JOIN movies USING (movie_id))"""

LEADERBOARD = f"""
WITH {_SCORES_CTES}
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS rank,
       row_number() OVER (ORDER BY round(mean_rating, 9) DESC, movie_id) AS plain_rank
FROM scores"""

TOP_MOVIES_PER_GENRE = f"""
WITH {_SCORES_CTES}, {MOVIE_GENRES_CTE}
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id))::INT
       AS rank,
       movie_id, title, n, score
FROM scores JOIN movie_genres USING (movie_id)
QUALIFY rank <= 5"""

TOP_UNSEEN_MOVIES = f"""
WITH {FITTED_MODEL_CTES},
candidates AS (
    SELECT movie_id, mu + b_i + b_g AS appeal,
           row_number() OVER (ORDER BY round(b_i + b_g, 9) DESC, movie_id) AS place
    FROM fit_movies m
    JOIN fit_genres g ON g.genres IS NOT DISTINCT FROM m.genres
    SEMI JOIN movies USING (movie_id)),
within_reach AS (SELECT user_id, b_u, unnest(range(1, user_rows + 6)) AS place FROM fit_users)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank, movie_id,
       appeal + b_u AS pred
FROM within_reach JOIN candidates USING (place) ANTI JOIN rated USING (user_id, movie_id)
QUALIFY rank <= 5"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {FITTED_MODEL_CTES},
nearest AS ({NEAREST_MOVIES}),
residuals AS (
    SELECT user_id, movie_id AS neighbour_id, avg(rating - mu - b_i - b_u) AS residual
    FROM rated JOIN fit_movies USING (movie_id) JOIN fit_users USING (user_id) GROUP BY 1, 2),
asked AS (
    SELECT DISTINCT user_id, movie_id, mu + b_i + b_u AS baseline
    FROM probe_ratings JOIN fit_movies USING (movie_id) JOIN fit_users USING (user_id))
SELECT user_id, movie_id, baseline, count(residual)::INT AS n_used,
       baseline + coalesce(
           sum(similarity * residual) / (1 + sum(similarity) FILTER (residual IS NOT NULL)), 0)
       AS pred
FROM asked LEFT JOIN nearest USING (movie_id) LEFT JOIN residuals USING (user_id, neighbour_id)
GROUP BY 1, 2, 3"""
