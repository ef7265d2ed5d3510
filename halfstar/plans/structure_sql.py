"""DuckDB reference queries for the expected output of the matrix structure jobs."""

from halfstar.plans.shared_sql import RATED_CTE

NEAREST_MOVIES = f"""
WITH {RATED_CTE},
cells AS (SELECT user_id, movie_id, avg(rating) AS rating FROM rated GROUP BY 1, 2),
centred AS MATERIALIZED (
    SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM cells),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0)
           * count(*) / (count(*) + 100) AS similarity
    FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY 1, 2)
SELECT movie_id,
       (row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS rank,
       neighbour_id, n_common, similarity
FROM pairs
WHERE n_common >= 5 AND round(similarity, 9) > 0
QUALIFY rank <= 20"""
