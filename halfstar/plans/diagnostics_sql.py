"""Reference DuckDB queries for the diagnostic jobs."""

from halfstar.plans.shared_sql import (
    DATED_CTE,
    FITTED_MODEL_CTES,
    MOVIE_GENRES_CTE,
    SCORED_PROBE_CTES,
    RATED_CTE,
    RATED_AT_EXPR,
    model,
    rmse,
    scored_cte,
)

ERRORS_BY_COLD_START = f"""
WITH {FITTED_MODEL_CTES}
SELECT CASE WHEN b_i IS NOT NULL AND b_u IS NOT NULL THEN 'known'
            WHEN b_i IS NOT NULL THEN 'new_user'
            WHEN b_u IS NOT NULL THEN 'new_movie'
            ELSE 'both_new' END AS segment,
       count(*) AS n,
       {rmse("fit_mean.mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0)")} AS rmse,
       {rmse("fit_mean.mu")} AS rmse_mean_only
FROM probe_ratings
LEFT JOIN movies USING (movie_id)
LEFT JOIN fit_movies USING (movie_id)
LEFT JOIN fit_users USING (user_id)
LEFT JOIN fit_genres g ON g.genres IS NOT DISTINCT FROM movies.genres, fit_mean
WHERE rating IS NOT NULL
GROUP BY 1"""

ERRORS_BY_SUPPORT = f"""
WITH {RATED_CTE}, {model("fit", "rated", "SELECT unnest([0, 4.75])::DOUBLE")},
{scored_cte("fit", "probe_ratings")},
sides AS (
    SELECT 'movie' AS side, movie_rows AS n_rows, * FROM fit_scored
    UNION ALL SELECT 'user', user_rows, * FROM fit_scored)
SELECT side, pow(2, floor(log2(n_rows + 0.5)))::BIGINT AS support, count(*) FILTER (lam = 0) AS n,
       sqrt(avg(pow(rating - pred, 2)) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg(pow(rating - pred, 2)) FILTER (lam > 0)) AS rmse_regularized
FROM sides GROUP BY 1, 2"""

ERRORS_BY_GENRE = f"""
WITH {SCORED_PROBE_CTES}, {MOVIE_GENRES_CTE}
SELECT genre, count(*) AS n, avg(pred) AS mean_pred, avg(rating) AS mean_rating, {rmse()} AS rmse
FROM fit_scored JOIN movie_genres USING (movie_id)
GROUP BY genre"""

PREDICTION_DECILES = f"""
WITH {SCORED_PROBE_CTES},
placed AS (
    SELECT *, row_number() OVER (ORDER BY round(pred, 9), user_id, movie_id, rating) - 1 AS place,
           count(*) OVER () AS n_scored
    FROM fit_scored)
SELECT (1 + 10 * place // n_scored)::INT AS decile, count(*) AS n, min(pred) AS min_pred,
       max(pred) AS max_pred, avg(pred) AS mean_pred, avg(rating) AS mean_rating,
       count(*) FILTER (pred < 0.5 OR pred > 5) AS n_off_scale
FROM placed GROUP BY 1"""

LARGEST_ERRORS = f"""
WITH {SCORED_PROBE_CTES}
SELECT (row_number() OVER (
           ORDER BY round(abs(rating - pred), 9) DESC, user_id, movie_id, rating))::INT AS rank,
       user_id, movie_id, title, rating, pred, movie_rows, user_rows
FROM fit_scored LEFT JOIN movies USING (movie_id)
QUALIFY rank <= 100"""

DISCOUNTED_GAINS = f"""
WITH {SCORED_PROBE_CTES},
placed AS (
    SELECT user_id, greatest(rating, 0) AS gain,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(pred, 9) DESC, movie_id, rating) AS chosen,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
    FROM fit_scored)
SELECT user_id, count(*) AS n, sum(gain / log2(chosen + 1)) FILTER (chosen <= 5) AS dcg,
       dcg / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 5), 0) AS ndcg
FROM placed GROUP BY user_id HAVING count(*) >= 2"""

BACKTEST_ERRORS_BY_YEAR = f"""
WITH {DATED_CTE},
yearly AS (SELECT *, year({RATED_AT_EXPR})::INT AS rating_year FROM dated),
earlier AS MATERIALIZED (
    SELECT later.rating_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year FROM yearly) later
    JOIN yearly ON yearly.rating_year < later.rating_year),
means AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM earlier GROUP BY 1),
movie_effects AS (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 4.75) AS b_i
    FROM earlier JOIN means USING (rating_year) GROUP BY 1, 2),
user_effects AS (
    SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 4.75) AS b_u
    FROM earlier JOIN means USING (rating_year) JOIN movie_effects USING (rating_year, movie_id)
    GROUP BY 1, 2)
SELECT rating_year, n_train, count(*) AS n_scored,
       count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
       {rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)")} AS rmse
FROM yearly
JOIN means USING (rating_year)
LEFT JOIN movie_effects USING (rating_year, movie_id)
LEFT JOIN user_effects USING (rating_year, user_id)
GROUP BY 1, 2"""
