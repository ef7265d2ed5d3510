"""DuckDB reference queries for the model selection jobs."""

from halfstar.plans.shared_sql import (
    SCORED_PROBE_CTES,
    RATED_CTE,
    RATED_AT_EXPR,
    SPLIT_CTES,
    is_best,
    model,
    rmse,
    scored_cte,
    splits,
)

_LAMBDA_GRID = "SELECT range / 4 FROM range(41)"

_BASELINE_CTES = f"""
{model("plain", "train", "SELECT 0::DOUBLE")}, {scored_cte("plain", "test")},
plain_errors(step, model, n_scored, rmse) AS (
    SELECT 1, 'Average Rating', count(*), {rmse("mu")} FROM plain_scored
    UNION ALL SELECT 2, 'Average + Movie Effect', count(*), {rmse("mu + b_i")} FROM plain_scored
    UNION ALL SELECT 3, 'Average + Movie + User Effects', count(*), {rmse("mu + b_i + b_u")}
    FROM plain_scored
    UNION ALL SELECT 4, 'Average + Movie + User + Genre Effects', count(*), {rmse()}
    FROM plain_scored)"""

_CURVE_CTES = f"""
{model("sweep", "train", _LAMBDA_GRID)}, {scored_cte("sweep", "test")},
sweep_errors AS (SELECT lam, {rmse()} AS rmse FROM sweep_scored GROUP BY lam),
curve AS MATERIALIZED (
    SELECT lam, rmse, {is_best("lam")} AS is_best
    FROM ({_LAMBDA_GRID}) AS grid(lam) LEFT JOIN sweep_errors USING (lam))"""

_BEST_LAMBDA = "SELECT lam FROM curve WHERE is_best"

_STAGE_CTES = f"""
{_CURVE_CTES},
{model("tuned", "train", _BEST_LAMBDA, "avg")}, {scored_cte("tuned", "test")},
{model("final", "development", _BEST_LAMBDA, "avg")}, {scored_cte("final", "validation")},
stages AS (
    SELECT stage, lam, any_value(mu) AS mu, n_train, count(*) AS n_scored, {rmse()} AS rmse
    FROM (SELECT 'test' AS stage, (SELECT count(*) FROM train) AS n_train, * FROM tuned_scored
          UNION ALL
          SELECT 'validation', (SELECT count(*) FROM development), * FROM final_scored)
    GROUP BY stage, lam, n_train)"""

BASELINE_MODEL_ERRORS = (
    f"WITH {SPLIT_CTES}, {_BASELINE_CTES} SELECT * FROM plain_errors"
)

TUNING_CURVE = f"WITH {SPLIT_CTES}, {_CURVE_CTES} SELECT * FROM curve"

VALIDATION_REPORT = f"WITH {SPLIT_CTES}, {_STAGE_CTES} SELECT *, rmse < 0.8649 AS meets_target FROM stages"

SIX_STEP_ERRORS = f"""
WITH {SPLIT_CTES}, {_BASELINE_CTES}, {_STAGE_CTES},
steps AS (
    SELECT step, model, NULL::DOUBLE AS lam, n_scored, rmse FROM plain_errors
    UNION ALL SELECT 5, 'Regularized Average + Movie + User + Genre Effect', lam, n_scored, rmse
    FROM stages WHERE stage = 'test'
    UNION ALL SELECT 6, 'Final Regularization (Validation)', lam, n_scored, rmse
    FROM stages WHERE stage = 'validation')
SELECT *, rmse < 0.8649 AS meets_target FROM steps"""

EXTREME_PREDICTIONS = f"""
WITH {SPLIT_CTES}, {_STAGE_CTES}
SELECT side,
       (row_number() OVER (
           PARTITION BY side ORDER BY direction * round(pred, 9), user_id, movie_id))::INT AS rank,
       user_id, movie_id, title, pred
FROM final_scored LEFT JOIN movies USING (movie_id),
     (VALUES ('best', -1), ('worst', 1)) AS sides(side, direction)
QUALIFY rank <= 5"""

FINAL_MODEL_TERMS = f"""
WITH {SPLIT_CTES}, {_STAGE_CTES}
SELECT 'movie' AS term, movie_id::VARCHAR AS label, movie_rows AS n, b_i AS value FROM final_movies
UNION ALL SELECT 'user', user_id::VARCHAR, user_rows, b_u FROM final_users
UNION ALL SELECT 'genres', genres, genre_rows, b_g FROM final_genres
UNION ALL SELECT unnest(['mu', 'lam', 'rmse']), 'all', unnest([n_train, n_train, n]),
                 unnest([mu, lam, error])
FROM final_mean, ({_BEST_LAMBDA}), (SELECT count(*) AS n, {rmse()} AS error FROM final_scored)"""

OUTCOMES_BY_SETTINGS = " UNION ALL ".join(
    f"""(
WITH {splits(run, holdout_pct)}, {_STAGE_CTES.replace(_LAMBDA_GRID, grid)}
SELECT {run} AS run,
       (SELECT count(*) FROM train) AS n_train,
       (SELECT count(*) FROM test) AS n_test,
       (SELECT count(*) FROM validation) AS n_validation,
       (SELECT count(*) FROM (SELECT 1 FROM development LEFT JOIN movies USING (movie_id)
                              GROUP BY genres HAVING count(*) >= {min_support})) AS n_frequent_genres,
       ({_BEST_LAMBDA}) AS lam,
       (SELECT rmse FROM stages WHERE stage = 'test') AS test_rmse,
       (SELECT rmse FROM stages WHERE stage = 'validation') AS validation_rmse,
       (SELECT rmse < 0.8649 FROM stages WHERE stage = 'validation') AS meets_target)"""
    for run, holdout_pct, grid, min_support in (
        (1, 10, _LAMBDA_GRID, 50_000),
        (2, 10, _LAMBDA_GRID, 5_000),
        (3, 20, "SELECT range / 1 FROM range(21)", 500),
    )
)

_FOLD_CTES = ",".join(
    f"""
train_{k} AS (SELECT * FROM folded WHERE fold != {k}),
test_{k} AS (SELECT * FROM folded WHERE fold = {k}),
{model(f"fold_{k}", f"train_{k}", _LAMBDA_GRID)}, {scored_cte(f"fold_{k}", f"test_{k}")}"""
    for k in range(5)
)

CROSS_VALIDATED_CURVE = f"""
WITH {RATED_CTE},
folded AS MATERIALIZED (
    SELECT *, ('0x' || md5('1:fold:' || user_id || ':' || movie_id)[1:8])::BIGINT % 5 AS fold
    FROM rated),
{_FOLD_CTES},
pooled AS ({" UNION ALL ".join(f"FROM fold_{k}_scored" for k in range(5))}),
errors AS (
    SELECT lam, count(pred) AS n_scored, {rmse()} AS rmse
    FROM ({_LAMBDA_GRID}) AS grid(lam) LEFT JOIN pooled USING (lam) GROUP BY lam)
SELECT *, {is_best("lam")} AS is_best FROM errors"""

LAMBDA_GRID_SEARCH_ERRORS = f"""
WITH {RATED_CTE}, {model("fit", "rated", "FROM range(11)")},
grid AS (SELECT a.range::INT AS lam_movie, b.range::INT AS lam_user FROM range(11) a, range(11) b),
user_effects AS (
    SELECT lam, lam_user, user_id, b_u * (user_rows + lam) / (user_rows + lam_user) AS b_u
    FROM fit_users JOIN grid ON lam = lam_movie),
errors AS (
    SELECT lam::INT AS lam_movie, lam_user, {rmse("mu + b_i + b_u")} AS rmse
    FROM probe_ratings JOIN fit_movies USING (movie_id) JOIN user_effects USING (lam, user_id)
    GROUP BY 1, 2)
SELECT *, {is_best("lam_movie", "lam_user")} AS is_best
FROM grid LEFT JOIN errors USING (lam_movie, lam_user)"""

_GENRE_EFFECTS = {"none": "0", "shrunk_sum": "b_g", "shrunk_mean": "b_g / genre_rows"}

GENRE_ESTIMATOR_ERRORS = f"WITH {SCORED_PROBE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{estimator}' AS estimator, count(*) AS n_scored,
               (SELECT count(*) FROM probe_ratings) - count(*) AS n_skipped,
               {rmse(f"mu + b_i + b_u + {effect}")} AS rmse
        FROM fit_scored""" for estimator, effect in _GENRE_EFFECTS.items()
)

_TIME_PERIODS = {
    "none": "NULL::INT",
    "rating_year": f"year({RATED_AT_EXPR})",
    "movie_age": "floor((rated_ts - movie_start) / 2592000)",
    "user_age": "floor((rated_ts - user_start) / 2592000)",
}

TIME_EFFECT_ERRORS = f"""
WITH {SCORED_PROBE_CTES},
movie_starts AS (SELECT movie_id, min(rated_ts) AS movie_start FROM rated GROUP BY 1),
user_starts AS (SELECT user_id, min(rated_ts) AS user_start FROM rated GROUP BY 1),
rests AS MATERIALIZED (
    SELECT trains, rated_ts, movie_start, user_start, rating - mu - b_i - b_u AS rest
    FROM (SELECT true AS trains, * FROM rated UNION ALL SELECT false, * FROM probe_ratings)
    JOIN fit_movies USING (movie_id) JOIN movie_starts USING (movie_id)
    JOIN fit_users USING (user_id) JOIN user_starts USING (user_id)
    WHERE rating IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(*) AS n_scored,
               sqrt(avg(pow(rest - coalesce(effect, 0), 2))) AS rmse
        FROM rests LEFT JOIN (
            SELECT {period} AS period, sum(rest) / (count(*) + 4.75) AS effect
            FROM rests WHERE trains GROUP BY 1) ON period = {period}
        WHERE NOT trains""" for feature, period in _TIME_PERIODS.items()
)


def _refit_effect_cte(source: str, target: str, effect: str, key: str) -> str:
    """Build a CTE that refits one effect on the partial residuals of the other two."""
    partial_residual = f"rating - mu - b_i - b_u - b_g + {effect}"
    return f"""
{target} AS MATERIALIZED (
    SELECT * REPLACE (
        sum({partial_residual}) FILTER (trains) OVER own / (count(*) FILTER (trains) OVER own + 4.75)
        AS {effect})
    FROM {source} WINDOW own AS (PARTITION BY {key}))"""


_BACKFITTING_CTES = ",".join(
    f"""{_refit_effect_cte(f"after_{k - 1}", f"movies_{k}", "b_i", "movie_id")},
        {_refit_effect_cte(f"movies_{k}", f"users_{k}", "b_u", "user_id")},
        {_refit_effect_cte(f"users_{k}", f"after_{k}", "b_g", "genres")}"""
    for k in range(1, 11)
)

BACKFITTING_ERRORS = f"""
WITH {RATED_CTE},
predictable AS (
    SELECT * FROM probe_ratings
    SEMI JOIN rated a USING (user_id) SEMI JOIN rated b USING (movie_id)),
after_0 AS (
    SELECT trains, user_id, movie_id, genres, rating, (SELECT avg(rating) FROM rated) AS mu,
           0::DOUBLE AS b_i, 0::DOUBLE AS b_u, 0::DOUBLE AS b_g
    FROM (SELECT true AS trains, * FROM rated UNION ALL SELECT false, * FROM predictable)
    LEFT JOIN movies USING (movie_id)),
{_BACKFITTING_CTES}
""" + " UNION ALL ".join(
    f"""SELECT {k} AS round_no,
               sqrt(avg(pow(rating - mu - b_i - b_u - b_g, 2)) FILTER (trains)) AS train_rmse,
               sqrt(avg(pow(rating - mu - b_i - b_u - b_g, 2)) FILTER (NOT trains)) AS probe_rmse
        FROM after_{k}""" for k in range(1, 11)
)


def _order_residual_ctes(prefix: str, train: str, test: str, lambdas_sql: str) -> str:
    """Build CTEs ``<prefix>_1`` to ``_5``: the residuals after the mean, then after each effect."""
    ctes = [f"""
{prefix}_1 AS (
    SELECT lam, trains, movie_id, user_id, p_brand, rated_ts,
           rating - (SELECT avg(rating) FROM {train}) AS rest
    FROM (SELECT *, true AS trains FROM {train} UNION ALL SELECT *, false FROM {test})
    LEFT JOIN part ON p_partkey = movie_id, ({lambdas_sql}) AS strengths(lam))"""]
    for step, column in enumerate(("movie_id", "user_id", "p_brand", "rated_ts"), 2):
        ctes.append(f"""
{prefix}_{step} AS (
    SELECT * REPLACE (rest - sum(rest) FILTER (trains) OVER own
                             / (count(*) FILTER (trains) OVER own + lam) AS rest)
    FROM {prefix}_{step - 1} WINDOW own AS (PARTITION BY lam, {column}))""")
    return ",".join(ctes)


def _step_errors_sql(step: int, table: str) -> str:
    return f"""
    SELECT {step} AS step, lam, count(rest) AS n_scored, sqrt(avg(rest * rest)) AS rmse
    FROM {table} WHERE NOT trains GROUP BY lam HAVING n_scored > 0"""


# Alias customer, part, quantity and priority to the column names the split CTEs expect.
_ORDER_LINES_CTE = """
rated AS (
    SELECT o_custkey AS user_id, l_partkey AS movie_id, l_quantity AS rating,
           o_orderpriority AS rated_ts
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity))"""

ORDERED_QUANTITY_ERRORS = f"""
WITH {splits(rated=_ORDER_LINES_CTE)},
{_order_residual_ctes("plain", "train", "test", "SELECT 0::DOUBLE")},
{_order_residual_ctes("tuning", "train", "test", "SELECT range / 4 FROM range(41)")},
tuned AS ({_step_errors_sql(6, "tuning_5")} ORDER BY round(rmse, 12), lam LIMIT 1),
{_order_residual_ctes("refitted", "development", "validation", "SELECT lam FROM tuned")}
{" UNION ALL ".join(_step_errors_sql(step, f"plain_{step}") for step in range(1, 6))}
UNION ALL FROM tuned
UNION ALL {_step_errors_sql(7, "refitted_5")}
"""
