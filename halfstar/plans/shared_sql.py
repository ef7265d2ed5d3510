"""Shared DuckDB SQL fragments that express the data splits and the model at row level."""

RATED_CTE = "rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"

DATED_CTE = (
    "dated AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rated_ts IS NOT NULL)"
)

RATED_AT_EXPR = "make_timestamp(rated_ts * 1000000)"

VALID_RATING_PREDICATE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"

# Enrich each rating with its movie's title and genres, plus release_year and year_diff.
ENRICHED_CTES = f"""
tails AS (SELECT *, right(title, 7) AS tail FROM movies),
bracketed AS (
    SELECT *, CASE WHEN strpos(tail, '(') BETWEEN 1 AND strpos(tail, ')')
                   THEN tail[strpos(tail, '(') + 1 : strpos(tail, ')') - 1] END AS inside
    FROM tails),
released AS (
    SELECT movie_id, title, genres,
           CASE WHEN regexp_full_match(inside, '[0-9]+') THEN inside::INT END AS release_year
    FROM bracketed),
enriched AS (
    SELECT *, (year({RATED_AT_EXPR}) - release_year)::INT AS year_diff
    FROM {{rows}} LEFT JOIN released USING (movie_id))"""

MOVIE_GENRES_CTE = """
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre != '')"""


def enriched_ctes(source: str = "ratings") -> str:
    """Return the CTEs that build ``enriched`` from the ``source`` table."""
    return ENRICHED_CTES.format(rows=source)


def holdout_ctes(source: str, salt: str, seed: int = 1, percent: int = 10) -> str:
    """Return CTEs for ``<salt>_draw``: ``source`` plus ``stratum``, ``is_holdout`` and ``held``."""
    return f"""
{salt}_breaks AS (
    SELECT list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS quartiles,
           min(rating) AS lowest
    FROM {source}),
{salt}_strata AS (
    SELECT user_id, movie_id, rating, rated_ts,
           len([q FOR q IN quartiles IF q > lowest AND q < rating])::INT AS stratum
    FROM {source}, {salt}_breaks),
{salt}_marked AS MATERIALIZED (
    SELECT *,
           row_number() OVER (
               PARTITION BY stratum
               ORDER BY md5('{seed}:{salt}:' || user_id || ':' || movie_id), rating,
                        rated_ts NULLS LAST
           ) <= (count(*) OVER (PARTITION BY stratum) * {percent} + 99) // 100 AS is_holdout
    FROM {salt}_strata),
{salt}_draw AS MATERIALIZED (
    SELECT *,
           is_holdout
           AND user_id IN (SELECT user_id FROM {salt}_marked WHERE NOT is_holdout)
           AND movie_id IN (SELECT movie_id FROM {salt}_marked WHERE NOT is_holdout) AS held
    FROM {salt}_marked)"""


def splits(seed: int = 1, percent: int = 10, rated: str = RATED_CTE) -> str:
    """Return the CTEs for ``train``, ``test``, ``development`` and ``validation``."""
    return f"""
{rated},
{holdout_ctes("rated", "outer", seed, percent)},
validation AS (SELECT user_id, movie_id, rating, rated_ts FROM outer_draw WHERE held),
development AS (SELECT user_id, movie_id, rating, rated_ts FROM outer_draw WHERE NOT held),
{holdout_ctes("development", "inner", seed, percent)},
test AS (SELECT user_id, movie_id, rating, rated_ts FROM inner_draw WHERE held),
train AS (SELECT user_id, movie_id, rating, rated_ts FROM inner_draw WHERE NOT held)"""


def model(
    name: str, train: str, lambdas: str = "SELECT 4.75::DOUBLE", genre_agg: str = "sum"
) -> str:
    """Return CTEs for ``<name>_mean``, ``_movies``, ``_users`` and ``_genres``, fit per ``lam``."""
    return f"""
{name}_mean AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM {train}),
{name}_rows AS (
    SELECT lam, mu, user_id, movie_id, genres, rating
    FROM {train} LEFT JOIN movies USING (movie_id), {name}_mean, ({lambdas}) AS strengths(lam)),
{name}_movies AS MATERIALIZED (
    SELECT lam, mu, movie_id, genres, count(*) AS movie_rows,
           sum(rating - mu) / (count(*) + lam) AS b_i
    FROM {name}_rows GROUP BY lam, mu, movie_id, genres),
{name}_users AS MATERIALIZED (
    SELECT lam, user_id, count(*) AS user_rows, sum(rating - r.mu - b_i) / (count(*) + lam) AS b_u
    FROM {name}_rows r JOIN {name}_movies USING (lam, movie_id) GROUP BY lam, user_id),
{name}_genres AS (
    SELECT lam, r.genres, count(*) AS genre_rows,
           {genre_agg}(rating - r.mu - b_i - b_u) / (count(*) + lam) AS b_g
    FROM {name}_rows r
    JOIN {name}_movies USING (lam, movie_id)
    JOIN {name}_users USING (lam, user_id)
    GROUP BY lam, r.genres)"""


def scored_cte(name: str, source: str) -> str:
    """Return the ``<name>_scored`` CTE: rated rows of ``source`` that the model can predict."""
    return f"""
{name}_scored AS (
    SELECT r.*, m.lam, mu, movie_rows, user_rows, genre_rows, b_i, b_u, b_g,
           mu + b_i + b_u + b_g AS pred
    FROM {source} r
    JOIN {name}_movies m ON m.movie_id = r.movie_id
    JOIN {name}_users u ON u.user_id = r.user_id AND u.lam = m.lam
    JOIN {name}_genres g ON g.genres IS NOT DISTINCT FROM m.genres AND g.lam = m.lam
    WHERE rating IS NOT NULL)"""


def rmse(pred: str = "pred") -> str:
    """Return the SQL expression for the root mean squared error of ``pred``."""
    return f"sqrt(avg(pow(rating - ({pred}), 2)))"


def is_best(*tie_breakers: str) -> str:
    """Return a predicate that flags the row with the lowest ``rmse``."""
    order_by = f"ORDER BY round(rmse, 12) NULLS LAST, {', '.join(tie_breakers)}"
    return f"rmse IS NOT NULL AND row_number() OVER ({order_by}) = 1"


SPLIT_CTES = splits()

# The default model, named ``fit``, trained on all ratings; the second also scores the probe set.
FITTED_MODEL_CTES = f"{RATED_CTE}, {model('fit', 'rated')}"
SCORED_PROBE_CTES = f"{FITTED_MODEL_CTES}, {scored_cte('fit', 'probe_ratings')}"
