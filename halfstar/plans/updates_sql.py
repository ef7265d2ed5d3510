"""DuckDB reference queries for the output of the feed jobs once the whole feed is processed."""

from halfstar.plans.shared_sql import (
    FITTED_MODEL_CTES,
    VALID_RATING_PREDICATE,
    RATED_AT_EXPR,
    model,
    scored_cte,
)

_EVENTS_CTE = "events AS (SELECT DISTINCT * FROM rating_feed)"
_COMPLETE_EVENTS_CTE = (
    "complete AS (SELECT DISTINCT * FROM rating_feed WHERE COLUMNS(*) IS NOT NULL)"
)
_RECEIVED_AT_EXPR = "make_timestamp(epoch_us(received_at))"

CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, rated_ts, origin
FROM (SELECT *, 'stored' AS origin FROM ratings
      UNION ALL BY NAME SELECT *, 'feed' AS origin FROM rating_feed)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_ts DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC) = 1"""

EFFECTS_BEFORE_AND_AFTER_REFRESH = f"""
WITH {FITTED_MODEL_CTES}, {_EVENTS_CTE},
extended AS (
    SELECT user_id, movie_id, rating FROM rated
    UNION ALL
    SELECT user_id, movie_id, rating FROM events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
{model("refit", "extended")}
SELECT 'movie' AS term, movie_id AS id, coalesce(a.movie_rows, 0) AS n_old, b.movie_rows AS n_new,
       a.b_i AS effect_old, b.b_i AS effect_new
FROM refit_movies b LEFT JOIN fit_movies a USING (movie_id)
UNION ALL
SELECT 'user', user_id, coalesce(a.user_rows, 0), b.user_rows, a.b_u, b.b_u
FROM refit_users b LEFT JOIN fit_users a USING (user_id)"""

INGESTED_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT event_id, user_id, movie_id, rating, rated_ts, {_RECEIVED_AT_EXPR} AS received_at, title, genres,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_ts IS NULL
            THEN 'incomplete'
            WHEN NOT {VALID_RATING_PREDICATE} THEN 'off_scale'
            ELSE 'accepted' END AS status
FROM events LEFT JOIN movies USING (movie_id)"""

CURRENT_MOVIE_EFFECTS = f"""
WITH {_COMPLETE_EVENTS_CTE},
newest AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_ts DESC, event_id DESC) = 1)
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM newest)) / (count(*) + 4.75) AS b_i
FROM newest GROUP BY movie_id"""

DAILY_TOTALS = f"""
WITH {_COMPLETE_EVENTS_CTE},
timed AS (SELECT *, epoch_us(received_at) > (rated_ts + 86400) * 1000000 AS late FROM complete)
SELECT {RATED_AT_EXPR}::DATE AS rating_day, count(*) FILTER (NOT late) AS n,
       count(DISTINCT user_id) FILTER (NOT late) AS n_users,
       avg(rating) FILTER (NOT late) AS mean_rating, count(*) FILTER (late) AS n_late
FROM timed GROUP BY 1"""

DAILY_ERRORS = f"""
WITH {FITTED_MODEL_CTES}, {_EVENTS_CTE}, {scored_cte("fit", "events")}
SELECT {_RECEIVED_AT_EXPR}::DATE AS received_day, count(pred) AS n_scored,
       count(*) - count(pred) AS n_skipped, sqrt(avg(pow(rating - pred, 2))) AS rmse,
       rmse < 0.8649 AS meets_target
FROM events LEFT JOIN (SELECT event_id, pred FROM fit_scored) USING (event_id)
GROUP BY 1"""

SESSIONS = f"""
WITH {_COMPLETE_EVENTS_CTE},
gaps AS (
    SELECT *, coalesce(rated_ts - lag(rated_ts) OVER in_order > 1800, true) AS opens
    FROM complete WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_ts) AS sitting
    FROM gaps)
SELECT user_id, min(rated_ts) AS start_ts, max(rated_ts) AS end_ts, count(*) AS n,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""
