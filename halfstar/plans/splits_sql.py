"""DuckDB reference queries for the expected output of the split jobs."""

from halfstar.plans.shared_sql import RATED_CTE, SPLIT_CTES, holdout_ctes

MARKED_HOLDOUT = (
    f"WITH {RATED_CTE}, {holdout_ctes('rated', 'outer')} SELECT * FROM outer_marked"
)

REPAIRED_HOLDOUT = """
WITH checked AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM ratings)
              OR movie_id NOT IN (SELECT movie_id FROM ratings) AS moved
    FROM probe_ratings)
SELECT *, 'train' AS split_name, false AS moved FROM ratings
UNION ALL
SELECT * EXCLUDE (moved), if(moved, 'train', 'holdout'), moved FROM checked"""

UNSEEN_PROBE_ROWS = """
SELECT * FROM probe_ratings p
WHERE NOT EXISTS (
    FROM ratings r
    WHERE r.user_id = p.user_id AND r.movie_id = p.movie_id
      AND r.rating IS NOT DISTINCT FROM p.rating AND r.rated_ts IS NOT DISTINCT FROM p.rated_ts)"""

LABELLED_SPLITS = f"""
WITH {SPLIT_CTES}
SELECT *, 'train' AS split_name FROM train
UNION ALL SELECT *, 'test' FROM test
UNION ALL SELECT *, 'validation' FROM validation"""

RATING_SHARES_BY_SPLIT = f"""
WITH labelled AS MATERIALIZED ({LABELLED_SPLITS}),
counts AS (
    SELECT name AS split_name, rating, count(*) FILTER (split_name = name) AS n,
           count(*) AS n_overall
    FROM labelled, (VALUES ('train'), ('test'), ('validation')) AS names(name)
    GROUP BY name, rating)
SELECT split_name, rating, n, n / nullif(sum(n) OVER own_set, 0) AS share,
       n_overall / sum(n_overall) OVER own_set AS overall_share
FROM counts
WINDOW own_set AS (PARTITION BY split_name)"""
