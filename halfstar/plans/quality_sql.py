"""DuckDB reference queries for the data quality jobs."""

from halfstar.plans.shared_sql import VALID_RATING_PREDICATE, enriched_ctes

_CHECKED_COLUMNS = (
    "user_id movie_id rating rated_ts title genres release_year year_diff".split()
)

MISSING_VALUE_COUNTS = f"WITH {enriched_ctes()} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_missing, count(*) > count({column}) AS has_missing
        FROM enriched""" for column in _CHECKED_COLUMNS
)

MALFORMED_RATING_LINES = rf"""
WITH fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '::')] AS f FROM rating_lines),
judged AS (
    SELECT line_no, raw_line, try_cast(f[3] AS DOUBLE) AS rating,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN len(f) != 4 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_user'
                WHEN NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_movie'
                WHEN NOT regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                WHEN NOT {VALID_RATING_PREDICATE} THEN 'off_scale'
                WHEN NOT regexp_full_match(f[4], '[0-9]{{1,18}}') THEN 'bad_time' END AS fault
    FROM fields)
SELECT line_no, raw_line, fault FROM judged WHERE fault IS NOT NULL"""

INTEGRITY_VIOLATIONS = f"""
WITH {enriched_ctes()},
checks(check_name, n) AS (
    SELECT 'copied_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
    FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE NOT {VALID_RATING_PREDICATE}
    UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'before_release', count(*) FROM enriched WHERE year_diff < 0
    UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (movie_id))
SELECT *, n = 0 AS passed FROM checks"""
