"""DuckDB reference queries for validating the ingestion of rating and catalogue lines."""

from stratafit.plans.ratings.preparation_sql import MOVIE_YEAR

RATING_LINE_CTES = r"""
fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(regexp_replace(raw_line, '\r$', ''), '::')] AS f
    FROM rating_lines),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN f IS NULL OR f = [''] THEN 'blank'
                   WHEN len(f) <> 4 THEN 'field_count'
                   WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                   WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
                   WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                   WHEN TRY_CAST(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'off_scale'
                   WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_time' END AS reason
    FROM fields),
loaded AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_at
    FROM judged WHERE reason IS NULL)"""

RATING_LINES_INGEST = f"WITH {RATING_LINE_CTES} SELECT * FROM loaded"

RATING_LINES_REJECTS = f"""
WITH {RATING_LINE_CTES}
SELECT line_id, file_name, raw_line, coalesce(len(f), 0)::INTEGER AS n_fields, reason
FROM judged WHERE reason IS NOT NULL"""

MOVIE_LINES_INGEST = rf"""
SELECT line_id,
       if(regexp_full_match(trim(f[1], ' '), '[0-9]{{1,18}}'), TRY_CAST(f[1] AS BIGINT), NULL)
           AS movie_id,
       coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres,
       {MOVIE_YEAR} AS movie_year
FROM (SELECT line_id, string_split(regexp_replace(raw_line, '\r$', ''), '::') AS f FROM movie_lines)"""

RAW_LINES_JOIN = f"""
WITH {RATING_LINE_CTES}
SELECT loaded.*, title, genres FROM loaded LEFT JOIN ({MOVIE_LINES_INGEST}) USING (movie_id)"""
