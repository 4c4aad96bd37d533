"""DuckDB reference queries that compute each rating stream's expected output from the full dataset."""

from stratafit.plans.ratings.effects_sql import EFFECT_CTES
from stratafit.plans.ratings.feed_sql import DISTINCT_EVENTS
from stratafit.plans.ratings.lines_sql import RATING_LINE_CTES
from stratafit.plans.ratings.preparation_sql import RATING_YEAR, features_sql

STREAM_RATING_LINES_INGEST = f"""
WITH {RATING_LINE_CTES}
SELECT file_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad,
       avg(TRY_CAST(f[3] AS DOUBLE)) FILTER (reason IS NULL) AS mean_rating
FROM judged GROUP BY file_name"""

STREAM_RATING_FEATURES = (
    f"SELECT * EXCLUDE (rated_at) FROM ({features_sql(DISTINCT_EVENTS)})"
)

STREAM_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, mu,
       sum(rating - mu) / (count(*) + 4) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM {DISTINCT_EVENTS} WHERE rating BETWEEN 0.5 AND 5)
GROUP BY movie_id, mu"""

STREAM_RATER_START = f"""
SELECT user_id, min(rating_year) AS start_year, max(rating_year) AS last_year,
       last_year - start_year AS rater_age, count(event_id) AS n_events, count(row_id) = 0 AS is_new
FROM (SELECT *, {RATING_YEAR} AS rating_year FROM (FROM ratings UNION ALL BY NAME FROM {DISTINCT_EVENTS}))
WHERE rating_year IS NOT NULL
GROUP BY user_id"""

STREAM_DAILY_RMSE = f"""
WITH {EFFECT_CTES},
errors AS MATERIALIZED (
    SELECT rated_at, rating - mu - m.effect - u.effect AS error
    FROM {DISTINCT_EVENTS} LEFT JOIN by_movie m USING (movie_id) LEFT JOIN by_user u USING (user_id)
    WHERE rating BETWEEN 0.5 AND 5 AND {RATING_YEAR} IS NOT NULL)
SELECT make_timestamp(rated_at * 1000000)::DATE AS rating_date, count(*) AS n_events,
       count(*) - count(error) AS n_missing, sqrt(avg(error * error)) AS rmse_scored
FROM errors GROUP BY 1"""
