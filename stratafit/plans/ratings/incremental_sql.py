"""DuckDB reference queries for validating the incremental tables against a full recomputation."""

RATINGS_UPSERT_FEED = """
SELECT *
FROM (SELECT user_id, movie_id, rating, rated_at, 'history' AS origin, row_id AS origin_id FROM ratings
      UNION ALL
      SELECT user_id, movie_id, rating, rated_at, 'feed', event_id FROM rating_feed)
WHERE rating BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, origin = 'feed' DESC, origin_id DESC) = 1"""

MOVIE_STATISTICS_MERGE = """
WITH counted AS (
    SELECT *, avg(rating) OVER () AS mu
    FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)
    WHERE rating BETWEEN 0.5 AND 5)
SELECT movie_id, count(row_id) AS n_history, count(event_id) AS n_feed, sum(rating) AS rating_sum,
       sum(rating - mu) / (count(*) + 4) AS effect
FROM counted GROUP BY movie_id"""
