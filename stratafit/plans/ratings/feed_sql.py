"""DuckDB reference queries for validating the feed filters."""

DISTINCT_EVENTS = "(SELECT DISTINCT * EXCLUDE (arrived_at) FROM rating_feed)"

FEED_NEW_RATINGS = f"""
SELECT * FROM {DISTINCT_EVENTS} e
WHERE NOT EXISTS (
    SELECT * FROM ratings r
    WHERE r.user_id = e.user_id AND r.movie_id = e.movie_id
      AND r.rating IS NOT DISTINCT FROM e.rating AND r.rated_at IS NOT DISTINCT FROM e.rated_at)"""

FEED_SCORABLE_EVENTS = f"""
SELECT * FROM {DISTINCT_EVENTS}
WHERE movie_id IN (SELECT movie_id FROM ratings WHERE rating BETWEEN 0.5 AND 5)
  AND user_id IN (SELECT user_id FROM ratings WHERE rating BETWEEN 0.5 AND 5)"""
