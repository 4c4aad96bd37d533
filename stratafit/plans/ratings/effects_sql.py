"""DuckDB reference queries for validating the effects fitted on the full rating history."""

from stratafit.plans.ratings.preparation_sql import VALID_CTES

EFFECT_CTES = f"""{VALID_CTES},
centred AS (SELECT *, avg(rating) OVER () AS mu FROM valid),
by_movie AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS rating_sum, any_value(mu) AS mu,
           avg(rating - mu) AS effect, sum(rating - mu) / (count(*) + 4) AS shrunk_effect
    FROM centred GROUP BY movie_id),
by_user AS (
    SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, avg(rating - mu - m.effect) AS effect
    FROM valid JOIN by_movie m USING (movie_id) GROUP BY user_id)"""

MOVIE_EFFECTS = f"WITH {EFFECT_CTES} SELECT * FROM by_movie"

USER_EFFECTS = f"WITH {EFFECT_CTES} SELECT * FROM by_user"

FEED_PREDICTIONS_MOVIE_USER = f"""
WITH {EFFECT_CTES}
SELECT event_id, coalesce(m.effect, avg(m.effect) OVER ()) AS b_movie, u.effect AS b_user,
       m.effect IS NULL AS movie_unseen,
       (SELECT avg(rating) FROM valid) + b_movie + b_user AS prediction
FROM (SELECT DISTINCT * FROM rating_feed)
LEFT JOIN by_movie m USING (movie_id)
LEFT JOIN by_user u USING (user_id)"""

RECOMMEND_UNSEEN_MOVIES = f"""
WITH {EFFECT_CTES},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(shrunk_effect, 9) DESC, movie_id) AS rank_no
    FROM by_movie),
candidates AS (SELECT user_id, effect, unnest(range(1, n + 11)) AS rank_no FROM by_user)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rank_no))::INTEGER AS place,
       movie_id, mu + shrunk_effect + candidates.effect AS prediction
FROM candidates JOIN ranked USING (rank_no) ANTI JOIN valid USING (user_id, movie_id)
QUALIFY place <= 10"""

USER_GENRE_EFFECTS = f"""
WITH {EFFECT_CTES},
names AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT user_id, genre, count(*) AS n,
       sum(rating - mu - m.effect - u.effect) / (count(*) + 4) AS effect
FROM valid JOIN by_movie m USING (movie_id) JOIN by_user u USING (user_id)
JOIN names USING (movie_id)
WHERE genre <> ''
GROUP BY user_id, genre"""
