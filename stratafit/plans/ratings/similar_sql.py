"""Pairwise DuckDB reference query that verifies the movie similarity job."""

from stratafit.plans.ratings.effects_sql import EFFECT_CTES

SIMILAR_MOVIES = f"""
WITH {EFFECT_CTES},
tastes AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating - mu - m.effect - u.effect) AS taste
    FROM valid JOIN by_movie m USING (movie_id) JOIN by_user u USING (user_id) GROUP BY ALL),
pairs AS (
    SELECT x.movie_id, y.movie_id AS similar_id, count(*) AS n_common,
           sum(x.taste * x.taste) AS xx, sum(y.taste * y.taste) AS yy,
           sum(x.taste * y.taste) / sqrt(xx * yy) * n_common / (n_common + 100) AS similarity
    FROM tastes x JOIN tastes y USING (user_id) WHERE x.movie_id <> y.movie_id GROUP BY 1, 2)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id))::INTEGER AS place,
       similar_id, n_common, similarity
FROM pairs WHERE n_common >= 5 AND xx > 1e-12 AND yy > 1e-12 AND round(similarity, 9) > 0
QUALIFY place <= 10"""
