"""Row-level DuckDB reference queries used to verify the results of the nine rating models."""

from stratafit.plans.ratings.feed_sql import DISTINCT_EVENTS
from stratafit.plans.ratings.preparation_sql import SET_CTES, features_sql

PENALTY_GRID = "unnest(range(41)) / 4 AS lambda_value"

IS_BEST_PENALTY = """rmse IS NOT NULL
    AND row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, lambda_value) = 1 AS is_best"""

MOVIE_SUM_CTES = f"""{SET_CTES},
centred AS MATERIALIZED (
    SELECT *, (SELECT avg(rating) FROM train) AS mu, rating - (SELECT avg(rating) FROM train) AS d
    FROM prepared),
movie_sums AS (
    SELECT movie_id, count(*) AS n, sum(d) AS s FROM centred WHERE set_name = 'train' GROUP BY ALL),
penalties AS (SELECT {PENALTY_GRID})"""

SWEEP_CTES = f"""{MOVIE_SUM_CTES},
tried AS (
    SELECT lambda_value, s / (n + lambda_value) AS b,
           d - coalesce(b, avg(b) OVER (PARTITION BY lambda_value)) AS error
    FROM (SELECT *, {PENALTY_GRID} FROM centred WHERE set_name = 'test')
    LEFT JOIN movie_sums USING (movie_id)),
sweep AS MATERIALIZED (
    SELECT *, {IS_BEST_PENALTY}
    FROM (SELECT lambda_value, sqrt(avg(error * error)) AS rmse
          FROM penalties LEFT JOIN tried USING (lambda_value) GROUP BY ALL))"""

BEST_PENALTY = "coalesce((SELECT lambda_value FROM sweep WHERE is_best), 0)"

MODEL_CTES = f"""{SWEEP_CTES},
by_movie AS MATERIALIZED (
    SELECT movie_id, n, s / n AS movie, s / (n + {BEST_PENALTY}) AS movie_reg FROM movie_sums),
by_user AS MATERIALIZED (
    SELECT user_id, count(*) AS n, avg(d - movie) AS b_user
    FROM centred JOIN by_movie USING (movie_id) WHERE set_name = 'train' GROUP BY ALL),
residuals AS MATERIALIZED (
    SELECT age_at_rating, genres, rater_age, d - movie_reg - b_user AS e
    FROM centred JOIN by_movie USING (movie_id) JOIN by_user USING (user_id)
    WHERE set_name = 'train'),
by_age AS (SELECT age_at_rating, count(*) AS n, avg(e) AS b_age FROM residuals GROUP BY ALL),
by_genres AS (
    SELECT genres, count(*) AS n, avg(e) AS genre, avg(e - b_age) AS b_genre
    FROM residuals JOIN by_age USING (age_at_rating) GROUP BY ALL),
by_tenure AS (
    SELECT rater_age, count(*) AS n, avg(e - b_age - b_genre) AS b_tenure
    FROM residuals JOIN by_age USING (age_at_rating) JOIN by_genres USING (genres) GROUP BY ALL)"""

EFFECT_JOINS = """
LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id)
LEFT JOIN by_age USING (age_at_rating) LEFT JOIN by_genres USING (genres)
LEFT JOIN by_tenure USING (rater_age)"""

PREDICTION_CTES = f"""{MODEL_CTES},
looked_up AS (
    SELECT centred.*, b_user, b_age, genre, b_genre, b_tenure, coalesce(by_movie.n, 0) AS support,
           coalesce(movie, avg(movie) OVER (PARTITION BY set_name)) AS b_plain,
           coalesce(movie_reg, avg(movie_reg) OVER (PARTITION BY set_name)) AS b_movie
    FROM centred {EFFECT_JOINS}),
predicted AS MATERIALIZED (
    SELECT *, mu AS p_mean, mu + b_plain AS p_movie, p_movie + b_user AS p_movie_user,
           mu + b_movie AS p_reg, p_reg + b_user AS p_reg_user,
           coalesce(p_reg_user + b_age, mu) AS p_age, p_reg_user + genre AS p_genre,
           p_reg_user + b_age + b_genre AS p_age_genre, p_age_genre + b_tenure AS p_full
    FROM looked_up)"""

LAMBDA_SWEEP = f"WITH {SWEEP_CTES} SELECT * FROM sweep"

RATING_MODEL_FIT = f"""
WITH {MODEL_CTES}
SELECT 'mu' AS term, '' AS term_key, count(*) AS n, avg(rating) AS effect FROM train HAVING n > 0
UNION ALL SELECT 'movie', movie_id::TEXT, n, movie FROM by_movie
UNION ALL SELECT 'movie_reg', movie_id::TEXT, n, movie_reg FROM by_movie
UNION ALL SELECT 'user', user_id::TEXT, n, b_user FROM by_user
UNION ALL SELECT 'age', age_at_rating::TEXT, n, b_age FROM by_age
UNION ALL SELECT 'genre', genres, n, genre FROM by_genres
UNION ALL SELECT 'genre_after_age', genres, n, b_genre FROM by_genres
UNION ALL SELECT 'tenure', rater_age::TEXT, n, b_tenure FROM by_tenure"""

RATING_TEST_PREDICTIONS = f"""
WITH {PREDICTION_CTES}
SELECT row_id, rating, COLUMNS('^p_') FROM predicted WHERE set_name = 'test'"""

RATING_VALIDATION_PREDICTIONS = f"""
WITH {PREDICTION_CTES}
SELECT row_id, rating, b_movie, b_user, b_age, b_genre, b_tenure, support = 0 AS movie_unseen,
       p_full AS prediction
FROM predicted WHERE set_name = 'validation'"""

RMSE_LEADERBOARD = f"""
WITH {PREDICTION_CTES},
steps(step, set_name, approach) AS (VALUES
    (1, 'test', 'Use the average'),
    (2, 'test', 'Add movie effects'),
    (3, 'test', 'Movie and User effects'),
    (4, 'test', 'Regularized movie effects only'),
    (5, 'test', 'Regularized movie effects and user effects'),
    (6, 'test', 'Regularized movie, user, and age of movie effects'),
    (7, 'test', 'Regularized movie, user, and genre of movie effects'),
    (8, 'test', 'Regularized movie, user, age, and genre of movie effects'),
    (9, 'test', 'Regularized movie, user, age, genre, and rater age effects'),
    (10, 'validation', 'vs. Validation set')),
errors AS (
    SELECT step, approach, rating,
           rating - [p_mean, p_movie, p_movie_user, p_reg, p_reg_user, p_age, p_genre, p_age_genre,
                     p_full, p_full][step] AS error
    FROM steps LEFT JOIN predicted USING (set_name))
SELECT step, approach, count(rating) AS n_rows, n_rows - count(error) AS n_missing,
       if(n_missing = 0, sqrt(avg(error * error)), NULL) AS rmse,
       sqrt(avg(error * error)) AS rmse_scored, {BEST_PENALTY} AS best_lambda
FROM errors GROUP BY step, approach"""

RMSE_BY_MOVIE_SUPPORT = f"""
WITH {PREDICTION_CTES}
SELECT if(support = 0, 0, pow(2, floor(log2(greatest(support, 1)))))::BIGINT AS support_from,
       count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       sqrt(avg(pow(rating - p_mean, 2))) AS rmse_mean,
       sqrt(avg(pow(rating - p_movie, 2))) AS rmse_plain,
       sqrt(avg(pow(rating - p_reg, 2))) AS rmse_regularized
FROM predicted WHERE set_name = 'test' GROUP BY 1"""

FEED_SCORING_SAVED_MODEL = f"""
WITH {MODEL_CTES},
starts AS (SELECT user_id, min(rating_year) AS start_year FROM train GROUP BY ALL),
events AS (
    SELECT *, greatest(coalesce(rating_year - start_year, 0), 0) AS rater_age
    FROM ({features_sql(DISTINCT_EVENTS)}) LEFT JOIN starts USING (user_id)),
scored AS (
    SELECT events.*, [movie_reg, b_user, b_age, b_genre, b_tenure] AS effects
    FROM events {EFFECT_JOINS})
SELECT event_id, user_id, movie_id, rating, rater_age,
       (SELECT avg(rating) FROM train) + coalesce(list_sum(effects), 0) AS prediction,
       (5 - list_count(effects))::INTEGER AS n_unseen
FROM scored"""

RATING_GAIN_SIGNIFICANCE = f"""
WITH {PREDICTION_CTES},
errors AS (
    SELECT row_id, user_id, unnest(range(1, 10)) AS step,
           rating - unnest([p_mean, p_movie, p_movie_user, p_reg, p_reg_user, p_age, p_genre, p_age_genre, p_full]) AS e
    FROM predicted WHERE set_name = 'test'),
paired AS (
    SELECT a.step AS step_a, b.step AS step_b, user_id, a.e * a.e - b.e * b.e AS d,
           avg(d) OVER (PARTITION BY a.step, b.step) AS mean_d,
           round(abs(a.e), 9) <= 1 AS is_near_a, round(abs(b.e), 9) <= 1 AS is_near_b
    FROM errors a JOIN errors b USING (row_id, user_id) WHERE a.step < b.step AND a.e + b.e IS NOT NULL),
per_user AS (
    SELECT step_a, step_b, count(*) AS n, max(mean_d) AS overall, sum(d - mean_d) AS s,
           count_if(is_near_a) AS n_near_a, count_if(is_near_b) AS n_near_b
    FROM paired GROUP BY step_a, step_b, user_id),
steps AS (SELECT a::INTEGER AS step_a, b::INTEGER AS step_b FROM range(1, 10) x(a), range(1, 10) y(b) WHERE a < b)
SELECT steps.*, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_users, max(overall) AS gain,
       sqrt(sum(s * s) * n_users / nullif(n_users - 1, 0)) / n_rows AS gain_se,
       CASE WHEN gain - 1.96 * gain_se > 1e-9 THEN 'better'
            WHEN -gain - 1.96 * gain_se > 1e-9 THEN 'worse' ELSE 'undecided' END AS verdict,
       sum(n_near_a) / n_rows AS within_star_a, sum(n_near_b) / n_rows AS within_star_b
FROM steps LEFT JOIN per_user USING (step_a, step_b) GROUP BY steps.step_a, steps.step_b"""
