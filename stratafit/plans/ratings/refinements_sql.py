"""Row-level DuckDB reference queries that verify the refitted rating models."""

from stratafit.plans.ratings.comparison_sql import (
    IS_BEST_PENALTY,
    MOVIE_SUM_CTES,
    PENALTY_GRID,
    PREDICTION_CTES,
)

LAMBDA_SWEEP_MOVIE_USER = f"""
WITH {MOVIE_SUM_CTES},
after_movie AS (
    SELECT set_name, user_id, lambda_value, d - coalesce(s / (n + lambda_value), 0) AS rest
    FROM (SELECT *, {PENALTY_GRID} FROM centred) LEFT JOIN movie_sums USING (movie_id)),
by_user AS (
    SELECT user_id, lambda_value, sum(rest) / (count(*) + lambda_value) AS effect
    FROM after_movie WHERE set_name = 'train' GROUP BY user_id, lambda_value),
tried AS (
    SELECT lambda_value, rest - coalesce(effect, 0) AS error
    FROM after_movie LEFT JOIN by_user USING (user_id, lambda_value) WHERE set_name = 'test')
SELECT *, {IS_BEST_PENALTY}
FROM (SELECT lambda_value, sqrt(avg(error * error)) AS rmse
      FROM penalties LEFT JOIN tried USING (lambda_value) GROUP BY ALL)"""

TRUE_TENURE_COMPARISON = f"""
WITH {PREDICTION_CTES},
starts AS (SELECT user_id, min(rating_year) AS start_year FROM train GROUP BY ALL),
variants(set_name, start_year_from) AS (VALUES
    ('test', 'own_set'), ('test', 'with_train'), ('validation', 'own_set'), ('validation', 'with_train')),
aged AS (
    SELECT set_name, start_year_from, rating, p_age_genre,
           if(start_year_from = 'own_set', rater_age, greatest(rater_age, rating_year - start_year)) AS rater_age
    FROM variants LEFT JOIN predicted USING (set_name) LEFT JOIN starts USING (user_id)),
errors AS (SELECT *, rating - p_age_genre - b_tenure AS error FROM aged LEFT JOIN by_tenure USING (rater_age))
SELECT set_name, start_year_from, count(rating) AS n_rows, n_rows - count(error) AS n_missing,
       if(n_missing = 0, sqrt(avg(error * error)), NULL) AS rmse, sqrt(avg(error * error)) AS rmse_scored
FROM errors GROUP BY set_name, start_year_from"""


def _refit_sql(source: str, key: str, penalty: int = 0) -> str:
    """Build a subquery that refits the effect of `key` once; `rest` is the residual after all effects."""
    train_window = f"FILTER (set_name = 'train') OVER (PARTITION BY {key})"
    return f"""(
        SELECT * EXCLUDE (fresh) REPLACE (fresh AS b_{key}, rest + b_{key} - fresh AS rest)
        FROM (SELECT *, coalesce(sum(rest + b_{key}) {train_window} / (count(*) {train_window} + {penalty}), 0)
                        AS fresh
              FROM {source}))"""


_MOVIE_USER_REFIT_SQL = _refit_sql(
    _refit_sql("(SELECT * FROM fits WHERE round_no < 10)", "movie_id", 4), "user_id"
)

BACKFIT_FIVE_EFFECTS = f"""
WITH RECURSIVE fits AS (
    (WITH {MOVIE_SUM_CTES}
     SELECT 0 AS round_no, set_name, movie_id, user_id, age_at_rating, genres, rater_age, d AS rest,
            0e0 AS b_movie_id, 0e0 AS b_user_id, 0e0 AS b_age_at_rating, 0e0 AS b_genres,
            0e0 AS b_rater_age
     FROM centred)
    UNION ALL
    SELECT * REPLACE (round_no + 1 AS round_no)
    FROM {_refit_sql(_refit_sql(_refit_sql(_MOVIE_USER_REFIT_SQL, "age_at_rating"), "genres"), "rater_age")})
SELECT round_no, sqrt(avg(rest * rest) FILTER (set_name = 'train')) AS train_rmse,
       sqrt(avg(rest * rest) FILTER (set_name = 'test')) AS test_rmse
FROM (SELECT unnest(range(1, 11))::INTEGER AS round_no) LEFT JOIN fits USING (round_no)
GROUP BY round_no"""
