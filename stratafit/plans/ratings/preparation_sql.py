"""DuckDB reference queries that independently verify the data preparation jobs.

Constants ending in `_CTES` are lists of common table expressions reused by other queries.
"""

RATING_YEAR = """CASE WHEN rated_at BETWEEN 0 AND 253402300799
    THEN year(make_timestamp(rated_at * 1000000))::INTEGER END"""

MOVIE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"

VALID_CTES = "valid AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5)"


def features_sql(source: str) -> str:
    """Build a query that applies the cleaning filters to `source` and adds the feature columns."""
    return f"""
        SELECT r.*, coalesce(genres, '') AS genres, {RATING_YEAR} AS rating_year,
               {MOVIE_YEAR} AS movie_year, rating_year - movie_year AS age_at_rating
        FROM {source} r JOIN movies USING (movie_id)
        WHERE rating BETWEEN 0.5 AND 5 AND age_at_rating >= 0"""


def quantile_split_sql(source: str, salt: str) -> str:
    """Build a query that splits `source`, stratified by rating quantile, adding `stratum` and `held_out`."""
    return f"""
        WITH breaks AS (
            SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge
            FROM {source}),
        strata AS (
            SELECT *, greatest(1, (SELECT count(*) FROM breaks WHERE edge < rating))::INTEGER AS stratum
            FROM {source})
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('1:{salt}:' || row_id), row_id)
                  <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
        FROM strata"""


REPAIR_CTES = f"""{VALID_CTES},
outer_split AS MATERIALIZED ({quantile_split_sql("valid", "outer")}),
repaired AS (
    SELECT *, held_out AND NOT is_validation AS moved_back
    FROM (SELECT *, held_out AND movie_id IN (SELECT movie_id FROM outer_split WHERE NOT held_out)
                             AND user_id IN (SELECT user_id FROM outer_split WHERE NOT held_out)
                    AS is_validation
          FROM outer_split))"""

SET_CTES = f"""{REPAIR_CTES},
kept AS MATERIALIZED (SELECT * EXCLUDE (stratum, held_out) FROM ({features_sql("repaired")})),
development AS (SELECT * FROM kept WHERE NOT is_validation),
named AS (
    SELECT *, if(held_out, 'test', 'train') AS set_name
    FROM ({quantile_split_sql("development", "inner")})
    UNION ALL BY NAME
    SELECT *, 'validation' AS set_name FROM kept WHERE is_validation),
prepared AS MATERIALIZED (
    SELECT row_id, set_name, user_id, movie_id, rating, genres, rating_year, age_at_rating,
           rating_year - min(rating_year) OVER (PARTITION BY set_name, user_id) AS rater_age
    FROM named),
train AS (SELECT * FROM prepared WHERE set_name = 'train'),
test AS (SELECT * FROM prepared WHERE set_name = 'test')"""

RATINGS_WITH_MOVIES = """
SELECT r.*, title, genres, m.movie_id IS NOT NULL AS is_listed
FROM ratings r LEFT JOIN movies m USING (movie_id)"""

RATING_FEATURES = f"SELECT * EXCLUDE (rated_at) FROM ({features_sql('ratings')})"

RATING_CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT r.*, CASE WHEN rating IS NULL OR rating NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
                     WHEN m.movie_id IS NULL THEN 'unlisted_movie'
                     WHEN {MOVIE_YEAR} IS NULL THEN 'no_movie_year'
                     WHEN {RATING_YEAR} IS NULL THEN 'bad_time'
                     WHEN {RATING_YEAR} < {MOVIE_YEAR} THEN 'negative_age'
                     ELSE 'kept' END AS outcome
    FROM ratings r LEFT JOIN movies m USING (movie_id))
SELECT outcome, count(row_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM unnest(['bad_rating', 'unlisted_movie', 'no_movie_year', 'bad_time', 'negative_age', 'kept'])
     outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome"""

RATING_QUANTILE_SPLIT = f"""
WITH {VALID_CTES}
SELECT row_id, rating, stratum, held_out FROM ({quantile_split_sql("valid", "outer")})"""

RATING_HOLDOUT_REPAIR = f"""
WITH {REPAIR_CTES}
SELECT row_id, user_id, movie_id, if(is_validation, 'validation', 'development') AS set_name,
       moved_back
FROM repaired"""

RATING_SETS = f"WITH {SET_CTES} SELECT * FROM prepared"

RATER_TENURE = f"""
SELECT *, min(rating_year) OVER (PARTITION BY user_id) AS start_year,
       rating_year - start_year AS rater_age
FROM (SELECT row_id, user_id, {RATING_YEAR} AS rating_year FROM ratings)"""

RATER_TRUE_TENURE = f"""
WITH {SET_CTES},
starts AS (SELECT set_name, user_id, min(rating_year) AS start_year FROM prepared GROUP BY ALL)
SELECT row_id, p.set_name, p.user_id, rater_age, min(start_year) AS true_start_year,
       max(rating_year - start_year) AS true_rater_age
FROM prepared p JOIN starts s ON s.user_id = p.user_id AND s.set_name IN ('train', p.set_name)
WHERE p.set_name <> 'train'
GROUP BY ALL"""

COLD_START_REPORT = f"""
WITH {SET_CTES},
key_names AS (SELECT ['movie_id', 'user_id', 'age_at_rating', 'genres', 'rater_age'] AS names),
keyed AS (
    SELECT set_name, unnest((SELECT names FROM key_names)) AS key_name,
           unnest([movie_id::TEXT, user_id::TEXT, age_at_rating::TEXT, genres, rater_age::TEXT]) AS key
    FROM prepared),
judged AS (
    SELECT *, NOT bool_or(set_name = 'train') OVER (PARTITION BY key_name, key) AS is_unseen
    FROM keyed),
lines AS (
    SELECT unnest(['test', 'validation']) AS set_name, key_name
    FROM (SELECT unnest(names) AS key_name FROM key_names))
SELECT set_name, key_name, count(key) AS n_rows, count(*) FILTER (is_unseen) AS n_unseen_rows,
       count(DISTINCT key) FILTER (is_unseen) AS n_unseen_values
FROM lines LEFT JOIN judged USING (set_name, key_name)
GROUP BY ALL"""
