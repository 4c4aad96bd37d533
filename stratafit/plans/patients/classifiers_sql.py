"""DuckDB SQL reference implementation of the majority-class classifier, used to validate its output."""

from stratafit.plans.patients.preparation_sql import SPLIT_CTES

CLASSIFY_MODE = f"""
WITH {SPLIT_CTES},
majority AS (
    SELECT diagnosis AS prediction, count(*) / sum(count(*)) OVER () AS train_share
    FROM train GROUP BY diagnosis ORDER BY count(*) DESC, diagnosis LIMIT 1)
SELECT *, prediction = diagnosis AS is_correct
FROM (SELECT patient_id, diagnosis, (SELECT prediction FROM majority) AS prediction,
             (SELECT train_share FROM majority) AS train_share
      FROM test)"""
