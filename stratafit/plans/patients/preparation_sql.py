"""DuckDB reference queries used to independently verify the patient preparation results.

Constants ending in `_CTES` hold common table expressions that other queries build on.
"""

from stratafit.sources.tables import MEASUREMENTS

CLASSES = "['Hernia', 'Normal', 'Spondylolisthesis']"


def format_per_measurement(template: str, separator: str) -> str:
    """Format `template` with each measurement column name and join the results with `separator`."""
    return separator.join(template.format(name) for name in MEASUREMENTS)


CLEAN_CTES = f"""clean AS (
    SELECT * FROM patients
    WHERE {format_per_measurement("isfinite({0})", " AND ")}
      AND degree_spondylolisthesis < 400 AND diagnosis IN {CLASSES})"""

SPLIT_CTES = f"""{CLEAN_CTES},
split AS MATERIALIZED (
    SELECT *, if(row_number() OVER (PARTITION BY diagnosis ORDER BY md5('1:test:' || patient_id))
                 <= (count(*) OVER (PARTITION BY diagnosis) + 9) // 10, 'test', 'train') AS set_name
    FROM clean),
train AS (SELECT * FROM split WHERE set_name = 'train'),
test AS (SELECT * FROM split WHERE set_name = 'test')"""

PATIENT_CLEANING = f"""
WITH {CLEAN_CTES} SELECT *, list_position({CLASSES}, diagnosis) AS class_code FROM clean"""

PATIENT_SPLIT = f"WITH {SPLIT_CTES} SELECT patient_id, diagnosis, set_name FROM split"

PATIENT_BOOTSTRAP = f"""
WITH {SPLIT_CTES},
slots AS (
    SELECT *, unnest(range(1, 26))::INTEGER AS resample
    FROM (SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS j, count(*) OVER () AS n
          FROM train)),
picks AS (
    SELECT resample, 1 + ('0x' || md5('1:boot:' || resample || ':' || j)[:15])::BIGINT % n AS j,
           count(*) AS times
    FROM slots GROUP BY 1, 2)
SELECT resample, patient_id, coalesce(times, 0)::INTEGER AS weight, times IS NULL AS out_of_bag
FROM slots LEFT JOIN picks USING (resample, j)"""

_IMPUTE_MEAN_TEMPLATE = (
    "if(isfinite({0}), {0}, avg({0}) FILTER (isfinite({0})) OVER ()) AS {0}"
)

PATIENT_MEAN_IMPUTATION = f"""
SELECT patient_id, {format_per_measurement(_IMPUTE_MEAN_TEMPLATE, ", ")},
       {format_per_measurement("if(isfinite(patients.{0}), 0, 1)", " + ")} AS n_missing
FROM patients"""
