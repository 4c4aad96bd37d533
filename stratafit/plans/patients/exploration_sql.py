"""DuckDB reference queries used to verify the patient profiling results."""

from stratafit.plans.patients.preparation_sql import (
    CLASSES,
    SPLIT_CTES,
    format_per_measurement,
)
from stratafit.sources.tables import MEASUREMENTS

_MEASUREMENT_NAMES_SQL = str(list(MEASUREMENTS))
_COLUMN_TYPES = {
    "patient_id": "bigint",
    **dict.fromkeys(MEASUREMENTS, "double"),
    "diagnosis": "string",
}


def _unpivot_sql(source: str) -> str:
    return f"""(
        SELECT *, unnest({_MEASUREMENT_NAMES_SQL}) AS variable, unnest([1, 2, 3, 4, 5, 6]) AS axis_no,
               unnest([{format_per_measurement("{0}", ", ")}]) AS measured
        FROM {source})"""


FENCE_CTES = f"""
staged AS (
    SELECT *, 'raw' AS stage FROM patients
    UNION ALL
    SELECT *, 'filtered' FROM patients WHERE degree_spondylolisthesis < 400),
finite AS (SELECT * FROM {_unpivot_sql("staged")} WHERE isfinite(measured)),
boxes AS (
    SELECT stage, variable, quantile_cont(measured, 0.25) AS q1, median(measured) AS median,
           quantile_cont(measured, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM finite GROUP BY stage, variable),
fenced AS (
    SELECT *, measured BETWEEN low AND high AS is_inside FROM finite JOIN boxes USING (stage, variable))"""

RANGE_CTES = f"""{SPLIT_CTES},
ranged AS (
    SELECT *, min(measured) OVER (PARTITION BY variable) AS low,
           max(measured) OVER (PARTITION BY variable) AS high
    FROM {_unpivot_sql("train")})"""

DIAGNOSIS_LEVELS = """
SELECT diagnosis, row_number() OVER (ORDER BY diagnosis) AS level_code, count(*) AS n,
       n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, diagnosis) AS place
FROM patients WHERE diagnosis IS NOT NULL GROUP BY diagnosis"""

PATIENT_LONG_FORM = (
    f"SELECT patient_id, variable, diagnosis, measured FROM {_unpivot_sql('patients')}"
)

PATIENT_STRUCTURE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
               count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct
        FROM patients"""
    for column_no, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

PATIENT_SUMMARY = f"""
WITH {SPLIT_CTES}
SELECT variable, count(measured) AS n, min(measured) AS minimum, quantile_cont(measured, 0.25) AS q1,
       median(measured) AS median, avg(measured) AS mean, quantile_cont(measured, 0.75) AS q3,
       max(measured) AS maximum
FROM unnest({_MEASUREMENT_NAMES_SQL}) variables(variable) LEFT JOIN {_unpivot_sql("train")} USING (variable)
GROUP BY variable"""

PATIENT_BOXPLOTS = f"""
WITH {FENCE_CTES}
SELECT stage, variable, count(measured) AS n, q1, median, q3,
       min(measured) FILTER (is_inside) AS whisker_low,
       max(measured) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS n_outliers
FROM (SELECT unnest(['raw', 'filtered']) AS stage, * FROM unnest({_MEASUREMENT_NAMES_SQL}) variables(variable))
LEFT JOIN fenced USING (stage, variable)
GROUP BY ALL"""

PATIENT_OUTLIER_POINTS = f"""
WITH {FENCE_CTES}
SELECT patient_id, variable, diagnosis, measured, if(measured < low, 'low', 'high') AS side,
       if(measured < low, low, high) AS fence
FROM fenced WHERE stage = 'raw' AND NOT is_inside"""

PATIENT_SCATTER_CELLS = f"""
WITH {RANGE_CTES},
binned AS (
    SELECT *, if(high = low, 0, least(19, floor(20 * (measured - low) / (high - low))))::INTEGER AS bin
    FROM ranged WHERE axis_no <= 5)
SELECT x.variable AS x_variable, y.variable AS y_variable, x.bin AS x_bin, y.bin AS y_bin,
       x.diagnosis, count(*) AS n
FROM binned x JOIN binned y ON x.patient_id = y.patient_id AND x.axis_no < y.axis_no
GROUP BY ALL"""

PATIENT_CORRELATIONS = f"""
WITH {RANGE_CTES}
SELECT x.diagnosis, x.variable AS x_variable, y.variable AS y_variable, count(*) AS n,
       nullif(corr(x.measured, y.measured), 'NaN') AS correlation
FROM ranged x JOIN ranged y ON x.patient_id = y.patient_id AND x.axis_no < y.axis_no
GROUP BY ALL"""

PATIENT_PARALLEL_COORDINATES = f"""
WITH {RANGE_CTES}
SELECT patient_id, variable, axis_no, diagnosis, (measured - low) / nullif(high - low, 0) AS scaled
FROM ranged"""

MEASUREMENT_CLASS_SEPARATION = f"""
WITH {SPLIT_CTES},
cases AS (
    SELECT unnest({_MEASUREMENT_NAMES_SQL}) AS variable, class_a, class_b
    FROM unnest({CLASSES}) a(class_a), unnest({CLASSES}) b(class_b) WHERE class_a < class_b),
ranked AS (
    SELECT variable, class_a, class_b, measured, diagnosis = class_a AS is_a,
           rank() OVER so_far + count(*) OVER so_far AS twice_rank,
           count_if(is_a) OVER everyone AS size_a, count_if(NOT is_a) OVER everyone AS size_b,
           abs(count_if(is_a) OVER so_far * size_b - count_if(NOT is_a) OVER so_far * size_a) AS gap
    FROM {_unpivot_sql("train")} JOIN cases USING (variable) WHERE diagnosis IN (class_a, class_b)
    WINDOW everyone AS (PARTITION BY variable, class_a, class_b),
           so_far AS (PARTITION BY variable, class_a, class_b ORDER BY measured))
SELECT variable, class_a, class_b, coalesce(max(size_a), 0)::BIGINT AS n_a, coalesce(max(size_b), 0)::BIGINT AS n_b,
       (sum(twice_rank) FILTER (is_a) - n_a * (n_a + 1)) / nullif(2 * n_a * n_b, 0) AS auc,
       max(gap) / nullif(n_a * n_b, 0) AS max_gap,
       if(n_a * n_b > 0, first(measured ORDER BY gap DESC, measured), NULL) AS cut_value
FROM cases LEFT JOIN ranked USING (variable, class_a, class_b) GROUP BY variable, class_a, class_b"""
