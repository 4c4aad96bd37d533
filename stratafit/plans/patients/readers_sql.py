"""DuckDB reference queries used to verify the provider agreement metrics."""

from stratafit.plans.patients.preparation_sql import CLASSES

PAIR_CTES = f"""pairs AS (
    SELECT reader_id, read_at, opinion, diagnosis
    FROM (SELECT DISTINCT * FROM patient_readings) JOIN patients USING (patient_id)
    WHERE opinion IN {CLASSES} AND diagnosis IN {CLASSES})"""


def agreement_sql(source: str, key: str) -> str:
    """Build a query for the pair count, accuracy and Cohen's kappa, grouped by `key`."""
    return f"""
        WITH said AS (SELECT {key}, opinion AS diagnosis, count(*) AS n_said FROM {source} GROUP BY ALL),
        shares AS (
            SELECT {key}, count(*) AS n, avg((opinion = diagnosis)::INTEGER) AS accuracy,
                   coalesce(sum(n_said), 0) / (n * n) AS by_chance
            FROM {source} LEFT JOIN said USING ({key}, diagnosis) GROUP BY {key})
        SELECT {key}, n, accuracy, (accuracy - by_chance) / nullif(1 - by_chance, 0) AS kappa
        FROM shares"""


READER_CONFUSION_MATRIX = f"""
WITH {PAIR_CTES},
cells AS (
    SELECT *, unnest({CLASSES}) AS diagnosis
    FROM (SELECT *, unnest({CLASSES}) AS opinion FROM (SELECT DISTINCT reader_id FROM pairs)))
SELECT cells.*, count(pairs.reader_id) AS n
FROM cells LEFT JOIN pairs USING (reader_id, opinion, diagnosis)
GROUP BY ALL"""

READER_ACCURACY_KAPPA = (
    f"WITH {PAIR_CTES} SELECT * FROM ({agreement_sql('pairs', 'reader_id')})"
)

READING_CLASS_ERRORS = f"""
WITH {PAIR_CTES}
SELECT class_name, count(*) FILTER (opinion = diagnosis) AS n_correct,
       count(*) FILTER (diagnosis <> class_name) AS n_false_positive,
       count(*) FILTER (opinion <> class_name) AS n_missed,
       n_correct / nullif(n_correct + n_missed, 0) AS sensitivity,
       n_correct / nullif(n_correct + n_false_positive, 0) AS predictive_value
FROM unnest({CLASSES}) classes(class_name) LEFT JOIN pairs ON class_name IN (opinion, diagnosis)
GROUP BY class_name"""
