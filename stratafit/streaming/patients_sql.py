"""DuckDB reference query for validating the output of the provider opinion stream."""

from stratafit.plans.patients.readers_sql import PAIR_CTES, agreement_sql

STREAM_MONTHLY_AGREEMENT = f"""
WITH {PAIR_CTES},
dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(read_at)))::DATE AS month_start
    FROM pairs WHERE read_at IS NOT NULL)
SELECT * FROM ({agreement_sql("dated", "month_start")})"""
