"""Skew-tolerant joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import unique_column_name, quoted
from stratafit.session import estimate_size_bytes, get_shuffle_parallelism
from stratafit.storage.scratch import coalesce_side_table, materialize

# The fact table is treated as this many equal-sized buckets per task, and a key gets one salt value per
# bucket it fills. Hot keys fill more than one bucket, so the bucket count bounds the number of hot keys.
SALT_BUCKETS_PER_TASK = 8
MAX_SALT_BUCKETS = 100_000
KEY_SAMPLE_FRACTION = 0.01


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | None = None,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table on the given keys, which default to all shared columns.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise each hot key
    is salted across several tasks, and its lookup rows are replicated for every salt value.
    `how` is `left`, `inner`, `left_semi` or `left_anti`. `counts` optionally supplies the precomputed
    fact row count `n` per key; it only affects the salting, never the result.
    """
    if on is None:
        on = [name for name in fact_df.columns if name in lookup_df.columns]
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), keys, how)

    n_salts_col, salt_col = (
        unique_column_name(stem, [*fact_df.columns, *lookup_df.columns])
        for stem in ("salts", "salt")
    )
    hot_keys = F.broadcast(
        _find_hot_keys(
            estimate_key_frequencies(fact_df, keys) if counts is None else counts,
            keys,
            n_salts_col,
        )
    )
    # A retried task has the same partition id, so it assigns the same salt to every row.
    salted_df = fact_df.join(hot_keys, keys, "left").selectExpr(
        f"* EXCEPT ({n_salts_col})",
        f"coalesce(pmod(spark_partition_id(), {n_salts_col}), 0) AS {salt_col}",
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").selectExpr(
        f"* EXCEPT ({n_salts_col})",
        f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1)) AS {salt_col}",
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def with_salt(
    df: DataFrame, key: str, salt_col: str, counts: DataFrame | None = None
) -> DataFrame:
    """Add a salt column that splits each hot key's rows into even buckets and is 0 for all other keys."""
    n_salts_col = unique_column_name("salts", df.columns)
    hot_keys = F.broadcast(
        _find_hot_keys(
            estimate_key_frequencies(df, [key]) if counts is None else counts,
            [key],
            n_salts_col,
        )
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns))
    return (
        df.join(hot_keys, key, "left")
        .withColumn(salt_col, F.coalesce(F.pmod(row_hash, n_salts_col), F.lit(0)))
        .drop(n_salts_col)
    )


def repartition_with_salt(
    df: DataFrame, key: str, n_tasks: int, counts: DataFrame | None = None
) -> DataFrame:
    """Repartition by key, salting hot keys across several partitions, with enough tasks to use the cluster.

    Useful before an aggregation whose partial results are larger than its input rows.
    """
    salt_col = unique_column_name("salt", df.columns)
    n_tasks = max(n_tasks, get_shuffle_parallelism(df.sparkSession))
    return (
        with_salt(df, key, salt_col, counts)
        .repartition(n_tasks, key, salt_col)
        .drop(salt_col)
    )


def null_safe_anti_join(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `reference_df` on all shared columns, using null-safe equality.

    `reference_df` is usually much larger, so it is first filtered to the rows whose key hash appears in `df`.
    """
    shared_columns = [name for name in df.columns if name in reference_df.columns]
    key_col = unique_column_name("shared", df.columns)
    join_key = F.struct(*shared_columns).alias(key_col)
    key_hash = F.xxhash64(*shared_columns).alias("digest")
    hashes = materialize(df.select(key_hash).distinct())
    candidates = (
        lookup_join(reference_df.select(join_key, key_hash), hashes, how="left_semi")
        .select(key_col)
        .distinct()
    )
    return lookup_join(
        df.select("*", join_key), materialize(candidates), how="left_anti"
    ).drop(key_col)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of `df`, estimated from its source files, is within the broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_key_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate relative key frequencies `n` from a sample, accurately enough to identify hot keys."""
    sample_df = df.select(*keys).sample(KEY_SAMPLE_FRACTION, seed=0)
    return sample_df.groupBy(*keys).agg(F.expr("count(*) AS n"))


def estimate_frequencies_per_key(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute `estimate_key_frequencies` for each key column separately, in a single pass over `df`."""
    sample_df = df.select(*keys).sample(KEY_SAMPLE_FRACTION, seed=0)
    sample_df = materialize(sample_df) if len(keys) > 1 else sample_df
    return {key: sample_df.groupBy(key).agg(F.expr("count(*) AS n")) for key in keys}


def _find_hot_keys(
    counts: DataFrame, keys: Sequence[str], n_salts_col: str
) -> DataFrame:
    n_buckets = min(
        SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(counts.sparkSession),
        MAX_SALT_BUCKETS,
    )
    n_salts = F.ceil(F.col("n") / counts.agg(F.sum("n")).scalar() * n_buckets).cast(
        "int"
    )
    return materialize(
        coalesce_side_table(
            counts.select(*keys, n_salts.alias(n_salts_col)).filter(
                f"{n_salts_col} > 1"
            )
        )
    )
