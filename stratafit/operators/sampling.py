"""Exact, deterministic holdout splits and bootstrap resamples.

Randomness comes from the MD5 hash of a seed, a salt and the row id rather than a random number
generator, so results are independent of row order, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import double, quoted, format_identifiers, text
from stratafit.operators.joins import (
    fits_broadcast,
    estimate_key_frequencies,
    lookup_join,
)
from stratafit.operators.parcels import coalesce_batches
from stratafit.operators.quantiles import exact_quantiles
from stratafit.operators.ranking import with_global_row_number
from stratafit.session import create_local_dataframe, get_shuffle_parallelism
from stratafit.storage.scratch import materialize

# Default holdout fraction, sampling seed and number of bootstrap resamples.
HOLDOUT_FRACTION = 0.1
SEED = 1
RESAMPLES = 25

MAX_STRATA = 100_000
BAND_DEVIATIONS = 6.0
PREFIX_DIGITS = 2
# Approximate number of counters per chunk of rows (one per row and resample), sized so an index fits in two bytes.
COUNTERS_PER_STRETCH = 2**16
# Approximate number of draws a task buffers before sorting them by chunk.
DRAWS_PER_PACKING = 2**21


def split_stratified(
    rows: DataFrame,
    stratum_column: str,
    id_column: str,
    salt: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    stratum_sizes: Mapping[Any, int] | None = None,
) -> DataFrame:
    """Add a `held_out` flag that is true for exactly ceil(n * fraction) of the n rows in each stratum.

    The rows with the lowest MD5('<seed>:<salt>:<id>') hashes are held out, with ties broken by
    ascending id. Rows with a null stratum are never held out. Only each stratum's cutoff hash is
    computed, so the rows themselves are neither sorted nor shuffled. Pass `stratum_sizes` to skip
    the scan that counts the rows per stratum.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The holdout fraction must be above 0 and at most 1, not {fraction}."
        )
    if stratum_sizes is None:
        stratum_sizes = _count_by_stratum(rows, stratum_column)
    return _HashSampler(rows, stratum_column, id_column, salt, seed).draw(
        stratum_sizes, fraction
    )


def split_by_quantiles(
    rows: DataFrame,
    target: str,
    id_column: str,
    salt: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `stratum` and `held_out` for a split that is stratified by a numeric target.

    Strata are numbered from 1 and bounded by the distinct values among the target's minimum,
    quartiles and maximum. Upper bounds are inclusive, as is the first stratum's lower bound. Rows
    without a finite target get a null stratum and are not held out.
    """
    stats = exact_quantiles(rows, [target])[target]
    inner_breaks = {
        value: cumulative_count
        for value, cumulative_count in zip(stats.quantiles, stats.n_up_to)
        if stats.n and stats.minimum < value < stats.maximum
    }
    rank_ranges = pairwise([0, *inner_breaks.values(), stats.n])
    stratum_sizes = {
        stratum: end - start
        for stratum, (start, end) in enumerate(rank_ranges, 1)
        if end > start
    }
    stratum_sql = " + ".join(
        [
            "1",
            *(
                f"int({quoted(target)} > {double(boundary)})"
                for boundary in inner_breaks
            ),
        ]
    )
    stratified_df = rows.withColumn(
        "stratum", F.when(is_finite(target), F.expr(stratum_sql))
    )
    return split_stratified(
        stratified_df, "stratum", id_column, salt, fraction, seed, stratum_sizes
    )


def with_hash_prefix(
    rows: DataFrame, id_column: str, salt: str, seed: int = SEED
) -> DataFrame:
    """Add a prefix of each row's sampling hash, for data that will be written and split later.

    A split with the same salt and seed detects the column and computes the full hash only for the
    few rows that cannot be assigned from the prefix alone.
    """
    prefix = F.expr(f"left({_lot(id_column, salt, seed)}, {PREFIX_DIGITS})")
    return rows.withColumn(_prefix_column(salt, seed), prefix)


def repair_holdout(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move holdout rows back to the training set if any of their key values is missing from it.

    Moved rows are flagged with `moved_back` and get `held_out` set to false. All rows are checked
    against the original training set. Only holdout-only key values, usually few, are joined back.
    """
    holdout_only_df = materialize(
        split_df.groupingSets([[key] for key in keys], *keys)
        .agg(F.expr("bool_and(held_out) AS is_stranded"))
        .where("is_stranded")
    )

    def reassign_to_train(rows: DataFrame) -> DataFrame:
        for key in keys:
            lookup_df = holdout_only_df.select(key, "is_stranded").dropna()
            rows = lookup_join(
                rows, lookup_df, key, counts=estimate_key_frequencies(split_df, [key])
            ).selectExpr(
                "* EXCEPT (moved_back, is_stranded)",
                "moved_back OR is_stranded IS NOT NULL AS moved_back",
            )
        return rows.withColumn(
            "held_out", F.expr("held_out AND NOT moved_back")
        ).select(*split_df.columns, "moved_back")

    initial_df = split_df.withColumn("moved_back", F.lit(False))
    if fits_broadcast(holdout_only_df):
        return reassign_to_train(initial_df)
    # The lookup is too large to broadcast, so keep the training rows out of the shuffle joins.
    return reassign_to_train(initial_df.where("held_out")).union(
        initial_df.where("NOT held_out")
    )


def bootstrap_weights(
    rows: DataFrame,
    order: Sequence[Column | str],
    times: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Add a `weights` array with the row's draw count in each of `times` bootstrap resamples of size n.

    Rows are indexed from 0 in the given order, and draw j of resample r selects the row whose
    index is the first 15 hex digits of MD5('<seed>:boot:<r>:<j>') modulo n. A row with weight 0 is
    out-of-bag for that resample. One array per row lets models share computation across resamples.

    There are `times` draws per row, but a task rarely sees duplicates to pre-aggregate. Draws are
    therefore packed by target chunk of consecutive rows, cogrouped with those rows and then counted.
    """
    numbered_df = with_global_row_number(rows, order, "_number")
    n = numbered_df.count()
    hash_sql = f"md5(concat_ws(':', {seed}, 'boot', resample, _number))"
    chunks = _BootstrapChunks(max(COUNTERS_PER_STRETCH // times, 1), times)
    draws_df = (
        rows.sparkSession.range(
            1, n + 1, numPartitions=get_shuffle_parallelism(rows.sparkSession)
        )
        .selectExpr("id AS _number", f"explode(sequence(1, {times})) AS resample")
        .selectExpr(
            f"pmod(bigint(conv(left({hash_sql}, 15), 16, 10)), {n}) * {times} + resample - 1 AS counter"
        )
        .mapInArrow(chunks.pack, "stretch bigint, counters binary")
    )
    chunked_df = numbered_df.selectExpr(
        f"(_number - 1) DIV {chunks.n_rows} AS stretch",
        f"(_number - 1) % {chunks.n_rows} AS place",
        f"struct({format_identifiers(rows.columns)}) AS row",
    )
    schema = StructType(
        [chunked_df.schema["row"], *StructType.fromDDL("weights array<bigint>")]
    )
    cogrouped = chunked_df.groupBy("stretch").cogroup(draws_df.groupBy("stretch"))
    arrow_schema = to_arrow_schema(schema)
    return cogrouped.applyInArrow(
        lambda chunk, draws: chunks.weigh(chunk, draws).cast(arrow_schema), schema
    ).select("row.*", "weights")


@dataclass(frozen=True)
class _BootstrapChunks:
    """Counts bootstrap draws in chunks of `n_rows` consecutive rows, with `times` counters per row (one per resample)."""

    n_rows: int
    times: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group a task's draws by chunk (`stretch`) and serialize their chunk-local indices as `counters`."""
        for draws in coalesce_batches(batches, DRAWS_PER_PACKING):
            chunk_ids, counter_indices = np.divmod(
                np.sort(draws["counter"].to_numpy()), self.n_rows * self.times
            )
            offsets = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            packed = [
                part.tobytes()
                for part in np.split(counter_indices.astype(self._counter), offsets[1:])
            ]
            yield pa.record_batch({"stretch": chunk_ids[offsets], "counters": packed})

    def weigh(self, rows: pa.Table, draws: pa.Table) -> pa.Table:
        """Count the draws for one chunk and return each `row` with its `weights`."""
        indices = np.frombuffer(b"".join(draws["counters"].to_pylist()), self._counter)
        counts = np.bincount(indices, minlength=self.n_rows * self.times).reshape(
            -1, self.times
        )[rows["place"].to_numpy()]
        weights = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * self.times, counts.ravel()
        )
        return pa.table({"row": rows["row"], "weights": weights})

    @property
    def _counter(self) -> np.dtype:
        return np.min_scalar_type(self.n_rows * self.times - 1)


def _count_by_stratum(rows: DataFrame, stratum_column: str) -> dict[Any, int]:
    stratum_sizes = (
        rows.dropna(subset=[stratum_column])
        .groupBy(stratum_column)
        .count()
        .take(MAX_STRATA + 1)
    )
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(
            f"{stratum_column} has over {MAX_STRATA} values; split by its quantiles instead."
        )
    return dict(stratum_sizes)


@dataclass(frozen=True)
class _HashSampler:
    """Hash-based stratified sampler for a single holdout split."""

    rows: DataFrame
    stratum: str
    id_column: str
    salt: str
    seed: int

    def draw(self, stratum_sizes: Mapping[Any, int], fraction: float) -> DataFrame:
        """Add `held_out`, true for rows at or below their stratum's (hash, id) cutoff."""
        cutoffs = self._last_winners(stratum_sizes, fraction, BAND_DEVIATIONS)
        joined_df = self._beside(
            cutoffs, f"_lot string, _id {dict(self.rows.dtypes)[self.id_column]}"
        )
        sort_key_sql = f"({self._lot_near('_lot', '_lot')}, {quoted(self.id_column)})"
        is_held_out = f"_lot IS NOT NULL AND {sort_key_sql} <= (_lot, _id)"
        return joined_df.selectExpr(
            *map(quoted, self.rows.columns), f"{is_held_out} AS held_out"
        )

    def _last_winners(
        self, stratum_sizes: Mapping[Any, int], fraction: float, n_stddevs: float
    ) -> list[Row]:
        """Return each stratum's cutoff: the stratum, hash and id of its last held-out row.

        Hashes are uniform, so the cutoff lies in a narrow band around `fraction`. Hashes below the
        band are just counted, and only the band is ranked: a few million rows out of a trillion.
        Strata whose cutoff falls outside the band are retried with a wider one.
        """
        if not stratum_sizes:
            return []
        bands = []
        for stratum, n in stratum_sizes.items():
            margin = n_stddevs * (math.sqrt(fraction * (1 - fraction) / n) + 1 / n)
            quota = math.ceil(n * Fraction(str(fraction)))
            bands.append(
                (
                    stratum,
                    quota,
                    _hash_threshold(fraction - margin),
                    _hash_threshold(fraction + margin),
                )
            )
        hashed_df = self._beside(
            bands, "_quota bigint, _low string, _high string"
        ).selectExpr(
            f"{quoted(self.stratum)} AS stratum",
            f"{self._lot_near('_low', '_high')} AS lot",
            f"{quoted(self.id_column)} AS id",
            *("_quota", "_low", "_high"),
        )
        cutoffs = (
            hashed_df.where("lot < _high")
            .groupBy(
                "stratum",
                "_quota",
                F.expr("CASE WHEN lot >= _low THEN (lot, id) END AS entry"),
            )
            .count()
            .withColumn(
                "n_up_to",
                F.sum("count").over(Window.partitionBy("stratum").orderBy("entry")),
            )
            .where(
                "entry IS NOT NULL AND n_up_to - count < _quota AND _quota <= n_up_to"
            )
            .select("stratum", "entry.*")
            .collect()
        )
        resolved_strata = {cutoff.stratum for cutoff in cutoffs}
        unresolved_sizes = {
            stratum: n
            for stratum, n in stratum_sizes.items()
            if stratum not in resolved_strata
        }
        if unresolved_sizes and n_stddevs > max(unresolved_sizes.values()):
            raise ValueError(
                f"The strata {list(unresolved_sizes)} have fewer rows than were counted."
            )
        return cutoffs + self._last_winners(unresolved_sizes, fraction, n_stddevs * 16)

    def _beside(self, stratum_values: Sequence[Sequence], columns: str) -> DataFrame:
        """Left-join per-stratum values onto the rows, broadcasting the lookup of at most `MAX_STRATA` strata."""
        schema = (
            f"{quoted(self.stratum)} {dict(self.rows.dtypes)[self.stratum]}, {columns}"
        )
        lookup_df = create_local_dataframe(
            self.rows.sparkSession, stratum_values, schema
        )
        return self.rows.join(F.broadcast(lookup_df), self.stratum, "left")

    def _lot_near(self, low: str, high: str) -> str:
        """Build SQL for a row's hash, using the stored prefix when that is enough to compare it with both bounds."""
        hash_sql = _lot(self.id_column, self.salt, self.seed)
        prefix = _prefix_column(self.salt, self.seed)
        if prefix not in self.rows.columns:
            return hash_sql
        return f"if({quoted(prefix)} BETWEEN left({low}, {PREFIX_DIGITS}) AND {high}, {hash_sql}, {quoted(prefix)})"


def _lot(id_column: str, salt: str, seed: int) -> str:
    return f"md5({text(f'{seed}:{salt}:')} || {quoted(id_column)})"


def _prefix_column(salt: str, seed: int) -> str:
    return f"lot_prefix_{salt}_{seed}"


def _hash_threshold(share: float) -> str:
    """Return the threshold below which the given fraction of all hex digests sorts."""
    return "g" if share >= 1 else f"{int(max(share, 0) * 16**13):013x}"
