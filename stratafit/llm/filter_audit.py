"""Audit filter interactions by counting the rows each filter removes under every possible ordering.

A row's outcome under any ordering is determined by the bitmask of the filters it fails. Each mask maps
to one packed integer with a counter for each outcome of each step, so a single addition updates all
counters. Spark counts rows per group (`part`) and mask, which reduces even the largest group to a few
dozen rows. A task then sums the packed integers, weighted by row count, and unpacks the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted

MAX_FILTERS = 6
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")

_COUNTER_DTYPE = np.dtype("<i8")


class PackedCounters:
    """Counters packed into a single integer, with one 64-bit field per ordering, step and outcome."""

    def __init__(self, n_filters: int):
        self.orders = np.array(list(permutations(range(n_filters))))

    def pack(self, mask: int) -> int:
        """Pack the outcomes of one row, given the bitmask of the filters it fails."""
        fails = (mask >> self.orders & 1).astype(bool)
        n_failed = fails.cumsum(axis=1)
        removed = fails & (n_failed == 1)
        removal_counts = np.bincount(
            self.orders[removed], minlength=self.orders.shape[1]
        )
        outcomes = [
            n_failed == 0,
            removed,
            fails & ~removed,
            mask == 1 << self.orders,
            removal_counts[self.orders],
        ]
        return int.from_bytes(
            np.stack(outcomes).astype(_COUNTER_DTYPE).tobytes(), "little"
        )

    def add_up(self, packed_counts: Iterable[tuple[int, int]]) -> dict[str, np.ndarray]:
        """Aggregate (packed outcomes, row count) pairs into totals for each outcome, by ordering and step."""
        total = n_rows = 0
        for packed, n in packed_counts:
            total, n_rows = total + n * packed, n_rows + n
        # A row adds at most the number of orderings to a field, so below this bound no field carries into the next.
        if n_rows * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(f"The counts of {n_rows} rows do not fit 64 bits.")
        fields = np.frombuffer(
            total.to_bytes(
                len(OUTCOMES) * self.orders.size * _COUNTER_DTYPE.itemsize, "little"
            ),
            _COUNTER_DTYPE,
        )
        return dict(zip(OUTCOMES, fields.reshape(len(OUTCOMES), -1)))


def audit_filter_orders(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_col: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group (`part`), `filter_order` and `step`, with these row counts, including zeros:

    - `kept` and `removed`: rows remaining after the step, and rows removed by it;
    - `redundant`: rows that fail the step's filter but were removed earlier;
    - `unique_fails`: rows that fail only this filter;
    - one column per name in `loss_conditions`: removed rows that meet that condition;
    - `shapley`: the filter's `removed` count, summed over all orderings.

    `failure_conditions` maps each filter's letter to the condition under which a row fails it. Null
    conditions are treated as false, and a null `group_col` as the empty string. Duplicate rows are each
    counted, other columns are ignored, and empty input gives empty output.
    """
    filter_codes = list(failure_conditions)
    loss_conditions = loss_conditions or {}
    if not 1 <= len(filter_codes) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filter_codes)}."
        )
    counters = PackedCounters(len(filter_codes))
    loss_names = list(loss_conditions)
    count_names = [*OUTCOMES[:-1], *loss_names, OUTCOMES[-1]]

    def build_report(mask_counts: pa.Table) -> pa.Table:
        packed = list(map(counters.pack, mask_counts["mask"].to_pylist()))
        counts, *loss_counts = (
            counters.add_up(zip(packed, n)) for n in zip(*mask_counts["n"].to_pylist())
        )
        counts |= {
            name: outcomes["removed"] for name, outcomes in zip(loss_names, loss_counts)
        }
        key_columns = {
            "part": pa.repeat(mask_counts["part"][0], counters.orders.size),
            "filter_order": np.repeat(
                ["".join(order) for order in permutations(filter_codes)],
                len(filter_codes),
            ),
            "step": np.tile(
                np.arange(1, len(filter_codes) + 1, dtype=np.int32),
                len(counters.orders),
            ),
        }
        return pa.table(key_columns | {name: counts[name] for name in count_names})

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failure_conditions.values())
    )
    by_mask = df.groupBy(
        F.coalesce(group_col.cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
    )
    mask_counts = by_mask.agg(
        F.array(F.count("*"), *map(F.count_if, loss_conditions.values())).alias("n")
    )
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{quoted(name)} long" for name in count_names
    )
    return mask_counts.groupBy("part").applyInArrow(build_report, schema)
