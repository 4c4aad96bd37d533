"""Bloom filtering to avoid shuffling wide rows for a join in which most of them have no match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import unique_column_name

# Maximum number of 64-bit words in the filter, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, on: Sequence[Column | str], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `on` columns may match a row of `keys`, and rows that definitely do not match.

    Both sides must have the same types. Each key sets one bit based on its hash, so the false positive
    rate grows with the number of keys.
    """
    word_col, bits_col = (
        unique_column_name(stem, df.columns) for stem in ("word", "marks")
    )

    def get_word_and_mask(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        one = F.lit(1).cast("long")
        mask = F.call_function("shiftleft", one, key_hash.bitwiseAND(63).cast("int"))
        return (
            F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS)).alias(
                word_col
            ),
            mask,
        )

    (key_word, key_mask), (row_word, row_mask) = get_word_and_mask(
        keys.columns
    ), get_word_and_mask(on)
    bitmap = keys.groupBy(key_word).agg(F.bit_or(key_mask).alias(bits_col))
    joined_df = df.select("*", row_word).join(F.broadcast(bitmap), word_col, "left")
    may_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(row_mask) != 0
    return joined_df.filter(may_match).drop(word_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(word_col, bits_col)
