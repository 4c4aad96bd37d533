"""Top-k unseen items per user, based on a global item ranking.

To avoid a cross join of users and items, each user's seen items are encoded by rank in a bitmap of
64-bit words. The first k unset bits identify the top unseen items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted
from stratafit.operators.joins import estimate_key_frequencies, lookup_join
from stratafit.storage.scratch import materialize

_RANK_BITMASK_SQL = "shiftleft(1L, int((rank - 1) & 63))"


def get_top_k_unseen(
    seen_df: DataFrame,
    ranking_df: DataFrame,
    user_column: str,
    item_column: str,
    k: int,
) -> DataFrame:
    """Return up to `k` top-ranked unseen items for each user in `seen_df`, as the user, `place` and `rank`.

    `ranking_df` must give every item in `seen_df` a consecutive `rank` starting at 1. A broadcast join
    with the top 64 items resolves nearly all users. Only the remaining users are joined to the full ranking.
    """
    seen_df, ranking_df, n_items = (
        seen_df.select(user_column, item_column),
        ranking_df.select(item_column, "rank"),
        ranking_df.count(),
    )
    users_df = materialize(
        seen_df.join(F.broadcast(ranking_df.filter("rank <= 64")), item_column, "left")
        .groupBy(user_column)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("0L AS word_no"),
            F.expr(f"coalesce(bit_or({_RANK_BITMASK_SQL}), 0) AS word"),
        )
    )
    has_enough_unseen = f"64 - bit_count(word) >= {k}"
    fast_path_df = _unset_bit_ranks(users_df.filter(has_enough_unseen), user_column, k)

    # A user who has seen n items has at least k unseen items among the first n + k ranks.
    bounds_df = materialize(
        users_df.filter(f"NOT ({has_enough_unseen})").selectExpr(
            quoted(user_column),
            f"(least(n + {k}, {n_items}) - 1) div 64 AS last_word_no",
        )
    )
    remaining_df = lookup_join(
        seen_df, bounds_df, user_column, "inner", counts=users_df
    )
    ranked_df = lookup_join(
        remaining_df,
        ranking_df,
        item_column,
        counts=estimate_key_frequencies(seen_df, [item_column]),
    )
    row_number = F.row_number().over(Window.partitionBy(user_column).orderBy("rank"))
    slow_path_df = _unset_bit_ranks(
        _words(ranked_df, bounds_df, user_column), user_column, k
    ).withColumn("place", row_number)
    return fast_path_df.union(slow_path_df.filter(f"place <= {k}")).filter(
        f"rank <= {n_items}"
    )


def _words(ranked_df: DataFrame, bounds_df: DataFrame, user_column: str) -> DataFrame:
    """Build each user's bitmap words up to `last_word_no`, including all-zero words."""
    bits_df = ranked_df.selectExpr(
        "*", "(rank - 1) div 64 AS word_no", f"{_RANK_BITMASK_SQL} AS word"
    )
    zero_words_df = bounds_df.selectExpr(
        quoted(user_column),
        "explode(sequence(0, last_word_no)) AS word_no",
        "0L AS word",
    )
    in_range_df = bits_df.filter("word_no <= last_word_no").select(
        zero_words_df.columns
    )
    return (
        in_range_df.union(zero_words_df)
        .groupBy(user_column, "word_no")
        .agg(F.expr("bit_or(word) AS word"))
    )


def _unset_bit_ranks(words_df: DataFrame, user_column: str, k: int) -> DataFrame:
    """Return the `rank` of each word's first `k` unset bits, with `place` numbering them from 1 within the word."""
    unset_bits_sql = (
        f"slice(filter(sequence(0, 63), bit -> getbit(word, bit) = 0), 1, {k})"
    )
    bits_df = words_df.selectExpr("*", f"posexplode({unset_bits_sql}) AS (i, bit)")
    return bits_df.selectExpr(
        quoted(user_column), "i + 1 AS place", "word_no * 64 + bit + 1 AS rank"
    )
