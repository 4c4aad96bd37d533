"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

The model predicts the probability of a word's slot given its context; words that share a slot split
it in proportion to their add-one smoothed corpus counts. The weights therefore have a fixed size,
while the counts cover the whole vocabulary and remain a DataFrame. A fixed-size table of frequent
words is broadcast and only the remaining words are joined, which keeps hot keys out of the shuffle.

Training uses synchronous gradient ascent. Documents are assigned to steps by hash. In each step, all
tasks compute partial gradient counts with the same weights, and Spark sums them. The model
therefore depends only on the input rows, not on their partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import counts_to_offsets
from stratafit.llm.arrays import pack_lists, pack_struct, row_sums
from stratafit.llm.maximum_entropy import (
    N_DEDICATED_SLOTS,
    WIDTH,
    FactoredSoftmax,
    Tokens,
    hash_to_shared_slots,
)
from stratafit.llm.sparse import SparseBroadcast, tree_sum_counts
from stratafit.llm.texts import (
    iter_blocks,
    make_blockwise_udf,
    limit_arrow_batch_size,
    text_or_empty,
)
from stratafit.operators.joins import lookup_join
from stratafit.session import create_local_dataframe
from stratafit.storage.scratch import materialize, materialized
from stratafit.storage.tables import OutputFolder

FREQUENT_BITS = 20
TOKENS_PER_COUNT = 2**22
TOKENS_PER_TASK = 2**25
# The number of steps and the batch size both grow with the square root of the corpus size, within these step limits.
MIN_STEPS, MAX_STEPS = 4, 256
TOKENS_PER_SQUARED_STEP = 2**20

_PARTIAL = "n_tokens long, n_known long, log_counts double, log_slots double, others array<long>"


@dataclass(frozen=True)
class FrequentWordTable:
    """Hash table indexed by a key's top bits. Each bucket stores the key, count and slot of its most frequent word."""

    keys: np.ndarray
    counts: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> FrequentWordTable:
        """Build the table from all word counts. Ties within a bucket only affect which word falls back to the join."""
        buckets = counts.groupBy(F.shiftrightunsigned("word", 64 - FREQUENT_BITS))
        top_per_bucket = (
            buckets.agg(F.expr("max_by(word, n) AS word"), F.expr("max(n) AS n"))
            .select("word", "n")
            .toArrow()
        )
        top_overall = (
            counts.orderBy(F.desc("n"), "word").limit(N_DEDICATED_SLOTS).toArrow()
        )
        table = cls(
            *(
                np.zeros(2**FREQUENT_BITS, dtype)
                for dtype in (np.uint64, np.int64, np.int16)
            )
        )
        for words in (top_per_bucket, top_overall):
            keys = words["word"].to_numpy().view(np.uint64)
            buckets, ranks = np.unique(_bucket_indices(keys), return_index=True)
            table.keys[buckets], table.counts[buckets] = (
                keys[ranks],
                words["n"].to_numpy()[ranks],
            )
            table.slots[buckets] = (
                ranks if words is top_overall else hash_to_shared_slots(keys[ranks])
            )
        return table

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot and count. The count is 0 for words not in the table."""
        buckets = _bucket_indices(keys)
        is_present = self.keys[buckets] == keys
        return (
            np.where(is_present, self.slots[buckets], hash_to_shared_slots(keys)),
            self.counts[buckets] * is_present,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Training token counts (`word`, `n`) and the fixed-size model state that is broadcast to tasks.

    Texts are split on ASCII whitespace, with A-Z lowercased, and one end token is appended. Tokens
    are identified by hash. A null text is treated as empty and contains only the end token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: SparseBroadcast
    softmax: FactoredSoftmax

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        hash_bits: int = 17,
    ) -> LanguageModel:
        """Fit 2^`hash_bits` rows of weights on all tokens, without truncating or deduplicating documents.

        IDs may be null or duplicated; they are only used to spread duplicate texts across steps.
        Empty input produces a model that is uniform over slots.
        """
        spark = docs.sparkSession
        text = text_or_empty(text_col)
        texts = docs.select(text.alias("text"), F.xxhash64(id_col, text).alias("seed"))
        limit_arrow_batch_size(spark)
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "word long, n long"
        )
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_tokens, n_distinct = _sizes(counts)
        frequent = SparseBroadcast(spark, FrequentWordTable.of(counts))

        softmax = FactoredSoftmax(
            np.zeros((2**hash_bits, WIDTH), np.float32),
            _compute_slot_masses(counts, frequent),
        )
        optimizer_state = np.zeros_like(softmax.weights)
        n_steps = min(
            max(math.ceil(math.sqrt(n_tokens / TOKENS_PER_SQUARED_STEP)), MIN_STEPS),
            MAX_STEPS,
        )
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_tokens / n_steps / TOKENS_PER_TASK),
        )
        with materialized(
            texts.selectExpr("*", f"int(pmod(seed, {n_steps})) AS step"), ["step"]
        ) as texts_by_step:
            for step in range(n_steps):
                gradient = _compute_gradient_counts(
                    texts_by_step.filter(f"step = {step}"), n_tasks, frequent, softmax
                )
                softmax = softmax.ascend(gradient, optimizer_state)
        return cls(counts, n_tokens, n_distinct, frequent, softmax)

    def score(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
    ) -> DataFrame:
        """Return the `keep` columns, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

        `score` is the log10 probability of the whole text under the model, and `base_score` under add-one
        smoothed unigram frequencies. `n_known` counts the tokens seen in training. Identical texts get
        identical scores, and empty input returns no rows. The `keep` columns may contain nulls or
        duplicates; any that shares a name with a result column is overwritten.
        """
        spark = docs.sparkSession
        frequent = self.frequent
        softmax = SparseBroadcast(spark, self.softmax)
        score_udf = make_blockwise_udf(
            spark,
            lambda texts: _compute_partial_scores(texts, frequent.value, softmax.value),
            _PARTIAL,
        )
        rows = docs.select(
            F.struct(*keep).alias("kept"),
            score_udf(text_or_empty(text_col)).alias("sums"),
        )
        rows = materialize(
            rows.select("kept", "sums.*", F.monotonically_increasing_id().alias("row"))
        )
        softmax.destroy()
        joined = lookup_join(
            rows.selectExpr("row", "explode(others) AS word"),
            self.counts,
            "word",
            "inner",
        )
        rare_sums = joined.groupBy("row").agg(
            F.expr("count(*) AS more_known"), F.expr("sum(log10(n + 1)) AS more_logs")
        )
        log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
        results = {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0)),
            "base_score": log_counts
            - F.col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1),
            "score": log_counts + F.col("log_slots"),
        }
        columns = {name: F.col("kept")[name] for name in keep} | results
        return rows.join(rare_sums, "row", "left").select(
            *(column.alias(name) for name, column in columns.items())
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the `word_counts` and `softmax` tables."""
        folder.write("word_counts", self.counts)
        arrays = [(self.softmax.weights.tobytes(), self.softmax.masses)]
        folder.write(
            "softmax",
            create_local_dataframe(
                folder.spark, arrays, "weights binary, masses array<double>"
            ),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> LanguageModel:
        """Load a saved model."""
        counts, (weights, masses) = (
            folder.read("word_counts"),
            folder.read("softmax").first(),
        )
        softmax = FactoredSoftmax(
            np.frombuffer(weights, np.float32).reshape(-1, WIDTH), np.array(masses)
        )
        return cls(
            counts,
            *_sizes(counts),
            SparseBroadcast(folder.spark, FrequentWordTable.of(counts)),
            softmax,
        )


def _sizes(counts: DataFrame) -> tuple[int, int]:
    return tuple(counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first())


def _bucket_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> 64 - FREQUENT_BITS).view(np.int64)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer).view(np.int64), return_counts=True)),
            ["word", "n"],
        )

    buffer = []
    for texts in (texts for batch in batches for texts in iter_blocks(batch["text"])):
        buffer.append(Tokens.of(texts).keys)
        if sum(map(len, buffer)) >= TOKENS_PER_COUNT:
            yield count_keys(buffer)
            buffer = []
    if buffer:
        yield count_keys(buffer)


def _compute_slot_masses(counts: DataFrame, frequent: SparseBroadcast) -> np.ndarray:
    """Sum the add-one smoothed word counts per slot, adding one more for an out-of-vocabulary word."""

    def sum_by_slot(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        masses = np.zeros(WIDTH * WIDTH, np.int64)
        for batch in batches:
            np.add.at(
                masses,
                table.look_up(batch["word"].to_numpy().view(np.uint64))[0],
                batch["n"].to_numpy() + 1,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(masses), "mass": masses[masses > 0]}
        )

    totals = (
        counts.mapInArrow(sum_by_slot, "slot long, mass long")
        .groupBy("slot")
        .agg(F.expr("sum(mass) mass"))
        .toArrow()
    )
    return 1.0 + np.bincount(
        totals["slot"].to_numpy(), totals["mass"].to_numpy(), WIDTH * WIDTH
    )


def _compute_gradient_counts(
    texts: DataFrame, n_tasks: int, frequent: SparseBroadcast, softmax: FactoredSoftmax
) -> np.ndarray:
    """For each weight, count how often its outcome is observed in the texts and how often the model samples it."""
    softmax_bc = SparseBroadcast(texts.sparkSession, softmax)
    size = 2 * softmax.weights.size

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            for block in iter_blocks(batch["text"]):
                tokens, (block_seeds, seeds) = Tokens.of(block), np.split(
                    seeds, [len(block)]
                )
                softmax_bc.value.count_choices(
                    tokens, frequent.value.look_up(tokens.keys)[0], block_seeds, counts
                )
        return counts

    try:
        return tree_sum_counts(
            texts.select("text", "seed"), n_tasks, count_partition, size
        )
    finally:
        softmax_bc.destroy()


def _compute_partial_scores(
    texts: pa.Array, frequent: FrequentWordTable, softmax: FactoredSoftmax
) -> pa.Array:
    """Return each text's map-side partial sums and the words whose counts must still be joined."""
    tokens = Tokens.of(texts)
    slots, counts = frequent.look_up(tokens.keys)
    log_prob_per_mass = (
        softmax.log10_probabilities(tokens, slots) - np.log10(softmax.masses)[slots]
    )
    n_tokens = np.diff(tokens.bounds)
    n_known = row_sums(counts > 0, tokens.bounds)
    return pack_struct(
        n_tokens=n_tokens,
        n_known=n_known,
        log_counts=row_sums(np.log10(counts + 1), tokens.bounds),
        log_slots=row_sums(log_prob_per_mass, tokens.bounds),
        others=pack_lists(
            tokens.keys[counts == 0].view(np.int64),
            counts_to_offsets(n_tokens - n_known),
        ),
    )
