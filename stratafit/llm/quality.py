"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a linear function of its text features, and the probability that one document
is preferred to another is the logistic function of their difference in strength. Strengths are only
defined up to an additive constant, so the quality threshold is set at a quantile of the corpus's strengths.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.llm.arrays import (
    offsets_to_row_indices,
    pack_lists,
    unique_per_row,
    row_sums,
    unpack_bytes,
)
from stratafit.llm.texts import Words, make_blockwise_udf, text_or_empty
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder

MAX_RATED_PER_LABEL = 10_000
MAX_PAIRS = 40_000
PAIRS_PER_DOCUMENT = 4
N_QUANTILES = 1000
# Strengths are clipped and rounded to bound the size of the histogram used to compute exact quantiles.
MAX_STRENGTH = 64
STEPS_PER_STRENGTH = 1024

# Character classes for byte counts. One additional class covers all non-ASCII bytes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    "".join(
        chr(code)
        for code in range(128)
        if not chr(code).isprintable() and chr(code) not in "\t\r\n"
    ),
    *string.punctuation,
)
_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_PAIRS_PER_BLOCK = 4096
_MAX_WORD_LENGTH = 12
# Word counts use feature hashing. The buckets are numerous and noisy, so they are scaled down for stronger regularisation.
_WORD_BUCKET_BITS = 8
_WORD_SCALE = 0.25
_LENGTH_THRESHOLDS = (4, 8, 16, 32, 64, 256, 1024)


def preferences_from_labels(
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    max_per_label: int = MAX_RATED_PER_LABEL,
) -> DataFrame:
    """Build (`winner`, `loser`) pairs by matching each document labelled 1 with a few labelled 0.

    At most `max_per_label` ids per label are sampled by hash. Rows with a null id or any other label
    are ignored, and duplicates are dropped. Returns no pairs if only one label is present.
    """
    labelled = labels.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("int").alias("label"),
    ).dropna()
    positives, negatives = (
        labelled.filter(F.col("label") == label)
        .distinct()
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_per_label)
        .toArrow()
        for label in (1, 0)
    )
    indices = np.arange(
        PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    shuffled = np.random.default_rng(0).permutation(indices)
    pairs = pa.table(
        {
            "winner": positives["id"].take(indices % len(positives)),
            "loser": negatives["id"].take(shuffled % len(negatives)),
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


@dataclass(frozen=True)
class BradleyTerryModel:
    """A linear Bradley-Terry model with one weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_pairs: int = MAX_PAIRS,
        penalty: float = 1.0,
    ) -> BradleyTerryModel:
        """Fit the weights by minimising the logistic loss on the feature differences of preference pairs.

        `preferences` has the id columns `winner` and `loser`. At most `max_pairs` distinct pairs are sampled
        by hash. Pairs with a null or unknown id are ignored, and documents are deduplicated by id.
        `penalty` is the L2 regularisation strength, relative to the mean loss scaled by the number of
        documents. If there are no pairs, all weights are zero.
        """
        spark = docs.sparkSession
        distinct_pairs = (
            preferences.selectExpr("bigint(winner) AS winner", "bigint(loser) AS loser")
            .dropna()
            .distinct()
        )
        sample = (
            distinct_pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser")
            .limit(max_pairs)
            .toArrow()
        )
        pairs = np.stack(
            [sample["winner"].to_numpy(), sample["loser"].to_numpy()], axis=1
        )
        sampled_ids = F.broadcast(
            spark.createDataFrame(pa.table({"id": np.unique(pairs)}))
        )
        texts = docs.select(
            F.col(id_col).cast("long").alias("id"),
            text_or_empty(text_col).alias("text"),
        )
        features_udf = make_blockwise_udf(spark, _extract_feature_lists, "array<float>")
        features_df = texts.join(sampled_ids, "id", "left_semi").select(
            "id", features_udf("text").alias("features")
        )
        features_by_id = (
            features_df.groupBy("id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("id")
        )

        ids = features_by_id["id"].to_numpy()
        features = (
            features_by_id["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _n_features())
        )
        winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
        l2_penalty = penalty * max(len(winners), 1) / max(len(ids), 1)
        return cls(_fit_logistic(features.astype(float), winners, losers, l2_penalty))

    def transform(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "strength"
    ) -> DataFrame:
        """Add each text's strength as `output_col`, replacing any existing column of that name.

        Texts are never truncated, and null is treated as an empty string. Identical texts get the same
        strength, duplicate rows are preserved, and empty input produces empty output.
        """

        def predict_strengths(texts: pa.Array) -> pa.Array:
            clipped = np.clip(
                (_extract_features(texts) * self.weights).sum(axis=1),
                -MAX_STRENGTH,
                MAX_STRENGTH,
            )
            return pa.array(np.round(clipped * STEPS_PER_STRENGTH) / STEPS_PER_STRENGTH)

        return docs.withColumn(
            output_col,
            make_blockwise_udf(docs.sparkSession, predict_strengths, "double")(
                text_or_empty(text_col)
            ),
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the weights to the single-row table `quality_weights`."""
        folder.write(
            "quality_weights",
            create_local_dataframe(
                folder.spark, [(self.weights,)], "weights array<double>"
            ),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> BradleyTerryModel:
        """Load a saved model."""
        return cls(np.array(folder.read("quality_weights").first().weights))


def strength_quantiles(scored: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Return exact quantiles of `strength` over all rows, or zeros for empty input.

    For each level, at most that fraction of rows is strictly below the returned value.
    """
    histogram = (
        scored.groupBy("strength").count().dropna().toArrow().sort_by("strength")
    )
    if not len(histogram):
        return np.zeros(len(levels))
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    indices = np.searchsorted(
        cumulative_counts, np.asarray(levels) * cumulative_counts[-1], "right"
    )
    return histogram["strength"].to_numpy()[
        np.minimum(indices, len(cumulative_counts) - 1)
    ]


def find_best_quantile(
    scored: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id"
) -> tuple[float, float]:
    """Return the quantile level and strength threshold that maximise accuracy over all labelled rows.

    Ties resolve to the middle of the best levels. If there are no labels, returns level 0, which rejects nothing.
    """
    levels = np.arange(N_QUANTILES) / N_QUANTILES
    thresholds = strength_quantiles(scored, levels)
    labelled = (
        labels.select(id_col, F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    by_strength = (
        scored.select(id_col, "strength").join(labelled, id_col).groupBy("strength")
    )
    by_strength = (
        by_strength.agg(F.expr("sum(1 - 2 * label) AS against"))
        .toArrow()
        .sort_by("strength")
    )
    if not len(by_strength):
        return 0.0, float(thresholds[0])
    gains = np.cumsum([0, *by_strength["against"].to_numpy()])[
        np.searchsorted(by_strength["strength"].to_numpy(), thresholds)
    ]
    best = np.flatnonzero(gains == gains.max())
    return float(levels[best[len(best) // 2]]), float(thresholds[best[len(best) // 2]])


def calibrate_score(threshold: float, score_at_threshold: float = 0.5) -> Column:
    """Map `strength` to a score in [0, 1] so that rows at or above `threshold` score at least `score_at_threshold`."""
    decision_boundary = threshold - 0.5 / STEPS_PER_STRENGTH
    return 1 / (
        1
        + F.exp(
            decision_boundary
            - F.col("strength")
            - math.log(score_at_threshold / (1 - score_at_threshold))
        )
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with all values in [0, 1].

    Features cover character class, hashed word and word length frequencies, repetition and text length.
    """
    data, byte_offsets = unpack_bytes(texts)
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_BY_BYTE), np.uint8)
    repeats_previous = np.zeros(len(words.hashes) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    buckets = (words.hashes >> 64 - _WORD_BUCKET_BITS).view(np.int64)
    return np.column_stack(
        [
            np.sqrt(
                _class_frequencies(classes, byte_offsets, len(_CHARACTER_CLASSES) + 1)
            ),
            _WORD_SCALE
            * np.sqrt(_class_frequencies(buckets, words.bounds, 2**_WORD_BUCKET_BITS)),
            np.sqrt(
                _class_frequencies(
                    np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
                    words.bounds,
                    _MAX_WORD_LENGTH,
                )
            ),
            row_sums(repeats_previous[:-1], words.bounds) / np.maximum(n_words, 1),
            _repetition_ratio(words.hashes, words.bounds),
            _repetition_ratio(*words.shingles(3)),
            *(n_words < threshold for threshold in _LENGTH_THRESHOLDS),
        ]
    )


def _n_features() -> int:
    return _extract_features(pa.array([""])).shape[1]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts).astype(np.float32)
    return pack_lists(features.ravel(), features.shape[1] * np.arange(len(texts) + 1))


def _class_frequencies(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + classes,
        minlength=len(sizes) * n_classes,
    )
    return counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]


def _repetition_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    return (sizes - np.diff(unique_per_row(values, offsets)[1])) / np.maximum(sizes, 1)


def _fit_logistic(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        strengths = features @ weights
        return (
            np.logaddexp(0, strengths[losers] - strengths[winners]).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        neg_gradient = -l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIRS_PER_BLOCK):
            block = slice(start, start + _PAIRS_PER_BLOCK)
            differences = features[winners[block]] - features[losers[block]]
            error_probs = np.exp(-np.logaddexp(0, differences @ weights))
            neg_gradient += differences.T @ error_probs
            differences *= np.sqrt(error_probs * (1 - error_probs))[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, neg_gradient)
        current_loss = loss(weights)
        if step @ neg_gradient <= 1e-10 * (1 + current_loss):
            return weights
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
