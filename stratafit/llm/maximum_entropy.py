"""NumPy kernels for training and scoring a hashed maximum-entropy language model on token batches.

Each word maps to one of WIDTH x WIDTH slots. The most frequent words get dedicated slots, grouped into
classes by frequency; the rest are hashed into shared slots, grouped by their last character. One softmax
predicts the class and a second predicts the slot within it. Each context feature hashes to one weight row.

The gradient of a weight is its observed count minus its expected count under the model. Expected
counts are estimated by sampling, so gradients are sparse and accumulate as integers, which makes
their sum independent of aggregation order.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies
for Training Large Scale Neural Network Language Models" (2011).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stratafit.functions.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix,
    concat_ranges,
)
from stratafit.llm.arrays import random_odd_multipliers
from stratafit.llm.texts import Words

WIDTH = 32
N_DEDICATED_SLOTS = WIDTH * WIDTH // 2
BATCH_TOKENS = 4096
N_DRAWS = 2
LEARNING_RATE = 0.4
# Each update is damped by PRIOR_COUNT plus DECAY_RATE times the weight's cumulative count from earlier steps.
PRIOR_COUNT = 3.0
DECAY_RATE = 0.1
# Weights are clipped to this magnitude when scoring, so the product over all features cannot overflow a float.
MAX_WEIGHT = 15

# Token lags for each context feature: the bigram, the trigram and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))

# Trailing characters that define the special word types, and the number of shared classes for each of the five types.
_ENDINGS = (".!?", ",;:", string.digits, string.punctuation)
_CLASSES_BY_ENDING = np.array([10, 2, 2, 1, 1])
_ENDING_BY_BYTE = np.array(
    [
        next((kind for kind, chars in enumerate(_ENDINGS, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint64,
)
_ENDING_MASK = np.uint64(7)
_END_OF_TEXT = np.uint64(0x5851F42D4C957F28)


class Tokens(NamedTuple):
    """Hashed tokens for a batch of texts, with an end token after each text. A key's low bits encode the ending."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Lowercase A-Z and tokenize on ASCII whitespace."""
        words = Words.of(texts)
        keys = words.hashes & ~_ENDING_MASK | _ENDING_BY_BYTE[words.last_bytes]
        return cls(
            np.insert(keys, words.bounds[1:], _END_OF_TEXT),
            words.bounds + np.arange(len(words.bounds)),
        )

    def features(self) -> np.ndarray:
        """Return the hash of each context feature for each token. Contexts do not cross text boundaries."""
        positions = concat_ranges(np.diff(self.bounds))
        multipliers = random_odd_multipliers(
            6, len(CONTEXTS), 1 + max(map(max, CONTEXTS))
        )
        lagged = {
            lag: np.where(positions >= lag, np.roll(self.keys, lag), 1)
            for lag in set().union(*CONTEXTS)
        }
        return np.stack(
            [
                sum(lagged[lag] * row[lag] for lag in lags)
                for lags, row in zip(CONTEXTS, multipliers)
            ]
        )


def hash_to_shared_slots(keys: np.ndarray) -> np.ndarray:
    """Return each word's shared slot, the fallback for words without a dedicated slot."""
    endings = (keys & _ENDING_MASK).view(np.int64)
    starts = N_DEDICATED_SLOTS + WIDTH * counts_to_offsets(_CLASSES_BY_ENDING)
    sizes = WIDTH * _CLASSES_BY_ENDING
    return starts[endings] + (
        (keys >> 8 & 0xFFFF).view(np.int64) * sizes[endings] >> 16
    )


@dataclass(frozen=True)
class FactoredSoftmax:
    """Class-factored softmax over hashed weight rows. The slot `masses` define the prior when weights are zero."""

    weights: np.ndarray
    masses: np.ndarray

    def log10_probabilities(self, tokens: Tokens, slots: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's slot, given its context."""
        log_probs = np.zeros(len(slots))
        for batch, _, odds, targets in self._decisions(tokens, slots):
            log_probs[batch] += np.log10(
                odds[np.arange(len(odds)), targets]
                / np.einsum("ij->i", odds).astype(np.float64)
            )
        return log_probs

    def count_choices(
        self, tokens: Tokens, slots: np.ndarray, seeds: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate each weight's (observed, sampled) counts into `counts` in place.

        Samples are taken at evenly spaced quantiles, determined by the token's position and its text's seed.
        """
        lengths = np.diff(tokens.bounds)
        flat_counts = counts.reshape(-1)
        one = counts.dtype.type(1)
        rng_states = (
            seeds.repeat(lengths)
            + concat_ranges(lengths).view(np.uint64) * GOLDEN_RATIO_64
        )
        offsets = np.arange(N_DRAWS, dtype=np.float32)[:, None]
        for batch, feature_rows, odds, targets in self._decisions(tokens, slots):
            rng_states[batch] = mix(rng_states[batch])
            quantiles = (
                (rng_states[batch] >> 40).astype(np.float32) / 2**24 + offsets
            ) / N_DRAWS
            columns = np.vstack(
                [2 * targets, 2 * _sample_categorical(odds, quantiles) + 1]
            )
            np.add.at(
                flat_counts, (2 * WIDTH * feature_rows[:, None] + columns).ravel(), one
            )

    def ascend(
        self, counts: np.ndarray, cumulative_counts: np.ndarray
    ) -> FactoredSoftmax:
        """Return the model after one gradient ascent step, updating `cumulative_counts` in place.

        As in iterative scaling, the gradient is divided by the logarithmic mean of the observed and expected counts.
        """
        counts = counts.reshape(*self.weights.shape, 2)
        observed = counts[..., 0].astype(np.float32)
        expected = counts[..., 1].astype(np.float32) / N_DRAWS
        damping = PRIOR_COUNT + DECAY_RATE * cumulative_counts
        cumulative_counts += (observed + expected) / 2
        return replace(
            self,
            weights=self.weights
            + LEARNING_RATE * np.log((observed + damping) / (expected + damping)),
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """Exponentiated weights. Multiplying these is much cheaper than exponentiating every sum of weights."""
        return np.exp(self.weights.clip(-MAX_WEIGHT, MAX_WEIGHT))

    def _decisions(
        self, tokens: Tokens, slots: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, ...]]:
        """Yield (batch, weight rows, unnormalized probabilities, targets) for the class and then the slot softmax."""
        n_rows = len(self.weights)
        by_class = self.masses.reshape(WIDTH, WIDTH)
        class_priors = (by_class.sum(axis=1) / by_class.sum()).astype(np.float32)
        slot_priors = (by_class / by_class.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        all_rows = (tokens.features() >> 32).view(np.int64) * n_rows >> 32
        for start in range(0, len(slots), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            class_rows, (classes, slot_offsets) = all_rows[:, batch], np.divmod(
                slots[batch], WIDTH
            )
            for feature_rows, odds, targets in (
                (class_rows, np.tile(class_priors, (len(classes), 1)), classes),
                (
                    (class_rows + classes + 1) & n_rows - 1,
                    slot_priors.take(classes, axis=0),
                    slot_offsets,
                ),
            ):
                for rows in feature_rows:
                    odds *= self._factors.take(rows, axis=0)
                yield batch, feature_rows, odds, targets


def _sample_categorical(odds: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Sample categories from each row of `odds` by inverting its CDF at `quantiles`, using a sum tree."""
    sums = [odds.ravel()]
    while len(sums[-1]) > len(odds):
        sums.append(sums[-1][::2] + sums[-1][1::2])
    remaining = quantiles * sums.pop()
    node = np.tile(np.arange(len(odds)), (len(quantiles), 1))
    while sums:
        node += node
        left = sums.pop().take(node)
        goes_right = remaining >= left
        remaining -= left * goes_right
        node += goes_right
    return node & WIDTH - 1
