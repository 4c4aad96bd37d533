"""MinHash signatures of word shingles, and the sequential Bayesian test that compares them.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from stratafit.llm.arrays import (
    mix,
    random_odd_multipliers,
    pack_bytes,
    pack_lists,
    pack_struct,
    unique_per_row,
    row_sums,
    unpack_bytes,
)
from stratafit.llm.banding import LshBanding
from stratafit.llm.texts import Words
from stratafit.llm.tiles import PairFilter, Pairs

HASHES_PER_BATCH = 32
SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"


@dataclass(frozen=True)
class ShingleSimilarity:
    """Tests whether the word shingle sets of two texts have a Jaccard similarity of at least `threshold`.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than `shingle_words` words forms one shingle. There are no false positives.
    For a pair exactly at the threshold, LSH banding and pruning each have a false negative rate of at
    most `miss_probability`; the rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_batches: int = 8
    miss_probability: float = 1e-6

    @cached_property
    def banding(self) -> LshBanding:
        """LSH banding parameters that satisfy `miss_probability` for pairs at the threshold."""
        return LshBanding.guaranteeing(
            self.threshold, self.miss_probability, self.n_batches * HASHES_PER_BATCH
        )

    @cached_property
    def required_matches(self) -> list[int]:
        """Minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned.

        With a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior, whose mass above the threshold t equals the Binomial(n + 1, t) CDF at m. For a pair
        exactly at the threshold, the probability of m or fewer matches is at most 1 / (1 - t) times
        that mass. The miss probability is split evenly across batches.
        """
        required, t = [], self.threshold
        for n in range(
            HASHES_PER_BATCH, (self.n_batches + 1) * HASHES_PER_BATCH, HASHES_PER_BATCH
        ):
            posterior = np.cumsum(
                [math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            )
            required.append(
                int(
                    np.searchsorted(
                        posterior, self.miss_probability * (1 - t) / self.n_batches
                    )
                )
            )
        return required

    def sketch(self, texts: pa.Array, with_shingles: bool = False) -> pa.Array:
        """Compute each text's distinct shingle count, 128-bit set digest and signature (one byte per MinHash)."""
        shingles, offsets = unique_per_row(
            *Words.of(texts).shingles(self.shingle_words)
        )
        sizes = np.diff(offsets)
        rows = np.arange(len(offsets))
        non_empty = np.flatnonzero(sizes)
        keys = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        multiplier, *permutations = random_odd_multipliers(
            1, self.n_batches * HASHES_PER_BATCH + 1
        ).astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(keys * permutation, starts)
                for permutation in permutations
            ],
            axis=1,
        )
        signatures = np.zeros((len(texts), len(permutations)), np.uint8)
        signatures[non_empty] = (minhashes * multiplier) >> 24
        return pack_struct(
            n_shingles=sizes,
            digest=_compute_digests(shingles, offsets),
            signature=pack_bytes(signatures.ravel(), len(permutations) * rows),
            **({"shingles": pack_bytes(shingles, offsets)} if with_shingles else {}),
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's `digest` (the same as in `sketch`) and a list of its distinct `shingles`."""
        shingles, offsets = unique_per_row(
            *Words.of(texts).shingles(self.shingle_words)
        )
        return pack_struct(
            digest=_compute_digests(shingles, offsets),
            shingles=pack_lists(shingles.view(np.int64), offsets),
        )

    def pruning(self, members: pa.RecordBatch) -> PairFilter:
        """Build a pair filter that compares `signature` values batch by batch and prunes unlikely pairs early."""
        signatures, _ = unpack_bytes(members["signature"])
        batches = (
            signatures.reshape(-1, self.n_batches, HASHES_PER_BATCH)
            .swapaxes(0, 1)
            .copy()
        )

        def prune_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
            matches = np.zeros(len(left), np.int32)
            for batch, required in zip(batches, self.required_matches):
                is_equal = batch.take(left, axis=0) == batch.take(right, axis=0)
                matches += np.bitwise_count(np.packbits(is_equal).view(np.uint32))
                is_candidate = matches >= required
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
            return left, right

        return prune_pairs

    def verification(self, members: pa.RecordBatch) -> PairFilter:
        """Build a pair filter that prunes by signature, then checks exact Jaccard similarity on the full `shingles`."""
        data, offsets = unpack_bytes(members["shingles"])
        sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        prune_pairs = self.pruning(members)
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def is_similar(first: np.ndarray, second: np.ndarray) -> bool:
            n_shared = len(np.intersect1d(first, second, assume_unique=True))
            return denominator * n_shared >= numerator * (
                len(first) + len(second) - n_shared
            )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
            left, right = prune_pairs(left, right)
            is_match = np.array(
                [
                    is_similar(sets[a], sets[b])
                    for a, b in zip(left.tolist(), right.tolist())
                ],
                bool,
            )
            return left[is_match], right[is_match]

        return verify_pairs


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sums = np.stack(
        [row_sums(shingles, offsets), row_sums(mix(shingles), offsets)], axis=1
    )
    return pack_bytes(sums.ravel(), 2 * np.arange(len(offsets)))
