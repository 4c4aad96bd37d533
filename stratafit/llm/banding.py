"""LSH banding parameter selection for MinHash signatures."""

from __future__ import annotations

import math
from typing import NamedTuple


class LshBanding(NamedTuple):
    """LSH banding parameters. Two sets collide if their signatures match on every hash in at least one band."""

    n_bands: int
    band_size: int

    @classmethod
    def guaranteeing(
        cls, similarity: float, max_miss_probability: float, n_hashes: int
    ) -> LshBanding:
        """Return the most selective banding within the false negative limit at the given Jaccard similarity."""
        for band_size in range(n_hashes, 0, -1):
            match_prob = similarity**band_size
            if (1 - match_prob) ** (n_hashes // band_size) <= max_miss_probability:
                min_bands = (
                    math.log(max_miss_probability) / math.log1p(-match_prob)
                    if match_prob < 1
                    else 1
                )
                return cls(math.ceil(min_bands), band_size)
        raise ValueError(
            f"{n_hashes} hashes cannot find a similarity of {similarity:.3g} that reliably."
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity do not collide in any band."""
        return (1 - similarity**self.band_size) ** self.n_bands
