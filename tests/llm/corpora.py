"""Small synthetic corpora and pure Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from stratafit.session import create_local_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\0", "١٢٣ … 😀", "a" * 70_000]


def documents(spark: SparkSession, texts, *extra_columns: str) -> DataFrame:
    """Create a multi-partition DataFrame of texts with zero-based IDs and the given extra columns."""
    df = create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by `key`."""
    return df.toArrow().sort_by(key).to_pylist()


def generate_words(
    rng: Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words of 2 to 9 characters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + n_deleted] = generate_words(rng, n_inserted)
    return words


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingle_set(text: str | None) -> frozenset:
    """Return the distinct five-word shingles of `text`."""
    words = tokenize(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_duplicate_groups(texts: list[str | None], threshold: float) -> list[tuple]:
    """Return each text's ID, shingle count, connected component and keep flag, using all-pairs Jaccard similarity."""
    shingles, components, min_similarity = (
        list(map(shingle_set, texts)),
        list(range(len(texts))),
        Fraction(str(threshold)),
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and components[a] != components[b]
            and overlap
            >= min_similarity * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(components)
    ]


def closest_stretch(pattern: list, text: list) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, using dynamic programming."""
    column = list(range(len(pattern) + 1))
    min_distance = len(pattern)
    for symbol in text:
        previous_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous_column[i] + (pattern_symbol != symbol),
                    previous_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
