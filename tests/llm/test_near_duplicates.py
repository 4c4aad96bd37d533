"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stratafit.llm import near_duplicates
from stratafit.llm.components import connected_components
from stratafit.llm.jobs import group_near_duplicates
from stratafit.llm.minhash import HASHES_PER_BATCH, ShingleSimilarity
from stratafit.llm.near_duplicates import NearDuplicateDetector
from stratafit.llm.tiles import connect_within_groups
from stratafit.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    find_duplicate_groups,
    apply_random_edits,
    generate_words,
    shingle_set,
)
from tests.support import assert_same_rows, sample_dir, sample_table


def test_job_matches_brute_force(spark):
    texts = sample_table("documents", "sf0.01").sort_by("doc_id")["text"].to_pylist()
    assert_same_rows(
        group_near_duplicates(spark, sample_dir("sf0.01")),
        find_duplicate_groups(texts, 0.85),
    )


def test_groups_exceeding_block_size_stay_connected(spark):
    rng = Random(0)
    base_doc = generate_words(rng, 150)
    chain_words = generate_words(rng, 204)
    long_doc = generate_words(rng, 60_000)
    variants = [apply_random_edits(rng, base_doc, rng.randrange(6)) for _ in range(150)]
    chain = [chain_words[start : start + 100] for start in range(0, 100, 5)]
    # The slices share 170 and 169 of the full document's 200 shingles: exactly at the threshold and just below it.
    boundary_cases = [
        full_doc := generate_words(rng, 204),
        full_doc[:174],
        full_doc[31:],
    ]
    texts = [
        " ".join(words)
        for words in (
            *variants,
            *chain,
            *boundary_cases,
            long_doc,
            apply_random_edits(rng, long_doc, 500),
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo",
        "É",
        "é",
        *["the same text again and again"] * 90,
    ]
    rng.shuffle(texts)
    docs = documents(spark, texts, "node", "group", "kept", "sketch", "component_id")
    actual = NearDuplicateDetector(ShingleSimilarity(0.85), block_size=8).components(
        docs
    )
    assert_same_rows(actual, find_duplicate_groups(texts, 0.85))


def test_pages_sharing_only_boilerplate_are_pruned_from_oversized_buckets(
    spark, monkeypatch
):
    max_group_sizes = []

    def connect_spy(members, matcher):
        max_group_sizes.append(
            max(n for _, n in members.groupBy("group").count().collect())
        )
        return connect_within_groups(members, matcher)

    monkeypatch.setattr(near_duplicates, "connect_within_groups", connect_spy)
    rng = Random(3)
    template = generate_words(rng, 174)
    # A page with the template's 170 shingles plus 30 unique ones matches the template exactly at the Jaccard threshold.
    pages = [
        template + generate_words(rng, n_unique) for n_unique in (0, 30, *[31] * 800)
    ]
    texts = [" ".join(words) for words in (*pages, pages[-1][:-1])]
    actual = NearDuplicateDetector(ShingleSimilarity(0.85), block_size=4).components(
        documents(spark, texts)
    )
    assert_same_rows(actual, find_duplicate_groups(texts, 0.85))
    assert max_group_sizes[0] <= 4 * near_duplicates.BLOCKS_PER_CROWD


def test_drop_deduplicates_and_keeps_rows_with_null_id_or_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
        (5, "d"),
        (6, "d"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").selectExpr(
        "*", "7 AS count", "false AS kept"
    )
    expected = [(1, "a b"), (None, "a b"), (3, None), (4, None), (5, "c"), (5, "d")]
    assert_same_rows(
        NearDuplicateDetector().drop(docs), [(*row, 7, False) for row in expected]
    )


def test_connected_components_of_path_and_star_graphs_without_broadcast(
    spark, without_broadcast
):
    path = Random(1).sample(range(1, 41), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (50, 50)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert_same_rows(
        actual,
        [
            *((node, 1) for node in range(2, 41)),
            *((node, 100) for node in [*range(101, 400), 999]),
        ],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_banding_and_pruning_stay_within_miss_probability(threshold):
    similarity = ShingleSimilarity(threshold)
    n = HASHES_PER_BATCH
    batch_pmf = [
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        for m in range(n + 1)
    ]
    match_count_probs, prune_prob = np.ones(1), 0.0
    for min_matches in similarity.required_matches:
        match_count_probs = np.convolve(match_count_probs, batch_pmf)
        prune_prob, match_count_probs[:min_matches] = (
            prune_prob + match_count_probs[:min_matches].sum(),
            0,
        )
    assert (
        max(prune_prob, similarity.banding.miss_probability(threshold))
        <= similarity.miss_probability
    )


def test_signatures_estimate_jaccard_similarity_and_prune_dissimilar_pairs():
    rng = Random(2)
    similarity = ShingleSimilarity(0.85)
    texts = [
        " ".join(part)
        for words in (generate_words(rng, 154) for _ in range(200))
        for part in (words[:104], words[50:])
    ]
    sketches = pa.RecordBatch.from_struct_array(similarity.sketch(pa.array(texts)))
    signatures = np.array(
        [list(signature) for signature in sketches["signature"].to_pylist()]
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert len(shingle_set(texts[0]) & shingle_set(texts[1])) == 50
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (1 / 3, math.sqrt(2 / 9 / 256)), abs=0.008
    )
    assert (
        len(similarity.pruning(sketches)(np.arange(0, 400, 2), np.arange(1, 400, 2))[0])
        == 0
    )
