"""Test language model scores against a unigram reference and by held-out likelihood."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from stratafit.llm import language_model, sparse
from stratafit.llm.inputs import read_corpus_table
from stratafit.llm.jobs import score_fluency
from stratafit.llm.language_model import FrequentWordTable, LanguageModel
from stratafit.llm.maximum_entropy import WIDTH, Tokens
from stratafit.llm.sparse import SparseBroadcast
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
    tokenize,
)
from tests.support import assert_same_rows, sample_dir, sample_table, setting


def reference_scores(texts, train_texts) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    denominator = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 1) / denominator) for n in token_counts),
            )
        )
    return scores


def generate_skip_triples(rng: Random, matching: bool) -> str:
    """Generate word triples whose third word can only be predicted by a skip-gram feature."""
    pairs = [
        (first, first if matching else rng.randrange(8))
        for first in rng.choices(range(8), k=30)
    ]
    return " ".join(
        f"open{'abcdefgh'[a]} {generate_words(rng, 1)[0]} close{'abcdefgh'[b]}"
        for a, b in pairs
    )


TRAINING = [generate_skip_triples(Random(seed), matching=True) for seed in range(4000)]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(documents(spark, TRAINING))


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark,
):
    texts = sample_table("documents", "sf0.01").sort_by("doc_id")["text"].to_pylist()
    train_texts = [
        text
        for doc_id, text in enumerate(texts)
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = score_fluency(spark, sample_dir("sf0.01")).toArrow()
    assert_same_rows(
        actual.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        reference_scores(texts, train_texts),
    )
    assert set(actual["train_tokens"].to_pylist()) == {
        sum(len(tokenize(text)) + 1 for text in train_texts)
    }
    held_out = actual.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_fit_is_independent_of_partitioning_and_aggregation_tree(spark, monkeypatch):
    docs = read_corpus_table(spark, sample_dir(), "documents")
    single_partition_model, four_partition_model = (
        LanguageModel.fit(docs.repartition(n_partitions), hash_bits=12)
        for n_partitions in (1, 4)
    )
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 2000)
    monkeypatch.setattr(sparse, "FAN_IN", 3)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "512k"):
        many_partition_model = LanguageModel.fit(docs.repartition(32), hash_bits=12)
    assert single_partition_model.softmax.weights.any()
    assert np.array_equal(
        single_partition_model.softmax.weights, four_partition_model.softmax.weights
    )
    assert np.array_equal(
        single_partition_model.softmax.weights, many_partition_model.softmax.weights
    )
    assert_same_rows(
        many_partition_model.score(docs.repartition(32)),
        single_partition_model.score(docs),
    )


def test_small_corpus_keeps_broadcasts_small_and_releases_intermediate_weights(
    spark, monkeypatch
):
    file_sizes = {}
    original_broadcast = SparkContext.broadcast

    def broadcast_spy(context, value):
        broadcast = original_broadcast(context, value)
        file_sizes[broadcast._path] = os.path.getsize(broadcast._path)
        return broadcast

    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    docs = documents(spark, TRAINING[:50])
    assert len(LanguageModel.fit(docs).score(docs).collect()) == 50
    assert sum(file_sizes.values()) < 2**20
    assert sum(map(os.path.exists, file_sizes)) == 1


def test_scores_match_per_token_softmax_reference(spark, model):
    weights = model.softmax.weights.astype(float)
    masses = model.softmax.masses.reshape(WIDTH, WIDTH)
    counts = Counter(token for text in TRAINING for token in [*tokenize(text), None])
    frequent_words = FrequentWordTable.of(model.counts)

    def log10_probability(text: str) -> float:
        tokens, total = Tokens.of(pa.array([text])), 0.0
        slots = frequent_words.look_up(tokens.keys)[0]
        for word, slot, features in zip(
            [*tokenize(text), None], slots.tolist(), tokens.features().T.tolist()
        ):
            (class_id, offset), rows = divmod(slot, WIDTH), [
                feature * len(weights) >> 64 for feature in features
            ]
            class_scores = masses.sum(axis=1) * np.exp(
                sum(weights[row] for row in rows)
            )
            slot_scores = masses[class_id] * np.exp(
                sum(weights[(row + class_id + 1) % len(weights)] for row in rows)
            )
            p_word_given_slot = (counts[word] + 1) / masses[class_id, offset]
            total += math.log10(
                class_scores[class_id]
                / class_scores.sum()
                * slot_scores[offset]
                / slot_scores.sum()
                * p_word_given_slot
            )
        return total

    texts = [
        TRAINING[0],
        generate_skip_triples(Random(-1), matching=False),
        "",
        "Never seen, 42 times!",
    ]
    expected = [(doc_id, log10_probability(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        model.score(documents(spark, texts)).select("doc_id", "score"),
        expected,
        tolerance=1e-5,
    )


def test_learns_skip_gram_features(spark, model):
    texts = [
        generate_skip_triples(Random(-1 - seed), matching)
        for matching in (True, False)
        for seed in range(9000, 9010)
    ]
    gains = [
        row["score"] - row["base_score"]
        for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ]
    assert min(gains[:10]) > max(gains[10:]) + 5


def test_slot_probabilities_sum_to_one(model):
    tokens = Tokens.of(pa.array(["opena word"] * WIDTH**2))
    log_probs = model.softmax.log10_probabilities(tokens, np.arange(WIDTH**2).repeat(3))
    assert (10 ** log_probs.reshape(-1, 3)).sum(axis=0) == pytest.approx(1, abs=1e-5)


def test_edge_case_scores_match_for_broadcast_and_joined_counts(
    spark, model, without_broadcast
):
    texts = [*EDGE_CASE_TEXTS, "OPENA closea", "opena " * 300_000, *TRAINING[:3]]
    docs = documents(spark, texts, "score", "row", "word")
    frequent_words = FrequentWordTable.of(model.counts)
    join_only_model = replace(
        model,
        frequent=SparseBroadcast(
            spark, replace(frequent_words, counts=0 * frequent_words.counts)
        ),
    )
    scored = model.score(docs, keep=["doc_id", "row", "score"]).toArrow()
    assert_same_rows(
        scored.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        reference_scores(texts, TRAINING),
    )
    assert_same_rows(
        join_only_model.score(docs, keep=["doc_id", "row", "score"]), scored
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_model_fit_on_empty_input_scores_null_and_duplicate_ids(spark):
    docs = create_local_dataframe(
        spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    uniform_log_prob = -math.log10(WIDTH**2)
    expected = [(1, 3, 0, 0.0, 3 * uniform_log_prob)] * 2 + [
        (None, 1, 0, 0.0, uniform_log_prob)
    ]
    assert_same_rows(
        LanguageModel.fit(docs.limit(0), hash_bits=8).score(docs),
        expected,
        tolerance=1e-6,
    )


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, TRAINING[:5])
    model.save(OutputFolder(spark, tmp_path))
    assert_same_rows(
        LanguageModel.load(OutputFolder(spark, tmp_path)).score(docs), model.score(docs)
    )
