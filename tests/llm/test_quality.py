"""Test quality scores by held-out accuracy and on synthetic preference pairs."""

from __future__ import annotations

import codecs
import math
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratafit.llm import quality
from stratafit.llm.inputs import read_corpus_table
from stratafit.llm.jobs import rate_quality
from stratafit.llm.quality import (
    BradleyTerryModel,
    preferences_from_labels,
    calibrate_score,
    strength_quantiles,
)
from stratafit.llm.texts import Words
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
    tokenize,
)
from tests.support import assert_same_rows, sample_dir, sample_table


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    labels = sample_table("labels", "sf0.01").to_pandas()
    docs = sample_table("documents", "sf0.01")
    scored = rate_quality(spark, sample_dir("sf0.01")).toArrow()
    held_out = scored.to_pandas().merge(labels).query("held_out")
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(docs.select(["doc_id", "text"]), tmp_path / "documents.parquet")
    assert_same_rows(rate_quality(spark, tmp_path), scored)


def reference_features(text: str) -> list[float]:
    def sqrt_frequencies(classes: list[int], n_classes: int) -> list[float]:
        counts = Counter(classes)
        return [
            math.sqrt(counts[class_id] / max(len(classes), 1))
            for class_id in range(n_classes)
        ]

    words = tokenize(text)
    trigrams = [
        tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    return [
        *sqrt_frequencies([quality._CLASS_BY_BYTE[byte] for byte in text.encode()], 39),
        *(
            value / 4
            for value in sqrt_frequencies(
                (Words.of(pa.array([text])).hashes >> 56).tolist(), 256
            )
        ),
        *sqrt_frequencies([min(len(word.encode()), 12) - 1 for word in words], 12),
        sum(a == b for a, b in pairwise(words)) / max(len(words), 1),
        *(
            (len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1)
            for ngrams in (words, trigrams)
        ),
        *(len(words) < threshold for threshold in (4, 8, 16, 32, 64, 256, 1024)),
    ]


def test_weights_minimize_loss_and_job_matches_python_reference(spark):
    docs, labels = (
        read_corpus_table(spark, sample_dir(), name) for name in ("documents", "labels")
    )
    labels = labels.where("crc32(string(doc_id)) % 5 <> 0")
    preferences = preferences_from_labels(labels, "quality")
    weights = BradleyTerryModel.fit(docs, preferences).weights
    pairs = set(preferences.collect())
    features = {
        row.doc_id: np.array(reference_features(row.text)) for row in docs.collect()
    }
    gradient = sum(
        (diff := features[winner] - features[loser]) / (1 + math.exp(diff @ weights))
        for winner, loser in pairs
    )
    assert gradient == pytest.approx(
        len(pairs) / len(set().union(*pairs)) * weights, abs=1e-3
    )

    strengths = {
        doc_id: round(1024 * row @ weights) / 1024 for doc_id, row in features.items()
    }
    sorted_strengths = sorted(strengths.values())
    label_rows = labels.collect()
    thresholds = [
        sorted_strengths[int(level / 1000 * len(sorted_strengths))]
        for level in range(1000)
    ]
    n_correct = [
        sum((strengths[row.doc_id] >= threshold) == row.quality for row in label_rows)
        for threshold in thresholds
    ]
    best_thresholds = [
        threshold for threshold, n in zip(thresholds, n_correct) if n == max(n_correct)
    ]
    odds = {
        doc_id: 3
        / 7
        * math.exp(value - best_thresholds[len(best_thresholds) // 2] + 1 / 2048)
        for doc_id, value in strengths.items()
    }
    expected = [
        (i, zlib.crc32(str(i).encode()) % 5 == 0, o / (1 + o), int(o >= 3 / 7))
        for i, o in odds.items()
    ]
    assert_same_rows(rate_quality(spark, sample_dir()), expected)


def test_word_features_distinguish_prose_from_rot13(spark):
    # The second half of the corpus is deliberately corrupted with ROT13.
    texts = [
        text
        for text in sample_table("documents")["text"].to_pylist()
        if len(text) > 500
    ][:120]
    docs = documents(spark, texts + [codecs.encode(text, "rot13") for text in texts])
    model = BradleyTerryModel.fit(
        docs, spark.range(80).selectExpr("id AS winner", "id + 120 AS loser")
    )
    strengths = np.array(
        [row["strength"] for row in collect_sorted_by_id(model.transform(docs))]
    )
    assert (strengths[80:120] > strengths[200:]).mean() >= 0.9


def test_recovers_known_ranking_from_pairs_and_scores_edge_cases(spark):
    rng = Random(0)
    # Synthetic texts whose symbol noise increases with doc_id.
    noisy_texts = [
        " ".join(
            word + "#" * (i < noise) for i, word in enumerate(generate_words(rng, 60))
        )
        for noise in range(60)
    ]
    docs = documents(
        spark,
        [*noisy_texts, *EDGE_CASE_TEXTS, noisy_texts[0]],
        "strength",
        "features",
        "id",
    )
    pairs = [sorted(rng.sample(range(0, 60, 2), 2)) for _ in range(300)] + [
        (None, 1),
        (999, 1),
    ]
    model = BradleyTerryModel.fit(
        docs.union(docs),
        create_local_dataframe(spark, pairs, "winner long, loser long"),
        penalty=0.01,
    )
    strengths = [row["strength"] for row in collect_sorted_by_id(model.transform(docs))]
    assert np.corrcoef(np.argsort(strengths[1:60:2]), np.arange(30))[0, 1] < -0.95
    assert np.isfinite(strengths).all()
    assert (strengths[60], strengths[-1]) == (strengths[61], strengths[0])


def test_single_class_labels_produce_zero_weights(spark):
    labels = create_local_dataframe(
        spark, [(0, 1), (1, 1), (2, None), (None, 0)], "doc_id long, quality int"
    )
    model = BradleyTerryModel.fit(
        documents(spark, ["a", "b", "c"]), preferences_from_labels(labels, "quality")
    )
    assert not model.weights.any()


def test_quantile_threshold_drops_at_most_requested_fraction_and_keeps_ties(spark):
    scored = create_local_dataframe(
        spark,
        [(float(value),) for value in (1, 2, 3, 3, 3, 3, 7, 8, 9, 10)],
        "strength double",
    )
    assert strength_quantiles(scored, np.array([0, 0.1, 0.4, 0.6, 1])).tolist() == [
        1,
        2,
        3,
        7,
        10,
    ]
    assert scored.where(calibrate_score(3.0, 0.3) >= 0.3).count() == 8


def test_save_load_round_trip_preserves_weights(spark, tmp_path):
    BradleyTerryModel(np.array([0.1, -2.0])).save(OutputFolder(spark, tmp_path))
    assert BradleyTerryModel.load(OutputFolder(spark, tmp_path)).weights.tolist() == [
        0.1,
        -2.0,
    ]
