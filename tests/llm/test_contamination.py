"""Test decontamination against a reference edit distance implementation, using synthetic benchmark items."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stratafit.llm.contamination import Decontaminator
from stratafit.llm.edit_hashing import embed, substring_edit_distance
from stratafit.llm.jobs import find_contamination
from stratafit.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    closest_stretch,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import sample_dir, sample_table

SYMBOLS = st.integers(0, 3)


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=80))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == closest_stretch(pattern, text)


def test_embeddings_realign_after_insertion():
    symbols = np.random.default_rng(0).integers(1, 2**64, 61, np.uint64)
    embeddings = embed(np.stack([symbols[:60], np.delete(symbols, 5)]), range(200))
    assert (embeddings[..., 0] == embeddings[..., 1]).mean() > 0.7


def test_job_flags_documents_containing_benchmark_items(spark):
    items = sample_table("benchmark", "sf0.01").to_pylist()
    texts = sample_table("documents", "sf0.01").sort_by("doc_id")["text"].to_pylist()
    expected = [
        [item["item_id"] for item in items if item["text"].lower() in text]
        for text in map(str.lower, texts)
    ]
    rows = collect_sorted_by_id(find_contamination(spark, sample_dir("sf0.01")))
    assert any(expected)
    assert [(row["contaminated"], row["item_ids"]) for row in rows] == [
        (bool(ids), ids) for ids in expected
    ]


def test_meets_recall_target_at_edit_limit_without_false_positives(spark):
    rng = Random(0)
    items = [generate_words(rng, size) for size in (*range(5, 70, 2), 100, 137, 210)]
    cases = [
        (item_id, extra_edits)
        for item_id in range(len(items))
        for extra_edits in (0,) * 10 + (1, 3)
    ]
    edited_items = [
        apply_random_edits(rng, items[item_id], len(items[item_id]) // 5 + extra_edits)
        for item_id, extra_edits in cases
    ]
    texts = [
        [
            *generate_words(rng, rng.randrange(3)),
            *edited_item,
            *generate_words(rng, rng.randrange(3)),
        ]
        for edited_item in edited_items
    ]
    docs = documents(spark, map(" ".join, texts))
    rows = collect_sorted_by_id(
        Decontaminator(bytes_per_pass=4000).flag(
            docs, benchmark(spark, enumerate(map(" ".join, items)))
        )
    )

    actual = {
        (row["doc_id"], match["item_id"], match["edits"])
        for row in rows
        for match in row["matches"]
    }
    distances = [
        (doc_id, item_id, closest_stretch(items[item_id], texts[doc_id]))
        for doc_id, (item_id, _) in enumerate(cases)
    ]
    expected = {match for match in distances if match[2] <= len(items[match[1]]) // 5}
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 350


@pytest.mark.parametrize("bytes_per_pass", [50, 1000], ids=["three passes", "one pass"])
def test_handles_edge_cases_text_normalization_and_cjk(
    spark, without_broadcast, bytes_per_pass
):
    decontaminator = Decontaminator(bytes_per_pass=bytes_per_pass)
    question = "Which river flows through the Élysée quarter?"
    cjk_question = "哪条河流经过这座古老的城市"
    items = benchmark(
        spark,
        [
            (1, question),
            (1, question),
            (2, question),
            (None, cjk_question),
            (3, None),
            (4, "x"),
        ],
    )
    question_variant = "WHICH river—flows through\nthe “élysée” quarter"
    texts = [
        *EDGE_CASE_TEXTS,
        "Which river flows through",
        "the Élysée quarter?",
        f"问：{cjk_question}？",
        question_variant,
        question_variant,
    ]
    docs = documents(
        spark,
        [*texts, "the river " * 300_000 + question],
        "matches",
        "item_id",
        "_salt",
        "_salts",
    )
    matched_ids = [
        [match["item_id"] for match in row["matches"]]
        for row in collect_sorted_by_id(decontaminator.flag(docs, items))
    ]
    assert matched_ids == [[4] if text == "x" else [] for text in texts[:9]] + [
        [None],
        [1, 2],
        [1, 2],
        [1, 2],
    ]
    assert collect_sorted_by_id(decontaminator.drop(docs, items)) == [
        row for row in collect_sorted_by_id(docs)[:9] if row["text"] != "x"
    ]
    assert (
        collect_sorted_by_id(decontaminator.drop(docs, items, min_item_words=2))
        == collect_sorted_by_id(docs)[:9]
    )
    assert decontaminator.drop(docs, items.limit(0)).count() == 13


def test_short_items_require_exact_match(spark):
    items = [
        "Who painted Guernica first?",
        "Name three rivers",
        "Define entropy",
        "Xylophone",
        "?!",
    ]
    texts = [f"Well... {item.upper()} And so on." for item in items] + items
    texts += [
        "Who painted Guernica last?",
        "Name three long rivers",
        "entropy define",
        "Xylophones",
    ]
    flagged_df = Decontaminator(max_edit_share=0.5).flag(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    exact_matches = [
        [{"item_id": item_id, "item_words": 4 - item_id, "edits": 0}]
        for item_id in range(4)
    ]
    assert [row["matches"] for row in collect_sorted_by_id(flagged_df)] == [
        *exact_matches,
        [],
    ] * 2 + [[]] * 4
