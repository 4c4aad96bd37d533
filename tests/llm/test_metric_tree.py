"""Test top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm import metric_tree
from stratafit.llm.jobs import search_embeddings
from stratafit.llm.metric_tree import MetricTree, MetricTreeIndex, bulk_load
from stratafit.session import create_local_dataframe
from tests.support import assert_same_rows, sample_table

VECTORS = st.lists(
    st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1), min_size=3, max_size=3
)


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        scores = {
            vec_id: score if -(2**63) <= score < 2**63 else None
            for vec_id, score in scores.items()
        }
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked, 1)
        ]
    return expected


def test_job_handles_ties_duplicates_and_invalid_vectors(spark, tmp_path):
    valid = {
        row["vec_id"]: row["embedding"]
        for row in sample_table("embeddings").to_pylist()
    }
    valid |= dict.fromkeys(range(1000, 1250), valid[0]) | {
        2000: [],
        2100: [0.0] * 64,
        2200: [3.0],
        -100: [-1.0] * 70,
    }
    valid |= {3400: [2.0**100], 3401: [2.0**100, 1.0], 3500: [-(2.0**40), 2.0**-10]}
    invalid = {
        3000: None,
        3100: [1.0, None],
        3200: [math.nan],
        3300: [math.inf],
        None: [1.0],
    }
    ids, vectors = zip(*valid.items(), *invalid.items(), (0, valid[0]))
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "score": ids,
            "id": ids,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    expected = brute_force_top_k(
        quantized, [vec_id for vec_id in quantized if vec_id % 100 == 0], 10
    )
    assert_same_rows(search_embeddings(spark, tmp_path), expected)


def test_searches_double_vectors_with_deep_trees_and_multiple_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(metric_tree, "QUERIES_PER_BLOCK", 16)
    vectors = dict(
        enumerate(np.random.default_rng(0).standard_t(3, size=(900, 3)).tolist())
    )
    df = create_local_dataframe(
        spark, vectors.items(), "vec_id long, embedding array<double>"
    )
    actual = MetricTreeIndex.build(df, page_size=4, shard_size=150).search(
        df.filter("vec_id < 60"), k=5
    )
    assert_same_rows(actual, brute_force_top_k(vectors, range(60), 5))


def test_large_magnitude_vectors_get_exact_scores(spark, tmp_path):
    vectors = pa.array([[1, 0], [3e6, 0], [0.5, 0.5], [0, 3e6]], pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": [0, 1, 2, 100], "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    first_query_rows = [(0, 1, 1, 3_000_000 * 2**20), (0, 2, 2, 2**19), (0, 3, 100, 0)]
    second_query_rows = [(100, 1, 2, 3_000_000 * 2**19), (100, 2, 0, 0), (100, 3, 1, 0)]
    assert_same_rows(
        search_embeddings(spark, tmp_path), first_query_rows + second_query_rows
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    ("kind", "large"), [("long", 2**62), ("double", 2**900)], ids=["longs", "doubles"]
)
def test_ranking_is_exact_beyond_double_precision(spark, kind, large):
    vectors = {i: [sign * large, i % 7] for i, sign in enumerate([1, -1] * 15)} | {
        30: [1, 1],
        31: [0, 0],
        32: [-1, 2],
    }
    typed_rows = [
        (i, vector if kind == "long" else list(map(float, vector)))
        for i, vector in vectors.items()
    ]
    df = create_local_dataframe(
        spark, typed_rows, f"vec_id long, embedding array<{kind}>"
    )
    index = MetricTreeIndex.build(df, whole_numbers=True, page_size=2, shard_size=6)
    assert_same_rows(index.search(df, k=3), brute_force_top_k(vectors, vectors, 3))


def test_index_prunes_most_shards_on_clustered_vectors_and_avoids_skew_from_duplicates(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    visit_counts = []
    original_visit = MetricTreeIndex._visit
    clustered = rng.integers(-999, 999, (20, 16)).repeat(150, axis=0) + rng.integers(
        -30, 30, (3000, 16)
    )
    vectors = dict(enumerate(clustered.tolist() + [[7] * 16] * 1500))
    df = create_local_dataframe(
        spark, vectors.items(), "vec_id long, embedding array<int>"
    )
    index = MetricTreeIndex.build(df, shard_size=75)
    monkeypatch.setattr(
        MetricTreeIndex,
        "_visit",
        lambda *args: visit_counts.append(args[-1].count()) or original_visit(*args),
    )
    assert_same_rows(
        index.search(df.filter("vec_id % 50 = 0"), k=10),
        brute_force_top_k(vectors, range(0, 4500, 50), 10),
    )
    assert sum(visit_counts) < 0.15 * 90 * index.regions.shards[-1]
    assert (
        index.entries.groupBy("shard").count().groupBy().max("count").first()[0] < 120
    )


def test_fewer_candidates_than_k(spark):
    df = create_local_dataframe(
        spark, [(1, [2]), (2, [-3])], "vec_id long, embedding array<int>"
    )
    assert_same_rows(
        MetricTreeIndex.build(df).search(df, k=10), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )


def test_precomputed_distances_avoid_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (20, 16)).repeat(200, axis=0) + rng.integers(
        -30, 30, (4000, 16)
    )
    tree = MetricTree(
        bulk_load(
            pa.table({"id": np.arange(4000), "vector": vectors.tolist()}), page_size=16
        )
    )
    _, neighbor_ids, _ = tree.top(vectors[::100], 10)
    assert (
        neighbor_ids.reshape(40, 10)
        == np.argsort(-vectors[::100] @ vectors.T, kind="stable")[:, :10]
    ).all()
    assert tree.n_computed < 0.25 * 40 * 4000


@settings(deadline=None, max_examples=300)
@given(st.lists(VECTORS, min_size=1, max_size=40), st.integers(1, 6), st.integers(2, 5))
def test_top_k_matches_brute_force_for_int64_vectors(vectors, k, page_size):
    ids = np.arange(len(vectors))
    exact_scores = np.array(vectors, object) @ np.array(vectors, object).T
    tree = MetricTree(
        bulk_load(pa.table({"id": ids, "vector": vectors}), page_size), is_whole=True
    )
    ranked = (
        (
            query_id,
            sorted((-exact_scores[query_id, i], i) for i in ids if i != query_id)[:k],
        )
        for query_id in ids
    )
    expected = [
        (query_id, vec_id, -score)
        for query_id, top_k in ranked
        for score, vec_id in top_k
    ]
    assert list(zip(*tree.top(np.array(vectors), k, ids))) == expected
