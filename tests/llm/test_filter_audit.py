"""Test the filter audit against its SQL reference and a brute-force evaluation of every filter order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratafit.llm.filter_audit import PackedCounters, audit_filter_orders
from stratafit.llm.jobs import audit_filters
from stratafit.llm.jobs_sql import AUDIT_FILTERS
from stratafit.llm.text_filters import TextFilters
from stratafit.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    sample_dir,
    sample_table,
)


def failed_filters(doc_id, text, docs) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    is_duplicate = doc_id is not None and any(
        i is not None and i < doc_id and (other or "") == text for i, other, _ in docs
    )
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        is_duplicate,
    )
    return {filter_name for filter_name, fails in zip("ABCDE", failure_flags) if fails}


def audit_filter_permutations(docs, labels) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (doc_id, lang or "", failed_filters(doc_id, text or "", docs))
        for doc_id, text, lang in docs
    ]
    rows, shapley = [], Counter()
    for group in {group for _, group, _ in evaluated}:
        members = [
            (doc_id, failed) for doc_id, lang, failed in evaluated if lang == group
        ]
        for order in permutations("ABCDE"):
            remaining = members
            for step, filter_name in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_name not in failed
                ]
                failing = [failed for _, failed in members if filter_name in failed]
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({filter_name}),
                    *removed_per_label,
                )
                rows.append((group, "".join(order), step, *counts))
                shapley[group, filter_name] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def write_corpus(data_dir, docs, labels) -> dict[str, pa.Table]:
    table_specs = {
        "documents": (
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
            docs,
        ),
        "labels": (
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
    }
    tables = {}
    for name, (fields, rows) in table_specs.items():
        tables[name] = pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
        for conflicting_column in ("mask", "fails", "digest"):
            tables[name] = tables[name].append_column(
                conflicting_column, pa.nulls(len(rows), pa.string())
            )
        pq.write_table(tables[name], data_dir / f"{name}.parquet")
    return tables


def test_job_matches_sql_reference(spark):
    tables = {name: sample_table(name, "sf0.01") for name in ("documents", "labels")}
    assert_same_table(
        audit_filters(spark, sample_dir("sf0.01")).toArrow(),
        run_sql(AUDIT_FILTERS, **tables),
    )


def test_job_matches_references_for_all_masks_and_edge_cases(
    spark, tmp_path, without_broadcast
):
    rng = Random(0)
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(
            generate_words(rng, 20 if mask & 2 else 60) * (3 if mask & 2 else 1)
            + ([] if mask & 1 else padding)
        )
        + " LOUD" * 20 * bool(mask & 4)
        + rng.choice("#$%&*|") * bool(mask & 8)
        for mask in range(16)
        for padding in [["w"] * 200 if mask & 2 else words]
    ]
    texts += [
        " ".join(words),
        "\v".join(words[1:]),
        "\xa0".join(words),
        " ".join(words[:100] * 2),
        "a A",
        "a a a",
    ]
    texts += [
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        "ÉÈÊ",
        "long " * 400_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (i, text, rng.choice(["en", "de", "", None]))
        for i, text in enumerate(texts * 2 + [texts[0]] * 40)
    ]
    docs += [docs[0], docs[-1], (None, texts[1], "fr"), (-1, texts[2], "en")]
    labels = [
        (i, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for i in [None, *range(90), *range(20)]
    ]
    tables = write_corpus(tmp_path, docs, labels)
    actual = audit_filters(spark, tmp_path).toArrow()
    assert_same_rows(actual, audit_filter_permutations(docs, labels))
    assert_same_table(actual, run_sql(AUDIT_FILTERS, **tables))


def test_job_handles_empty_documents_and_labels(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert audit_filters(spark, tmp_path).isEmpty()
    write_corpus(tmp_path, [(1, None, None)], [])
    assert_same_rows(
        audit_filters(spark, tmp_path), audit_filter_permutations([(1, None, None)], [])
    )


def test_audits_custom_filter_conditions(spark):
    df = create_local_dataframe(
        spark, [(1, 5), (1, 5), (None, 0), (9, 0), (9, 5)], "mask int, n int"
    )
    actual = audit_filter_orders(
        df, {"x": F.col("mask") > 3, "y": F.col("n") > 3}, F.lit(None)
    )
    expected = [
        ("", "xy", 1, 3, 2, 0, 1, 3),
        ("", "xy", 2, 1, 2, 1, 2, 5),
        ("", "yx", 1, 2, 3, 0, 2, 5),
        ("", "yx", 2, 1, 1, 1, 1, 3),
    ]
    assert_same_rows(actual, expected)


def test_passthrough_columns_do_not_collide_with_internal_columns(spark):
    evaluated = TextFilters().judge(
        documents(spark, ["a", "a"], "id", "a", "kept"), keep=["id", "a", "kept"]
    )
    extras = ("extra",) * 3
    assert_same_rows(
        evaluated.selectExpr("* EXCEPT (fails)", "fails.E"),
        [(0, *extras, False), (1, *extras, True)],
    )


def test_packed_counters_hold_max_counts_without_overflow():
    counters = PackedCounters(5)
    n = (2**63 - 1) // 120
    totals = counters.add_up(
        [(counters.pack(0b00001), n - 1), (counters.pack(0b11111), 1)]
    )
    assert totals["shapley"][:5].tolist() == [120 * (n - 1) + 24, 24, 24, 24, 24]
    assert totals["removed"][:5].tolist() == [n, 0, 0, 0, 0]
    with pytest.raises(OverflowError):
        counters.add_up([(counters.pack(1), n + 1)])
