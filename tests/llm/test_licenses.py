"""Test the license scan against brute-force containment over all template-document pairs."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from stratafit.llm import licenses
from stratafit.llm.jobs import scan_licenses
from stratafit.llm.license_texts import (
    LICENSE_TEMPLATES,
    common_license_templates,
    read_license_folder,
)
from stratafit.llm.licenses import LicenseScanner
from stratafit.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_same_rows, sample_dir, sample_table, write_files


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_containments(texts, templates) -> list[tuple]:
    max_containment = {}
    shingled_templates = [(name, shingles(text)) for name, text in templates.collect()]
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        candidates = [
            (name, template)
            for name, template in shingled_templates
            if len(template & doc_shingles) / len(template) >= 0.8
        ]
        matches = [
            (
                name,
                template,
                len(template & doc_shingles) - len(template - doc_shingles),
            )
            for name, template in candidates
        ]
        for name, template, support in matches:
            better_matches = (
                other
                for other_name, other, other_support in matches
                if other_name != name and other_support > support
            )
            if all(
                2 * len((template - other) & doc_shingles) > len(template - other)
                for other in better_matches
            ):
                max_containment[doc_id, name] = max(
                    max_containment.get((doc_id, name), 0),
                    len(template & doc_shingles) / len(template),
                )
    return [(*key, containment) for key, containment in max_containment.items()]


def test_job_matches_brute_force_without_python_udfs(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    actual = scan_licenses(spark, sample_dir("sf0.01"))
    texts = sample_table("documents", "sf0.01").sort_by("doc_id")["text"].to_pylist()
    assert_same_rows(
        actual, brute_force_containments(texts, common_license_templates(spark))
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        "".join(plans) + actual._jdf.queryExecution().executedPlan().toString(),
    )


def test_distinguishes_similar_licenses_in_real_notices(spark):
    def make_gnu_notice(variant: str, version: str) -> str:
        return f"""# This program is free software; you can redistribute it and/or modify
            # it under the terms of the GNU {variant}General Public License as published by
            # the Free Software Foundation; either version {version} of the License, or
            # (at your option) any later version.  See the GNU {variant}General Public License for more details."""

    notices = {
        make_gnu_notice("", "2"): ["GPL-2.0"],
        make_gnu_notice("", "3"): ["GPL-3.0"],
        make_gnu_notice("Affero ", "3"): ["AGPL-3.0"],
        make_gnu_notice("Lesser ", "3"): ["LGPL-3.0"],
        make_gnu_notice("Lesser ", "2.1"): ["LGPL-2.1"],
        make_gnu_notice("", "3")
        + make_gnu_notice("Affero ", "3"): ["AGPL-3.0", "GPL-3.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "MIT License Copyright (c) 2020": ["MIT"],
        f"In the name of the authors: {LICENSE_TEMPLATES['BSD-2-Clause'][1]}": [
            "BSD-2-Clause"
        ],
        f"All rights reserved. {LICENSE_TEMPLATES['BSD-3-Clause'][1]}": [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        "Shared under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "The public may license a general version of the terms.": [],
    }
    actual = (
        LicenseScanner()
        .scan(documents(spark, notices), common_license_templates(spark))
        .drop("containment")
    )
    assert_same_rows(
        actual,
        [
            (doc_id, name)
            for doc_id, names in enumerate(notices.values())
            for name in names
        ],
    )


def test_scan_with_long_templates_skips_hashing_unrelated_documents(
    spark, tmp_path, without_broadcast
):
    rng, scanner = Random(1), LicenseScanner()
    long_texts = [generate_words(rng, 1000) for _ in range(25)]
    write_files(
        tmp_path,
        {f"Made-Up-{i}.txt": " ".join(words) for i, words in enumerate(long_texts)},
    )
    excerpts = [
        long_texts[0],
        apply_random_edits(rng, long_texts[1], 40),
        long_texts[2][:700],
        long_texts[3] + long_texts[4],
    ]
    texts = [
        " ".join(words)
        for words in [*excerpts, *(generate_words(rng, 500) for _ in range(200))]
    ]
    docs = documents(spark, texts)
    templates = read_license_folder(spark, tmp_path)
    expected = brute_force_containments(texts, templates)
    assert sorted(name for _, name, _ in expected) == [
        f"Made-Up-{i}" for i in (0, 1, 3, 4)
    ]
    assert_same_rows(scanner.scan(docs, templates), expected)
    windows = scanner._windows(templates.selectExpr(f"{scanner._shingles} AS run"))
    assert docs.selectExpr(f"inline({windows})").where(
        "size(windows) > 0"
    ).count() == len(excerpts)


@pytest.mark.parametrize(
    "filter_words", [licenses.MAX_FILTER_WORDS, 2], ids=["roomy filter", "full filter"]
)
def test_detects_edited_and_partial_excerpts_at_any_offset(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(licenses, "MAX_FILTER_WORDS", filter_words)
    rng = Random(0)
    templates = common_license_templates(spark)
    excerpts = [
        apply_random_edits(rng, text.split(), n)
        for _, text in templates.collect()
        for n in (0, 1, 2)
    ]
    texts = [
        " ".join(
            [*generate_words(rng, rng.randrange(9)), *excerpt, *generate_words(rng, 3)]
        )
        for excerpt in excerpts
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ALL RIGHTS\nRESERVED!",
        " ".join(generate_words(rng, 9000)) + " " + LICENSE_TEMPLATES["ISC"][0] * 20,
    ]
    actual = LicenseScanner().scan(
        documents(spark, texts, "license", "row", "windows", "id"), templates
    )
    assert_same_rows(actual, brute_force_containments(texts, templates))


def test_rows_with_duplicate_ids_are_verified_separately_and_reported_once(spark):
    templates = [
        ("X", "a b c d e f"),
        ("X", "a b c d e f"),
        ("Y", None),
        (None, "a b c"),
        ("Z", "a b"),
    ]
    rows = [
        (1, "a b c d e f"),
        (1, "a b c d e f"),
        (2, "a b c d"),
        (2, "c d e f"),
        (None, "a b c d e f"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    templates = create_local_dataframe(spark, templates, "license string, text string")
    assert_same_rows(
        LicenseScanner().scan(docs, templates), [(1, "X", 1.0), (None, "X", 1.0)]
    )
    assert LicenseScanner().scan(docs, templates.limit(0)).isEmpty()


def test_rejects_too_few_hashes_for_recall_guarantee():
    assert LicenseScanner().banding(1).miss_probability(1 / 8) <= 1e-6
    with pytest.raises(ValueError, match="cannot find"):
        LicenseScanner(n_hashes=16).banding(1)
