"""Tests for URL parsing, site rules and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache, partial

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from stratafit.llm.jobs import SITE_RULES, judge_urls
from stratafit.llm.url_labels import load_seed_url_labels
from stratafit.llm.urls import FEATURES_PER_PART, UrlFilter, UrlRule, url_host
from stratafit.session import run_concurrently, create_local_dataframe
from tests.llm.corpora import collect_sorted_by_id
from tests.support import assert_same_rows, sample_dir, sample_table

CASES = [
    (
        "https://A.Example.COM/en/x?q=/es/#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
    ("http://a.net/fr/?to=http://b.com/", "a.net", "/fr/", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, "allow"),
    ("http://example.com?en/", "example.com", "", None, "allow"),
    ("http://É.com:80/", "É.com:80", "/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    df = create_local_dataframe(spark, enumerate(urls), "page_id long, url string")
    return df.selectExpr(
        "*",
        *(
            f"0 AS {name}"
            for name in ("host", "rule", "features", "prediction", "probability")
        ),
    )


@pytest.fixture(scope="module")
def classifier(spark) -> UrlFilter:
    return UrlFilter.fit(load_seed_url_labels(spark))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    untrained_filter = UrlFilter.fit(
        create_local_dataframe(
            spark, [(None, True), ("http://a/", None)], "url string, blocked boolean"
        )
    )
    rows = collect_sorted_by_id(
        untrained_filter.judge(pages(spark, [case[0] for case in CASES]), SITE_RULES),
        "page_id",
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ] == CASES


def test_job_matches_python_reference(spark, classifier):
    weights = classifier.regression.coefficients.toArray()
    expected = []
    hash_to_bucket = cache(HashingTF(numFeatures=FEATURES_PER_PART).indexOf)
    for page in sample_table("pages").to_pylist():
        host, slash, rest = re.split("[?#]", page["url"].partition("://")[2])[
            0
        ].partition("/")
        host, path, margin = host.lower(), slash + rest, classifier.regression.intercept
        for offset, padded in (
            (0, f"^{host}$"),
            (FEATURES_PER_PART, f"^{path.lower()}$"),
        ):
            buckets = {
                hash_to_bucket(padded[i : i + n])
                for n in (3, 4, 5)
                for i in range(len(padded) - n + 1)
            }
            margin += sum(weights[offset + bucket] for bucket in buckets)
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        ranked_rules = sorted(
            ((rule.host + rule.path, rule.verdict) for rule in matching_rules),
            key=lambda rule: -len(rule[0]),
        )
        decision = (
            ranked_rules[0]
            if matching_rules
            else (None, "block" if margin >= 0 else "allow")
        )
        expected.append(
            (page["page_id"], host, path, *decision, 1 / (1 + math.exp(-margin)))
        )
    assert_same_rows(judge_urls(spark, sample_dir()), expected)


def test_classifier_generalizes_to_unseen_hosts(spark):
    labelled_df = load_seed_url_labels(spark).withColumn(
        "fold", F.crc32(url_host(F.col("url"))) % 4
    )

    def predict_fold(fold: int) -> list:
        return (
            UrlFilter.fit(labelled_df.filter(f"fold <> {fold}"))
            .judge(labelled_df.filter(f"fold = {fold}"))
            .collect()
        )

    predictions = [
        row
        for fold_rows in run_concurrently(
            spark, *(partial(predict_fold, fold) for fold in range(4))
        )
        for row in fold_rows
    ]
    confusion_matrix = Counter((row.blocked, row.verdict) for row in predictions)
    assert confusion_matrix[True, "block"] > 2 * confusion_matrix[True, "allow"]
    assert confusion_matrix[False, "allow"] > 2 * confusion_matrix[False, "block"]


def test_host_and_path_features_have_separate_weights(spark):
    def make_labelled_urls(names: str) -> list[tuple[str, bool]]:
        templates = {
            "https://casino-{0}.test/history": True,
            "https://history-{0}.test/casino": False,
        }
        return [
            (template.format(name), blocked)
            for name in names.split()
            for template, blocked in templates.items()
        ]

    train_df, test_df = (
        create_local_dataframe(
            spark, make_labelled_urls(names), "url string, blocked boolean"
        )
        for names in ("a b c", "new other")
    )
    assert all(
        row.blocked == (row.verdict == "block")
        for row in UrlFilter.fit(train_df).judge(test_df).collect()
    )


def test_rules_override_classifier_and_ties_resolve_to_block(spark, classifier):
    rules = [UrlRule("allow", "com"), UrlRule("allow", "edu"), UrlRule("block", "edu")]
    verdicts = {
        "https://royal-casino-slots.org/play": "block",
        "https://royal-casino-slots.com/play": "allow",
        "https://town-library.org/hours": "allow",
        "https://town-library.org/uploads/cheap-viagra-pills": "block",
        "https://town-library.edu/hours": "block",
        "https://town-library.org/" + "é" * 200_000: "allow",
        None: "allow",
    }
    rows = collect_sorted_by_id(
        classifier.judge(pages(spark, [*verdicts] * 2), rules), "page_id"
    )
    assert [(row["verdict"], row["probability"]) for row in rows] == [
        (verdict, 0) for verdict in verdicts.values()
    ] * 2
