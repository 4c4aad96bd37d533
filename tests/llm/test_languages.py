"""Test language identification by held-out accuracy and on synthetic mixtures with known proportions."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from stratafit.llm.jobs import identify_languages
from stratafit.llm.languages import LanguageMixture
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder
from tests.llm.corpora import collect_sorted_by_id, documents, generate_words
from tests.support import assert_same_rows, sample_dir, sample_table

LETTERS = {"aa": "abcde", "bb": "defgh", "cc": "hijkl", "twin": "hijkl"}


def generate_text(lang: str, n_words: int, seed: int = 1) -> str:
    return (
        " ".join(generate_words(Random(seed), n_words, LETTERS.get(lang, lang))) + " "
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageMixture:
    rows = [
        *((generate_text(lang, 3000, seed=0), lang) for lang in LETTERS),
        (generate_text("xyz", 500), None),
        (None, "mute"),
    ]
    return LanguageMixture.fit(
        create_local_dataframe(spark, rows * 2, "text string, lang string")
    )


def test_predicts_language_of_held_out_documents(spark):
    predictions = identify_languages(spark, sample_dir("sf0.01")).toArrow().to_pandas()
    held_out = predictions.merge(sample_table("documents", "sf0.01").to_pandas()).query(
        "held_out"
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
    assert predictions.score.between(0, 1).all()


def test_job_matches_likelihood_reference_without_label_leakage(spark, tmp_path):
    def extract_ngrams(text: str) -> list[bytes]:
        data = f" {re.sub(r'[\W\d_]', ' ', text.lower())}   ".encode()
        return [
            data[offset : offset + n]
            for n in (2, 4)
            for offset in range(len(data) - 3)
            if data[offset : offset + 2] != b"  "
        ]

    docs = sample_table("documents").to_pandas()
    counts = defaultdict(Counter)
    is_held_out = docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    for row in docs[~is_held_out].itertuples():
        counts[row.lang].update(extract_ngrams(row.text))
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def predict_language(text: str) -> str:
        ngrams = extract_ngrams(text)
        return max(
            counts,
            key=lambda lang: sum(
                math.log(49 * counts[lang][ngram] / totals[lang] + 2**-16)
                for ngram in ngrams
            ),
        )

    predictions = identify_languages(spark, sample_dir()).toArrow()
    monolingual = predictions.to_pandas().merge(docs).query("score == 1")
    assert len(monolingual) > 0.9 * len(docs)
    assert list(monolingual.lang_pred) == list(monolingual.text.map(predict_language))

    docs.loc[is_held_out, "lang"] = "xx"
    docs.to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(
        identify_languages(spark, tmp_path).drop("mixture"), predictions.drop("mixture")
    )


def test_recovers_languages_and_mixture_proportions(spark, model):
    texts = [
        generate_text("aa", 900),
        generate_text("bb", 700) + generate_text("aa", 300),
        generate_text("aa", 400) + generate_text("xyz", 600),
    ]
    rows = collect_sorted_by_id(
        model.transform(documents(spark, texts, "score", "mixture"))
    )
    assert [row["lang_pred"] for row in rows] == ["aa", "bb", "aa"]
    assert [
        {component["lang"]: component["share"] for component in row["mixture"]}
        for row in rows
    ] == [
        pytest.approx(shares, abs=0.03)
        for shares in ({"aa": 1}, {"bb": 0.7, "aa": 0.3}, {"und": 0.6, "aa": 0.4})
    ]


def test_handles_edge_case_texts_and_ties(spark, model):
    texts = [
        None,
        "",
        " 12 … 😀 \u0301",
        "ABBA!",
        generate_text("cc", 50),
        generate_text("щжф", 50),
        generate_text("bb", 200_000),
    ]
    rows = collect_sorted_by_id(model.transform(documents(spark, texts * 2)))
    assert model.languages == tuple(LETTERS)
    assert [row["score"] for row in rows] == pytest.approx([0, 0, 0, 1, 1, 0, 1] * 2)
    assert [row["lang_pred"] for row in rows[:5] + rows[6:7]] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "bb",
    ]
    assert rows[5]["lang_pred"] in LETTERS


def test_filter_drops_unknown_or_excluded_languages_and_non_alphabetic_texts(
    spark, model
):
    docs = documents(
        spark,
        [
            generate_text("aa", 40),
            generate_text("bb", 40),
            generate_text("щжф", 40),
            "123",
            None,
        ],
        "lang_pred",
    )
    assert (
        collect_sorted_by_id(model.keep_identified(docs))
        == collect_sorted_by_id(docs)[:2]
    )
    assert (
        collect_sorted_by_id(model.keep_identified(docs, wanted=["bb"]))
        == collect_sorted_by_id(docs)[1:2]
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs = documents(spark, ["some words", "123", None]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    empty_model = LanguageMixture.fit(docs)
    assert [
        row["lang_pred"] for row in collect_sorted_by_id(empty_model.transform(docs))
    ] == ["und"] * 3
    assert (
        collect_sorted_by_id(empty_model.keep_identified(docs))
        == collect_sorted_by_id(docs)[:1]
    )


def test_save_load_round_trip_preserves_model(spark, model, tmp_path):
    model.save(OutputFolder(spark, tmp_path))
    loaded = LanguageMixture.load(OutputFolder(spark, tmp_path))
    assert (
        loaded.languages == model.languages
        and (loaded.log_ratios == model.log_ratios).all()
    )
