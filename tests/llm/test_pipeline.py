"""Test the pipeline on synthetic documents and every corpus job on empty tables."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from stratafit import llm
from stratafit.cli import find_jobs, main
from stratafit.llm.inputs import SURROGATE_KEY_SETTING, load_codec, read_corpus_table
from stratafit.session import run_concurrently
from stratafit.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    append_data_file,
    make_table_like,
    sample_dir,
    sample_table,
)


@pytest.fixture(autouse=True)
def with_key(spark):
    spark.conf.set(SURROGATE_KEY_SETTING, "made up for the test")
    yield
    spark.conf.unset(SURROGATE_KEY_SETTING)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    sample = sample_table("documents").to_pylist()
    words = [
        word
        for row in sample
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    clean_texts = [
        " ".join(rng.choices(words, k=size)) for size in (*[200] * 30, 80_000)
    ]
    benchmark_text = sample_table("benchmark")["text"][0].as_py()
    email = "made.up@example.com"
    injected_texts = {
        100: None,
        101: "",
        102: "Совершенно другой язык и другие буквы",
        103: clean_texts[0],
        104: clean_texts[1] + " the end",
        105: f"{clean_texts.pop(2)} {benchmark_text}",
        106: f"{clean_texts.pop(2)} {email}",
        None: clean_texts.pop(2),
    }
    texts = [*enumerate(clean_texts), (5, clean_texts[5]), *injected_texts.items()]
    table = make_table_like(
        "documents",
        [
            (doc_id, text, None if doc_id in injected_texts else "en", None, None)
            for doc_id, text in texts
        ],
    )
    for name in ("score", "kept", "matches", "replaced", "token_ids", "n_tokens"):
        table = table.append_column(name, pa.repeat("extra", len(table)))
    append_data_file(tmp_path, "documents", table)
    append_data_file(tmp_path, "benchmark", sample_table("benchmark"))

    docs, dropped_ids = read_corpus_table(spark, tmp_path, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, tmp_path))
        assert docs.dtypes == stage_input.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in stage_input.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[100, 101, 102], [5, 103, 104], [105], []]

    [changed] = docs.exceptAll(stage_input).collect()
    assert (changed.doc_id, changed.n_chars, changed.replaced) == (
        106,
        len(injected_texts[106]),
        "extra",
    )
    assert "@" in changed.text and email not in changed.text
    decoded = (
        load_codec().decode(corpus_pipeline.tokenize(spark, docs, tmp_path)).collect()
    )
    assert {row.doc_id: row.decoded.decode() for row in decoded} == {
        row.doc_id: row.text for row in docs.collect()
    }
    assert_same_rows(corpus_pipeline.run(spark, tmp_path), [row[:5] for row in decoded])


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        append_data_file(tmp_path, name, make_table_like(name, []))
    jobs = [*find_jobs([llm]).values(), corpus_pipeline.run]
    assert (
        run_concurrently(
            spark,
            *(partial(lambda job: job(spark, tmp_path).collect(), job) for job in jobs),
        )
        == [[]] * 14
    )


def test_cli_runs_job_and_readme_lists_all_jobs(spark, tmp_path):
    main(
        ["pseudonymize", sample_dir(), "--result", str(tmp_path / "result")],
        packages=[llm],
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        sample_table("documents")
    )
    readme = Path(llm.__file__).with_name("README.md").read_text()
    assert [name for name in find_jobs([llm]) if f"`{name}`" not in readme] == []
