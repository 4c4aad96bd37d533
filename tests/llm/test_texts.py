"""Test the shared text processing helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm.arrays import unique_per_row
from stratafit.llm.texts import Words, iter_blocks, text_or_empty
from tests.llm.corpora import shingle_set, tokenize

TEXTS = st.lists(st.text("aAb\0é \n\x1c\xa0", max_size=60), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert np.diff(actual.bounds).tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    hashes, offsets = unique_per_row(
        *Words.of(pa.array(texts, pa.string())).shingles(5)
    )
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = list(map(shingle_set, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_blocks_preserve_all_texts_and_respect_size_limit_excluding_last_text():
    texts = ["a" * size for size in (0, 40, 40, 40, 500, 0, 10, 99)]
    blocks = [block.to_pylist() for block in iter_blocks(pa.array(texts), 100)]
    assert sum(blocks, []) == texts
    assert all(len("".join(block[:-1])) <= 100 for block in blocks)


def test_invalid_utf8_becomes_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(x'61FF62') AS text")
    assert invalid_df.select(text_or_empty("text")).first()[0] == "a\ufffdb"
