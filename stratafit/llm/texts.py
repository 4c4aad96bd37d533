"""Vectorised processing of text columns: size-bounded blocks, and tokenisation into 64-bit word hashes.

Texts are never split across blocks, so task memory is bounded by the block size or the longest text.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.arrays import counts_to_offsets, mix, concat_ranges
from stratafit.llm.arrays import hash_spans, random_odd_multipliers, unpack_bytes
from stratafit.session import apply_default_settings

BLOCK_BYTES = 2**19
ARROW_BATCH_LIMIT = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}
SPACE_BYTE = ord(" ")

WHITE_SPACE = " \t\n\v\f\r"
NOT_LETTERS = "".join(chr(code) for code in range(128) if not chr(code).isalpha())
NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    apply_default_settings(spark, ARROW_BATCH_LIMIT)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `block_bytes` bytes for a string array, or that many elements for a list array."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    block_ids = counts_to_offsets(sizes + 1)[:-1] // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(values)]
    ):
        yield values.slice(start, end - start)


def make_blockwise_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` block by block. It must return one result per input value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_blocks(batch, block_bytes))

    limit_arrow_batch_size(spark)
    # The UDF is deterministic. Marking it otherwise stops Spark from evaluating it twice when it feeds a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def fold_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase all scripts, and replace non-ASCII punctuation, symbols and whitespace with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def to_normalized_bytes(
    texts: pa.Array, separators: str, margin: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with A-Z lowercased and separators replaced by spaces.

    Each text is padded with one leading space and `margin` trailing spaces.
    """
    table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, offsets = unpack_bytes(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " " * margin, "")
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


class Words(NamedTuple):
    """A tokenised block of texts: each word's hash, last byte and length, and each text's word offsets."""

    hashes: np.ndarray
    last_bytes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> Words:
        """Lowercase A-Z and tokenise on the given ASCII separators."""
        data, offsets = to_normalized_bytes(texts, separators)
        in_word = data != SPACE_BYTE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            hash_spans(data, starts, ends),
            data[ends - 1],
            ends - starts,
            np.searchsorted(starts, offsets),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and per-text offsets of all shingles of `width` words.

        A text with fewer words yields a single shingle, and a text with no words yields none.
        """
        n_words = np.diff(self.bounds)
        padded_starts = self.bounds[:-1] + width * np.arange(len(n_words))
        padded_hashes = np.zeros(
            len(self.hashes) + width * (len(n_words) + 1), np.uint64
        )
        padded_hashes[concat_ranges(n_words, padded_starts)] = self.hashes
        window_hashes = sum(
            padded_hashes[shift : shift - width] * factor
            for shift, factor in enumerate(random_odd_multipliers(0, width))
        )
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        return mix(
            window_hashes[concat_ranges(n_shingles, padded_starts)]
        ), counts_to_offsets(n_shingles)
