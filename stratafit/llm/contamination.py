"""Detect exact and near-duplicate copies of benchmark items in training documents.

Items are bucketed by length and indexed by the hash keys of their CGK embeddings. For each bucket,
a sliding window of the bucket's size scans the document word by word. The window's keys retrieve
candidates, which are verified by the exact edit distance between the whole item and the text
around the window.

A window within k edits of an item has at most 2k bigrams that are not in the item. Windows with
more bigrams than that missing from the whole bucket cannot match, and are pruned before embedding.

The index is shipped to the tasks, so the search is a map over the corpus. A large index is split
across several passes that materialize only their matches, which are joined back to the documents once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import GOLDEN_RATIO_64, counts_to_offsets, concat_ranges
from stratafit.llm.arrays import random_odd_multipliers
from stratafit.llm.edit_hashing import (
    substring_edit_distance,
    compute_walk_keys,
    estimate_walks_for_recall,
)
from stratafit.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    make_blockwise_udf,
    fold_unicode,
    text_or_empty,
    temp_column_name,
)
from stratafit.operators.joins import lookup_join
from stratafit.storage.scratch import coalesce_side_table, materialize

# Each item uses the largest window that fits in it. Items over `MAX_SEGMENT_WORDS` are split into equal segments.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 48, 58)
MAX_SEGMENT_WORDS = 68
WINDOWS_PER_STEP = 256
SEARCH_BLOCK_BYTES = 2**21

_MATCHES = "array<struct<item_id: long, item_words: int, edits: int>>"
_ARROW_MATCHES = pa.list_(
    pa.struct({"item_id": pa.int64(), "item_words": pa.int32(), "edits": pa.int32()})
)


@dataclass(frozen=True)
class Decontaminator:
    """Finds benchmark items that match a span of text within `max_edit_share` edits per item word.

    An edit inserts, deletes or replaces a word. Words are runs of letters and digits, or single
    ideographs, and case, punctuation and spacing are ignored. Exact copies are always found and
    there are no false positives. The number of random walks is chosen by simulation to reach
    `recall` on copies with the maximum allowed edits. Items shorter than `min_edited_words` words
    must match exactly; only items with no words can never match. Each pass indexes about
    `bytes_per_pass` bytes of item text.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_edited_words: int = 5
    bytes_per_pass: int = 2**21

    def flag(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        text_col: str = "text",
        output_col: str = "matches",
    ) -> DataFrame:
        """Add or replace `output_col` with an array of each text's matches (`item_id`, `item_words`, `edits`).

        `benchmark` has an integer `item_id` and a `text` column. Its rows are deduplicated, but
        identical texts with different ids are all reported. The array is empty for a null or empty
        text and for an empty benchmark. Every row, including duplicates, is searched independently
        and without truncation. An empty input returns an empty DataFrame.
        """
        items = benchmark.select(
            F.col("item_id").cast("long"), text_or_empty("text").alias("text")
        ).distinct()
        [n_bytes] = items.agg(F.sum(F.octet_length("text"))).first()
        n_passes = math.ceil((n_bytes or 1) / self.bytes_per_pass)

        def make_search_udf(pass_idx: int) -> Callable[[Column], Column]:
            index = _BenchmarkIndex(
                items.filter(
                    f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_idx}"
                ).toArrow(),
                self,
            )
            return make_blockwise_udf(
                docs.sparkSession, index.matches, _MATCHES, SEARCH_BLOCK_BYTES
            )

        text = text_or_empty(text_col)
        matches_col = temp_column_name()
        if n_passes == 1:
            flagged = docs.withColumn(matches_col, make_search_udf(0)(text))
        else:
            flagged = _search_in_passes(
                docs, text, map(make_search_udf, range(n_passes)), matches_col
            )
        return flagged.withColumn(output_col, F.sort_array(matches_col)).drop(
            matches_col
        )

    def drop(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        text_col: str = "text",
        min_item_words: int = 1,
    ) -> DataFrame:
        """Drop rows that contain an item of at least `min_item_words` words, leaving the rest unchanged."""
        matches_col = temp_column_name()
        is_contaminated = F.exists(
            matches_col, lambda match: match["item_words"] >= min_item_words
        )
        return (
            self.flag(docs, benchmark, text_col, matches_col)
            .filter(~is_contaminated)
            .drop(matches_col)
        )


def _search_in_passes(
    docs: DataFrame,
    text: Column,
    search_udfs: Iterable[Callable[[Column], Column]],
    matches_col: str,
) -> DataFrame:
    """Add the matches from all passes as `matches_col`. The join key is a text digest, so duplicates are stored once."""
    join_key = temp_column_name()
    digest = F.unhex(F.sha2(text, 256)).alias(join_key)

    def run_pass(search_udf: Callable[[Column], Column]) -> DataFrame:
        matched = docs.withColumn(matches_col, search_udf(text)).filter(
            F.size(matches_col) > 0
        )
        return materialize(
            coalesce_side_table(matched.select(digest, matches_col).distinct())
        )

    by_digest = reduce(DataFrame.union, map(run_pass, search_udfs)).groupBy(join_key)
    merged = materialize(
        coalesce_side_table(
            by_digest.agg(F.flatten(F.collect_list(matches_col)).alias(matches_col))
        )
    )
    joined = lookup_join(docs.select("*", digest), merged, join_key).drop(join_key)
    return joined.withColumn(
        matches_col, F.coalesce(matches_col, F.array().cast(_MATCHES))
    )


class _BenchmarkIndex:
    """Index of benchmark items, holding their word hashes and one key table per window size."""

    def __init__(self, items: pa.Table, settings: Decontaminator):
        words = _words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._bounds = words.bounds
        self._sizes = np.diff(words.bounds)
        self._allowed = np.floor(self._sizes * settings.max_edit_share + 1e-9).astype(
            np.int64
        )
        self._allowed *= self._sizes >= settings.min_edited_words
        segments_by_window = defaultdict(list)
        for item in np.flatnonzero(self._sizes):
            n_segments = math.ceil(self._sizes[item] / MAX_SEGMENT_WORDS)
            # By the pigeonhole principle, at least one segment has at most the average number of edits.
            segment_size, max_edits = (
                self._sizes[item] // n_segments,
                self._allowed[item] // n_segments,
            )
            window_size = max(size for size in WINDOW_SIZES if size <= segment_size)
            segments_by_window[window_size] += [
                (item, segment * segment_size, max_edits)
                for segment in range(n_segments)
            ]
        self._tables = [
            _KeyTable(words, size, np.array(rows), settings.recall)
            for size, rows in segments_by_window.items()
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text."""
        words, bounds = _pad_texts(_words(texts))
        min_edits: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for item, text_idx, start, end in self._regions(words, bounds):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]]
            edits = substring_edit_distance(pattern.tolist(), words[start:end].tolist())
            if edits <= min_edits[text_idx].get(item, self._allowed[item]):
                min_edits[text_idx][item] = edits
        results = [
            [
                (self._ids[item], self._sizes[item], edits)
                for item, edits in by_item.items()
            ]
            for by_item in min_edits
        ]
        return pa.array(results, _ARROW_MATCHES)

    def _regions(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate (item, text, start, end) word ranges around key collisions, merging overlaps."""
        bigrams = _hash_bigrams(words)
        collisions = [
            batch
            for table in self._tables
            for batch in table.collisions(words, bigrams)
        ]
        if not collisions:
            return
        items, item_starts = np.unique(np.concatenate(collisions, axis=1), axis=1)
        max_span = self._sizes[items] + self._allowed[items]
        starts = np.maximum(item_starts - max_span, 0)
        ends = np.minimum(item_starts + 2 * max_span, len(words))
        is_last = np.append((items[1:] != items[:-1]) | (starts[1:] > ends[:-1]), True)
        for item, start, end in zip(
            items[is_last], starts[np.roll(is_last, 1)], ends[is_last]
        ):
            for text_idx in range(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, end),
            ):
                yield item, text_idx, max(start, bounds[text_idx]), min(
                    end, bounds[text_idx + 1]
                )


class _KeyTable:
    """Lookup table of hash keys and bigrams for the item segments that share a window size."""

    def __init__(
        self, item_words: Words, size: int, segments: np.ndarray, recall: float
    ):
        self._items, self._offsets, max_edits = segments.T
        self._size = size
        self._edits = int(max_edits.max())
        self._walks = range(estimate_walks_for_recall(size, self._edits, recall))
        windows = item_words.hashes[
            (item_words.bounds[self._items] + self._offsets)[:, None] + np.arange(size)
        ]
        self._pairs = _Bitmap(
            (_hash_bigrams(windows.T) if size > 1 else windows).ravel()
        )
        batches = np.array_split(windows, math.ceil(len(windows) / WINDOWS_PER_STEP))
        keys = np.concatenate(
            [compute_walk_keys(batch, self._walks) for batch in batches], axis=1
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = (order % len(windows)).astype(np.int32)
        self._any_key = _Bitmap(keys)

    def collisions(
        self, words: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield two-row arrays of the items that share a key with a window and their implied start positions."""
        # A single-word window has no bigrams, so filter on the unigram instead.
        is_known = self._pairs.may_hold(bigrams if self._size > 1 else words)
        n_bigrams = max(self._size - 1, 1)
        n_known = np.concatenate(
            [[0], np.cumsum(is_known, dtype=np.int32)], dtype=np.int32
        )
        starts = np.flatnonzero(
            n_known[n_bigrams:] - n_known[:-n_bigrams] >= n_bigrams - 2 * self._edits
        )
        for offset in range(0, len(starts), WINDOWS_PER_STEP):
            batch_starts = starts[offset : offset + WINDOWS_PER_STEP]
            windows = words[batch_starts[:, None] + np.arange(self._size)]
            _, unique_idx, inverse_idx = np.unique(
                windows @ random_odd_multipliers(5, self._size), True, True
            )
            for window, segment in self._look_up(windows[unique_idx]):
                item_starts = (
                    batch_starts[inverse_idx == window] - self._offsets[segment]
                )
                yield np.stack(
                    [np.full(len(item_starts), self._items[segment]), item_starts]
                )

    def _look_up(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        keys = compute_walk_keys(windows, self._walks).ravel()
        hits = np.flatnonzero(self._any_key.may_hold(keys))
        starts, ends = (
            np.searchsorted(self._keys, keys[hits], side) for side in ("left", "right")
        )
        window_offsets = np.repeat(hits % len(windows), ends - starts) * len(
            self._items
        )
        return zip(
            *divmod(
                np.unique(
                    window_offsets + self._pieces[concat_ranges(ends - starts, starts)]
                ),
                len(self._items),
            )
        )


class _Bitmap:
    """Single-hash Bloom filter. Membership checks may return false positives."""

    def __init__(self, hashes: np.ndarray):
        n_bits = min(len(hashes).bit_length() + 5, 24)
        self._shift = 64 - n_bits
        self._marks = np.zeros(2**n_bits, bool)
        self._marks[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is False where a hash is definitely not in the set."""
        return self._marks.take((hashes >> self._shift).view(np.int64))


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1] * GOLDEN_RATIO_64 + words[1:]


def _words(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(
        fold_unicode(texts), r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return Words.of(spaced, NOT_ALPHANUMERIC)


def _pad_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded word hashes and bounds, so a window can run past one text without reading the next."""
    sizes = np.diff(words.bounds)
    bounds = counts_to_offsets(sizes + np.minimum(sizes, WINDOW_SIZES[-1]))
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(sizes, bounds[:-1])] = words.hashes
    return padded, bounds
