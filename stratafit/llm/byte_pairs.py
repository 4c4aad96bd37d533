"""Byte-level BPE encoding and decoding using a supplied table of merge ranks.

Encoding has two paths. A vectorized minimal perfect hash lookup resolves pre-tokens that are already
in the vocabulary. The rest are merged using a heap and a linked list of their bytes. Encoding and
decoding are both map-only: there is no shuffle, and only the vocabulary is sent to executors.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import counts_to_offsets
from stratafit.llm.arrays import pack_bytes, pack_lists, row_sums, unpack_bytes
from stratafit.llm.perfect_hash import MinimalPerfectHash
from stratafit.llm.texts import SPACE_BYTE, make_blockwise_udf, text_or_empty

# Pre-tokens: contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY = 2**21
ENCODING_BLOCK_BYTES = 2**22
MERGE_CACHE_SIZE = 2**18
_ID_BYTES = 4


class BytePairCodec:
    """Byte-level BPE tokenizer. A token's id is its rank, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte needs a rank.")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < MAX_VOCABULARY for rank in ranks.values()
        ):
            raise ValueError(
                f"Ranks must be distinct and lie between 0 and {MAX_VOCABULARY - 1}."
            )
        self._ranks, self._pattern = dict(ranks), pattern
        tokens = pa.array(list(ranks), pa.binary())
        self._hash = MinimalPerfectHash(tokens)
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(tokens)] = list(ranks.values())
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for out-of-range ids.
        self._token_of_id = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )
        self._merged: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a local file with one base64 token and its rank per line. Executors do not need the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Add or replace `output_col` with the token ids of each text, without truncation.

        Null and empty texts produce no tokens, and there are no special tokens. On rank ties, the
        leftmost pair merges first. Each row is encoded independently, including duplicates.
        """
        encode_udf = make_blockwise_udf(
            docs.sparkSession, self.encode_block, "array<int>", ENCODING_BLOCK_BYTES
        )
        return docs.withColumn(output_col, encode_udf(text_or_empty(text_col)))

    def decode(
        self, docs: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the decoded bytes as `output_col`: empty for a null list, null if any id is null or unknown."""
        decode_udf = make_blockwise_udf(docs.sparkSession, self.decode_block, "binary")
        return docs.withColumn(output_col, decode_udf(F.col(ids_col)))

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Encode an array of texts as token ids, processing each distinct phrase and pre-token only once."""
        phrases, text_offsets = self._phrases(texts)
        phrases = phrases.dictionary_encode()
        splits = list(
            map(
                regex.compile(self._pattern).findall,
                _to_list(phrases.dictionary.cast(pa.string())),
            )
        )
        pretokens = pa.array(
            list(chain.from_iterable(splits)), pa.binary()
        ).dictionary_encode()
        pretoken_ids = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        phrase_ids = _concatenate(
            pretoken_ids, counts_to_offsets(np.fromiter(map(len, splits), np.int64))
        )
        data, offsets = unpack_bytes(
            _concatenate(phrase_ids.take(phrases.indices), text_offsets)
        )
        return pack_lists(data.view(np.int32), offsets // _ID_BYTES)

    def decode_block(self, id_lists: pa.Array) -> pa.Array:
        """Decode an array of token id lists to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self._token_of_id) - 1
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self._token_of_id.take(
            np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
        )
        has_invalid_id = (
            row_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets) > 0
        )
        return pc.if_else(
            has_invalid_id, pa.scalar(None, pa.binary()), _concatenate(tokens, offsets)
        )

    def _phrases(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed pre-token boundaries, so the regex only runs on distinct phrases.

        With the default pattern, every space adjacent to a visible ASCII character starts a pre-token.
        """
        data, offsets = unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern == SPLIT_PATTERN:
            is_visible = (data > SPACE_BYTE) & (data < 0x7F)
            is_boundary[1:-2] = (data[1:-1] == SPACE_BYTE) & (
                is_visible[:-2] | is_visible[2:]
            )
        is_boundary[offsets] = True
        phrase_offsets = np.flatnonzero(is_boundary)
        return pack_bytes(data, phrase_offsets), np.searchsorted(
            phrase_offsets, offsets
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as bytes."""
        candidate_ids = self._id_in_slot[self._hash.slots(pretokens)]
        is_miss = pc.not_equal(self._token_of_id.take(candidate_ids), pretokens)
        get_cached = self._merged.get
        merged_ids = [
            get_cached(pretoken) or self._merge(pretoken)
            for pretoken in _to_list(pretokens.filter(is_miss))
        ]
        packed_ids = pack_bytes(candidate_ids, np.arange(len(pretokens) + 1))
        return pc.replace_with_mask(
            packed_ids, is_miss, pa.array(merged_ids, pa.binary())
        )

    def _merge(self, pretoken: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair until no merges remain. Parts are indexed by start offset."""
        size, get_rank = len(pretoken), self._ranks.get
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            # Point the merged right-hand part past the end to invalidate its heap entries.
            next_start[start], next_start[middle], prev_start[end] = end, size, start
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
            if (
                start
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
        ids, start = array("i"), 0
        while start < size:
            ids.append(get_rank(pretoken[start : next_start[start]]))
            start = next_start[start]
        packed_ids = ids.tobytes()
        if len(self._merged) < MERGE_CACHE_SIZE and size <= 32:
            self._merged[pretoken] = packed_ids
        return packed_ids


def _to_list(strings: pa.Array) -> list:
    return strings.to_numpy(zero_copy_only=False).tolist()


def _concatenate(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, part_offsets = unpack_bytes(parts)
    return pack_bytes(data, part_offsets[offsets])
