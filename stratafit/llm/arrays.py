"""NumPy helpers for hashing and for ragged arrays stored as flat values with row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.functions.arrays import GOLDEN_RATIO_64, mix, concat_ranges

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def random_odd_multipliers(seed: int, *shape: int) -> np.ndarray:
    """Generate seeded pseudorandom odd 64-bit integers. Multiplying by any of them permutes the hash space."""
    counters = np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return (mix(counters * GOLDEN_RATIO_64) | 1).reshape(shape)


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a little-endian integer at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte span."""
    chunks = sliding_byte_windows(data, "<u8")
    lengths = ends - starts
    hashes = mix(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * (concat_ranges(n_tail_chunks) + 1)
    tail_chunks = (
        chunks[starts[span_idx] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix(tail_chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new row offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix. Null lists are treated as empty."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    padded = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = values
    return padded


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in an Arrow string or binary array, along with the row offsets."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
