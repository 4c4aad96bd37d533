"""Broadcast and aggregation of large sparse arrays, serialising only their non-zero entries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import fields
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.storage.scratch import coalesce_side_table

N_CHUNKS = 64
# Maximum number of partial results that a task merges for one chunk.
FAN_IN = 64


def pack_sparse(array: np.ndarray) -> bytes:
    """Serialise an array as a bitmap of its non-zero entries followed by their values, compressed with zstd."""
    is_nonzero = array.ravel() != 0
    sink = pa.BufferOutputStream()
    # Group bytes by position (byte shuffle) so that the high bytes of small numbers compress well.
    byte_planes = array.ravel()[is_nonzero].view(np.uint8).reshape(-1, array.itemsize).T
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(np.packbits(is_nonzero).tobytes() + byte_planes.copy().tobytes())
    return sink.getvalue().to_pybytes()


def unpack_sparse(
    packed: bytes, dtype: np.dtype, shape: int | tuple[int, ...]
) -> np.ndarray:
    """Deserialise an array written by `pack_sparse`."""
    array = np.zeros(shape, dtype)
    data = np.frombuffer(pa.input_stream(pa.py_buffer(packed), "zstd").read(), np.uint8)
    bitmap, byte_planes = np.split(data, [math.ceil(array.size / 8)])
    nonzero_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    array.ravel()[nonzero_indices] = (
        np.stack(np.split(byte_planes, array.itemsize), axis=1).ravel().view(dtype)
    )
    return array


class SparseBroadcast:
    """Broadcasts a dataclass of bounded-size arrays. Each executor fetches it once and reuses it across tasks and jobs."""

    def __init__(self, spark: SparkSession, value: Any):
        self._kind = type(value)
        arrays = (getattr(value, field.name) for field in fields(value))
        self._packed = spark.sparkContext.broadcast(
            [(pack_sparse(a), a.dtype, a.shape) for a in arrays]
        )

    @cached_property
    def value(self) -> Any:
        """The deserialised dataclass, for use inside a task."""
        return self._kind(*(unpack_sparse(*packed) for packed in self._packed.value))

    def destroy(self) -> None:
        """Destroy the broadcast variable. Plans that reference it can no longer be executed."""
        self._packed.destroy()


def tree_sum_counts(
    rows: DataFrame,
    n_tasks: int,
    count: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `count` to each of up to `n_tasks` partitions and sum the resulting arrays of length `size`.

    The arrays are split into chunks, and each chunk is summed by tree aggregation.
    """
    chunk_size = size // N_CHUNKS
    schema = "source int, chunk int, counts binary"

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            pack_sparse(chunk.astype(np.int64))
            for chunk in count(batches).reshape(N_CHUNKS, chunk_size)
        ]
        yield pa.record_batch(
            {"chunk": np.arange(N_CHUNKS, dtype=np.int32), "counts": chunks}
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            unpack_sparse(packed.as_py(), np.int64, chunk_size)
            for packed in partials["counts"]
        )
        return (
            partials.slice(0, 1)
            .select(["source", "chunk"])
            .append_column("counts", [[pack_sparse(total)]])
        )

    sums = rows.coalesce(n_tasks).mapInArrow(
        count_partition, "chunk int, counts binary"
    )
    sums = sums.withColumn("source", F.spark_partition_id())
    n_sources = n_tasks
    while n_sources > 1:
        n_sources = math.ceil(n_sources / FAN_IN)
        grouped = sums.withColumn("source", F.col("source") % n_sources).groupBy(
            "source", "chunk"
        )
        sums = coalesce_side_table(grouped.applyInArrow(merge_counts, schema))
    total = np.zeros((N_CHUNKS, chunk_size), np.int64)
    for row in sums.toArrow().to_pylist():
        total[row["chunk"]] = unpack_sparse(row["counts"], np.int64, chunk_size)
    return total.ravel()
