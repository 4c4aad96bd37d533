"""Pack rows with the same block key into compressed batches, each shuffled as a single row.

Spark shuffles each row separately, with its key and at least eight bytes per field.
In a compressed columnar batch, a count takes a few bits and the key is sent only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

PARCELS_SCHEMA = "cell bigint, shard bigint, _parcel binary"
ROWS_PER_PARCEL = 2**13
# Approximate number of rows that a task sorts and packs at a time.
ROWS_PER_PACKING = 2**17

# The lowest compression levels miss the short byte sequences that doubles have in common.
_CODEC, _LEVEL = "zstd", 5
# Each compressed batch is prefixed with its uncompressed size.
_SIZE_BYTES = 8


@dataclass(frozen=True)
class RowBatchCodec:
    """Packs and unpacks rows keyed by `cell` and `shard`, with `contents` as the payload schema."""

    contents: pa.Schema

    @classmethod
    def of(cls, rows: DataFrame) -> RowBatchCodec:
        """Create a codec for all columns except the `cell` and `shard` keys."""
        return cls(to_arrow_schema(rows.drop("cell", "shard").schema.toNullable()))

    def packed(self, rows: DataFrame) -> DataFrame:
        """Pack a DataFrame into compressed batches. Worthwhile when rows are already clustered by key."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, ROWS_PER_PACKING):
                yield from self.pack(chunk).to_batches()

        return rows.mapInArrow(pack_batches, PARCELS_SCHEMA)

    def pack(self, rows: pa.Table) -> pa.Table:
        """Pack an Arrow table into compressed batches within a task."""
        cell, shard = (np.asarray(rows[name], np.int64) for name in ("cell", "shard"))
        order = np.lexsort([shard, cell])
        cell, shard = cell[order], shard[order]
        is_batch_start = np.arange(len(rows)) % ROWS_PER_PARCEL == 0
        is_batch_start[1:] |= (cell[1:] != cell[:-1]) | (shard[1:] != shard[:-1])
        starts = np.flatnonzero(is_batch_start)
        payload = rows.select(self.contents.names).cast(self.contents).take(order)
        compressed_batches = [
            _compress_batch(payload[start:end])
            for start, end in pairwise([*starts, len(rows)])
        ]
        return pa.table(
            {
                "cell": cell[starts],
                "shard": shard[starts],
                "_parcel": pa.array(compressed_batches, pa.binary()),
            }
        )

    def unpack(self, packed_table: pa.Table) -> pa.Table:
        """Decompress the batches into one table, including any rows that were shuffled unpacked."""
        batches = [
            _decompress_batch(compressed, self.contents)
            for compressed in packed_table["_parcel"].drop_null().to_pylist()
        ]
        if packed_table["_parcel"].null_count:
            unpacked_rows = packed_table.filter(packed_table["_parcel"].is_null())
            batches += (
                unpacked_rows.select(self.contents.names)
                .cast(self.contents)
                .to_batches()
            )
        return pa.Table.from_batches(batches, self.contents).combine_chunks()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about `n_rows` rows."""
    non_empty = filter(len, batches)
    for first in non_empty:
        yield pa.Table.from_batches([first, *islice(non_empty, n_rows // len(first))])


def _compress_batch(rows: pa.Table) -> bytes:
    [batch] = rows.combine_chunks().to_batches()
    serialized = batch.serialize()
    return serialized.size.to_bytes(_SIZE_BYTES) + pa.Codec(_CODEC, _LEVEL).compress(
        serialized, asbytes=True
    )


def _decompress_batch(compressed: bytes, schema: pa.Schema) -> pa.RecordBatch:
    serialized = pa.Codec(_CODEC).decompress(
        compressed[_SIZE_BYTES:], int.from_bytes(compressed[:_SIZE_BYTES])
    )
    return pa.ipc.read_record_batch(serialized, schema)
