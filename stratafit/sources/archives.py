"""Read text members of zip archives.

Zip members are not splittable, so Python decompresses each one sequentially and emits blocks of
complete lines. The blocks are shuffled before parsing, which distributes the parsing of a single
very large archive across the cluster.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stratafit.functions.sql import text

BLOCK_BYTES = 2**20
# Requested members up to this size are cached during the integrity check. Larger ones are decompressed again.
MAX_CACHED_BYTES = 64 * 2**20

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "damage": pa.string(),
        "digest": pa.string(),
        "member": pa.string(),
        "first_line_no": pa.int64(),
        "lines": pa.string(),
    }
)

# Exceptions that zipfile and its decompressors raise on corrupt or invalid archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack(
    archives: DataFrame, members: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Validate each archive and split the requested members of valid archives into blocks of lines.

    Each archive produces one metadata row with a null `member`. It holds the error in `damage` if
    the archive is corrupt, and the SHA-256 `digest` otherwise. Each member found produces at
    least one block.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_size = [], 0
            for archive, content in zip(
                batch.drop_columns("zip_bytes").to_pylist(), batch["zip_bytes"]
            ):
                for block in _iter_archive_blocks(
                    content.as_py() or b"", members, block_bytes
                ):
                    rows.append(archive | block)
                    buffered_size += len(block.get("lines", ""))
                    if buffered_size >= block_bytes:
                        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
                        rows, buffered_size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)

    return (
        archives.select("archive_id", "file_name", "zip_bytes")
        .mapInArrow(unpack_batches, from_arrow_schema(_BLOCK_SCHEMA))
        .repartition("archive_id", "first_line_no")
    )


def get_archive_metadata(blocks: DataFrame) -> DataFrame:
    """Return one row per unpacked archive with `archive_id`, `file_name`, `damage` and `digest`."""
    return blocks.where("member IS NULL").select(
        "archive_id", "file_name", "damage", "digest"
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into `raw_line` and a 1-based `line_no`; both are null for metadata rows and empty members."""
    exploded = blocks.selectExpr(
        "* EXCEPT (lines)", r"posexplode_outer(split(lines, '\n')) AS (i, raw_line)"
    )
    return exploded.selectExpr(
        "* EXCEPT (first_line_no, i)", "first_line_no + i AS line_no"
    )


def select_member_lines(lines: DataFrame, member: str) -> DataFrame:
    """Select one member's `archive_id`, `line_no` and `raw_line` from the output of `explode_block_lines`."""
    return lines.where(f"member = {text(member)} AND raw_line IS NOT NULL").select(
        "archive_id", "line_no", "raw_line"
    )


def _iter_archive_blocks(
    content: bytes, members: Sequence[str], block_bytes: int
) -> Iterator[dict]:
    cache = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            # Reading a member to its end verifies its checksum.
            with archive.open(entry) as stream:
                if entry.filename in members and entry.file_size <= MAX_CACHED_BYTES:
                    cache[entry] = io.BytesIO(stream.read())
                while stream.read(block_bytes):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"damage": f"{type(error).__name__}: {error}"}
        return
    yield {"damage": None, "digest": hashlib.sha256(content).hexdigest()}
    for member in members:
        if member in archive.namelist():
            yield from _iter_member_blocks(
                cache.get(archive.getinfo(member)) or archive.open(member),
                member,
                block_bytes,
            )


def _iter_member_blocks(
    stream: BinaryIO, member: str, block_bytes: int
) -> Iterator[dict]:
    line_no = 1
    with stream:
        while block := stream.read(block_bytes) + stream.readline():
            lines = block.removesuffix(b"\n").decode("utf-8", errors="replace")
            yield {"member": member, "first_line_no": line_no, "lines": lines}
            line_no += lines.count("\n") + 1
    if line_no == 1:
        yield {"member": member}
