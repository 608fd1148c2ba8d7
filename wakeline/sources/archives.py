"""Read raw text records from ZIP archives of CSV files.

Work is partitioned by archive member, so a large archive from one station is read by many tasks. Python only
decompresses each member, once, into line-aligned blocks; lines and fields are split in the JVM. Archives and large
members are never fully loaded into memory.
"""

from __future__ import annotations

import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lit, split, when
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.runtime import MEMBER_BYTES, materialize
from wakeline.sources.filesystem import list_file_uris, resolve_arrow_filesystem
from wakeline.sources.records import parse_fields, parse_header_positions, is_record

_BLOCK_BYTES = 4 << 20
_MAX_BUFFERED_BYTES = 32 << 20
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "1"}

# Exceptions raised by corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_MEMBER_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member_name": pa.string(),
        "member_no": pa.int32(),
        "size": pa.int64(),
        "crc": pa.int64(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(("archive", "member_name", "fault", "header", "text"), pa.string())
    | {"member_no": pa.int32()}
)


class StorageError(Exception):
    """An archive could not be read from storage. Unlike corruption, this fails the task so that Spark retries it."""


@contextmanager
def _wrap_storage_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(uri) from error


class _ArchiveFile(io.IOBase):
    """A file wrapper that keeps `zipfile` from mistaking storage errors for corruption."""

    def __init__(self, uri: str, file: pa.NativeFile) -> None:
        self._uri, self._file = uri, file

    def read(self, size: int | None = None) -> bytes:
        with _wrap_storage_errors(self._uri):
            return self._file.read(size)

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            # `zipfile` seeks before the start of a short file and expects the OSError that a regular file raises.
            raise OSError(str(error)) from error


@contextmanager
def _open_archive(uri: str) -> Iterator[zipfile.ZipFile]:
    with _wrap_storage_errors(uri):
        filesystem, path = resolve_arrow_filesystem(uri)
        file = filesystem.open_input_file(path)
    with file, zipfile.ZipFile(_ArchiveFile(uri, file)) as archive:
        yield archive


def _list_archive_members(uri: str) -> list[dict]:
    try:
        with _open_archive(uri) as archive:
            entries = archive.infolist()
    except _CORRUPT_ARCHIVE_ERRORS:
        return [{"archive": uri, "member_name": "", "size": 0}]
    return [
        {
            "archive": uri,
            "member_name": entry.filename,
            "member_no": member_no,
            "size": entry.file_size,
            "crc": entry.CRC,
        }
        for member_no, entry in enumerate(entries)
        if not entry.is_dir()
    ]


def _list_member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["archive"].to_pylist():
            yield pa.RecordBatch.from_pylist(_list_archive_members(uri), _MEMBER_SCHEMA)


def _read_entry_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[dict]:
    """Yield a member in line-aligned blocks. Any `fault` comes last, as only the checksum may reveal corruption."""
    try:
        with archive.open(entry) as stream:
            header = stream.readline().decode(errors="replace").rstrip("\n")
            while entry.file_size:
                block = stream.read(_BLOCK_BYTES) + stream.readline()
                yield {"header": header, "text": block.decode(errors="replace")}
                if len(block) < _BLOCK_BYTES:
                    return
        yield {"fault": "empty"}
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"fault": "unreadable"}


def _read_archive_blocks(
    uri: str, member_nos: list[int | None], holds_back: bool
) -> Iterator[dict]:
    """Yield member blocks. `holds_back` buffers each member until its CRC check and drops its text if it is corrupt."""
    if member_nos == [None]:
        yield {"archive": uri, "member_name": "", "fault": "unreadable"}
        return
    with _open_archive(uri) as archive:
        for member_no in member_nos:
            entry = archive.infolist()[member_no]
            blocks = _read_entry_blocks(archive, entry)
            if holds_back and "fault" in (blocks := list(blocks))[-1]:
                blocks = blocks[-1:]
            for block in blocks:
                yield {
                    "archive": uri,
                    "member_name": entry.filename,
                    "member_no": member_no,
                } | block


def _decompress_batches(
    holds_back: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (member for batch in batches for member in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for uri, group in groupby(members, itemgetter("archive")):
        for block in _read_archive_blocks(
            uri, [member["member_no"] for member in group], holds_back
        ):
            buffer.append(block)
            buffered_bytes += len(block.get("text", ""))
            if buffered_bytes >= _BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def list_members(spark: SparkSession, location: str) -> DataFrame:
    """List the members of the archives at a file, folder or glob, reading only their central directories.

    An archive that cannot be opened produces one row with an empty `member_name` and a null `member_no`.
    """
    archives = list_file_uris(spark, location).toDF("archive")
    return materialize(
        archives.mapInArrow(_list_member_batches, from_arrow_schema(_MEMBER_SCHEMA))
    )


def _read_member_blocks(members: DataFrame) -> DataFrame:
    spark = members.sparkSession
    total_bytes, max_member_bytes = (
        size or 0 for size in members.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = max(
        math.ceil(total_bytes / MEMBER_BYTES.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    buffer_limit = min(
        max(total_bytes // num_partitions, _BLOCK_BYTES), _MAX_BUFFERED_BYTES
    )

    def decompress(df: DataFrame, holds_back: bool) -> DataFrame:
        partitioned = df.repartition(
            num_partitions, "archive", "member_no"
        ).sortWithinPartitions("archive", "member_no")
        return partitioned.mapInArrow(
            partial(_decompress_batches, holds_back), from_arrow_schema(_BLOCK_SCHEMA)
        )

    if max_member_bytes <= buffer_limit:
        return decompress(members, True)
    # Only one task can decompress a member, but parsing costs far more. Materializing large members in small row groups
    # lets their blocks be parsed in parallel, and lets the blocks of corrupt members be filtered out.
    is_large = col("size") > buffer_limit
    join_keys = ["archive", "member_no"]
    blocks = materialize(
        decompress(members.where(is_large), False), options=_SMALL_ROW_GROUPS
    )
    faults = materialize(blocks.where(col("fault").isNotNull()))
    valid_blocks = blocks.join(faults.select(*join_keys), join_keys, "left_anti")
    return (
        decompress(members.where(~is_large), True)
        .unionByName(valid_blocks)
        .unionByName(faults)
    )


def read_member_lines(members: DataFrame) -> DataFrame:
    """Read each member's lines after the header, with its `status` and `positions`. Every member has at least one row.

    The status is 'ok', 'missing_columns', 'empty' or 'unreadable'.
    """
    blocks = _read_member_blocks(members).withColumn(
        "positions", parse_header_positions(col("header"))
    )
    status = coalesce(
        "fault", when(col("positions").isNull(), "missing_columns"), lit("ok")
    )
    return blocks.withColumn("status", status).select(
        "archive",
        "member_name",
        "status",
        "positions",
        explode_outer(split("text", "\n")).alias("line"),
    )


def read_member_records(members: DataFrame) -> DataFrame:
    """Read records from the listed members, with their `archive` and `member_name`. Invalid members are skipped."""
    return parse_fields(read_member_lines(members).where(is_record()).drop("status"))


def read_archive_records(spark: SparkSession, location: str) -> DataFrame:
    """Read records from every member of the archives at a file, folder or glob, regardless of member extension."""
    return read_member_records(list_members(spark, location))
