"""Executor-side reader for a single gzip-compressed tar archive of CSV files.

The archive is streamed in one pass, so neither it nor any member has to fit in memory.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import sys
import tarfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, TextIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop-to-Arrow URI scheme mapping for the file systems that a task can open directly.
STREAMABLE_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_READ_SIZE = 1 << 20
# Errors caused by corrupt content. Storage errors are not caught, so Spark retries the task.
_CORRUPT_ARCHIVE_ERRORS = (tarfile.TarError, gzip.BadGzipFile, EOFError, zlib.error)

# Matches from a quote at the start of a field to its closing quote or the end of the text.
_QUOTED_FIELD = re.compile(r'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*"?')


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt member header, which tarfile would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
            raise tarfile.ReadError(str(error)) from error


class _NonSeekableReader(io.RawIOBase):
    """Wraps a streamed tar member so it reports as non-seekable, which ``TextIOWrapper`` checks."""

    def __init__(self, data: BinaryIO) -> None:
        self.readinto = data.readinto

    def readable(self) -> bool:
        return True


def open_archive(source: bytes | str) -> BinaryIO:
    """Open an archive as a binary stream, given its bytes or its fully qualified Hadoop path."""
    if isinstance(source, bytes):
        return io.BytesIO(source)
    scheme, _, location = source.partition(":")
    filesystem, path = FileSystem.from_uri(
        f"{STREAMABLE_SCHEMES[scheme]}:{quote(location, '/:@')}"
    )
    return filesystem.open_input_stream(path, compression=None, buffer_size=_READ_SIZE)


def _iter_csv_records(text: TextIO) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(text))


def _iter_members(
    packed: BinaryIO, encoding: str
) -> Iterator[tuple[tarfile.TarInfo, list[str], Iterator[str]]]:
    """Yield each member with its CSV header and blocks. Corruption may only surface at the end."""
    with gzip.open(packed) as decompressed:
        with tarfile.open(
            fileobj=decompressed,
            mode="r|",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        ) as archive:
            for member in archive:
                data = archive.extractfile(member) if member.isreg() else io.BytesIO()
                text = io.TextIOWrapper(_NonSeekableReader(data), encoding, newline="")
                header = next(_iter_csv_records(text), [])
                yield member, header, (
                    b for b in iter_csv_blocks(text) if b.strip("\r\n")
                )
        # Drain the stream to verify the gzip checksum, which follows the end of the tar data.
        while decompressed.read(_READ_SIZE):
            pass


def iter_csv_blocks(text: TextIO, size: int = _READ_SIZE) -> Iterator[str]:
    """Yield CSV text in blocks of about ``size`` characters, split at unquoted newlines."""
    buffer = ""
    while chunk := text.read(max(size, len(buffer))):
        buffer += chunk
        line_end = buffer.rfind("\n")
        for start, stop in reversed(
            [field.span() for field in _QUOTED_FIELD.finditer(buffer)]
        ):
            if start < line_end < stop:
                line_end = buffer.rfind("\n", 0, start)
        if line_end >= 0:
            yield buffer[: line_end + 1]
            buffer = buffer[line_end + 1 :]
    if buffer:
        yield buffer


def data_blocks(packed: BinaryIO, encoding: str) -> Iterator[tuple]:
    """Yield ``(header, block, None)`` per block, ending with ``(None, None, error)`` if corrupt."""
    try:
        for _, header, blocks in _iter_members(packed, encoding):
            for block in blocks:
                yield header, block, None
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield None, None, f"{type(error).__name__}: {error}"


def parse_csv_block(header: list[str], block: str, columns: Sequence[str]) -> pa.Table:
    """Parse a CSV block into a table of the requested columns. Empty and missing fields are null.

    Arrow parses the block. Only records with too few or too many fields fall back to Python.
    """
    indices = [header.index(name) if name in header else None for name in columns]
    ragged_rows: list[list[str]] = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        # An unclosed quote extends to the end of the block, including the final line break.
        is_closed = _QUOTED_FIELD.sub("x", row.text + "\n").endswith("\n")
        text = row.text if is_closed else block[block.rfind(row.text) :]
        ragged_rows.extend(_iter_csv_records(io.StringIO(text, newline="")))
        return "skip"

    data = block.encode()
    names = [str(index) for index in range(len(header))]
    table = arrow_csv.read_csv(
        pa.py_buffer(data),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(data) + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    if ragged_rows:
        records = [
            {name: field for name, field in zip(names, row) if field}
            for row in ragged_rows
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])
    null_column = pa.nulls(len(table), pa.string())
    return pa.table(
        [null_column if index is None else table[index] for index in indices],
        list(columns),
    )


def member_reports(packed: BinaryIO, encoding: str) -> list[tuple]:
    """Return each member's number, name, size, row count and status, or one row if corrupt."""
    reports = []
    try:
        for number, (member, header, blocks) in enumerate(
            _iter_members(packed, encoding), start=1
        ):
            row_count = sum(
                len(parse_csv_block(header, block, header[:1])) for block in blocks
            )
            if not member.isreg():
                status = "not_a_file"
            elif member.size == 0:
                status = "empty"
            else:
                status = "loaded" if row_count else "no_rows"
            reports.append(
                (number, member.name.rstrip("/"), member.size, row_count, status)
            )
    except _CORRUPT_ARCHIVE_ERRORS:
        return [(0, None, None, None, "unreadable")]
    return reports
