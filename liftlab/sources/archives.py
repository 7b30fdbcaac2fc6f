"""Read tables delivered as CSV members of ``.tar.gz`` archives.

``archives`` is a DataFrame with ``file_name`` and either binary ``content`` or a ``path`` from
which a task can stream a file of any size. Gzip is not splittable, so each archive is decompressed
only once, by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftlab.operators.joins import broadcast_if_small
from liftlab.schemas import string_schema
from liftlab.session import materialize, repartition_if_underparallelized
from liftlab.sources.tar_csv import (
    parse_csv_block,
    data_blocks,
    member_reports,
    open_archive,
)

ARCHIVE_ENCODING = "latin-1"

_ROWS_PER_BATCH = 32
_MAX_INFERRED_COLUMNS = 2_000


def _flat_map_archives(
    archives: DataFrame,
    fields_ddl: str,
    read_rows: Callable[[BinaryIO, str], Iterable[Sequence]],
    encoding: str,
) -> DataFrame:
    """Apply ``read_rows`` to each archive, prepending ``archive_no`` and ``file_name`` to rows."""
    schema = StructType.fromDDL(f"archive_no long, file_name string, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for archive_no, file_name, source in zip(*batch.columns):
                with open_archive(source.as_py()) as stream:
                    for row in read_rows(stream, encoding):
                        yield archive_no.as_py(), file_name.as_py(), *row

    def iter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = iter_rows(batches)
        while chunk := list(islice(row_iter, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    source_col = "content" if "content" in archives.columns else "path"
    indexed_df = archives.select(
        F.monotonically_increasing_id().alias("no"), "file_name", source_col
    )
    return indexed_df.mapInArrow(iter_batches, schema)


@dataclass(frozen=True)
class UnpackedArchives:
    """Checkpointed text blocks from archives, plus a ``reason`` row for each corrupt archive."""

    stored: DataFrame
    sound_blocks: DataFrame

    @classmethod
    def of(
        cls, archives: DataFrame, encoding: str = ARCHIVE_ENCODING
    ) -> UnpackedArchives:
        fields_ddl = "header array<string>, block string, reason string"
        blocks_df = materialize(
            _flat_map_archives(archives, fields_ddl, data_blocks, encoding)
        )
        corrupt_df = broadcast_if_small(
            blocks_df.filter("reason IS NOT NULL").select("archive_no")
        )
        # Repartition so that blocks are parsed on all cores even when there are few archives.
        return cls(
            blocks_df,
            repartition_if_underparallelized(blocks_df).join(
                corrupt_df, "archive_no", "left_anti"
            ),
        )

    @property
    def damaged(self) -> DataFrame:
        """The ``file_name`` and ``reason`` of each archive that cannot be fully extracted."""
        return self.stored.filter("reason IS NOT NULL").select("file_name", "reason")

    def columns(self) -> list[str]:
        """Return the header names of all members with data rows, ordered by earliest position."""
        header_rows = (
            self.sound_blocks.select(F.posexplode("header").alias("position", "name"))
            .groupBy("name")
            .agg(F.min("position").alias("position"))
            .orderBy("position", "name")
            .take(_MAX_INFERRED_COLUMNS + 1)
        )
        if len(header_rows) > _MAX_INFERRED_COLUMNS:
            raise ValueError(
                f"The archives have over {_MAX_INFERRED_COLUMNS} header names."
            )
        return [row.name for row in header_rows]

    def rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the distinct rows of all members as strings, matching ``columns`` by header name.

        Empty fields and columns missing from a member are null. A corrupt archive is excluded
        entirely, including its readable members. ``columns`` defaults to all header names.
        """
        column_names = list(columns or self.columns())
        if not column_names:
            raise ValueError("The archives have no header names; give a schema.")

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = zip(*batch.columns)
                tables = [
                    parse_csv_block(header.as_py(), text.as_py(), column_names)
                    for header, text in blocks
                ]
                yield from pa.concat_tables(tables).combine_chunks().to_batches()

        blocks_df = self.sound_blocks.select("header", "block")
        return blocks_df.mapInArrow(
            parse_batches, string_schema(*column_names)
        ).distinct()


def read_archive_rows(
    archives: DataFrame,
    columns: Sequence[str] | None = None,
    encoding: str = ARCHIVE_ENCODING,
) -> DataFrame:
    """Extract the archives and return their distinct rows. See ``UnpackedArchives.rows``."""
    return UnpackedArchives.of(archives, encoding).rows(columns)


def audit_archive_members(
    archives: DataFrame, encoding: str = ARCHIVE_ENCODING
) -> DataFrame:
    """Report whether each member is loaded or why it is not. Member 0 marks a corrupt archive."""
    fields_ddl = "member_no int, member_name string, size_bytes long, data_rows long, status string"
    return _flat_map_archives(archives, fields_ddl, member_reports, encoding).drop(
        "archive_no"
    )
