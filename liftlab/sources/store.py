"""Versioned Parquet tables that jobs can update safely without overwriting or deleting files.

Each write goes to a new directory named after its version range, and becomes visible only once
Spark writes the ``_SUCCESS`` marker. If a job fails midway, readers still see the previous version.
Writing an existing version is a no-op, so reruns are idempotent. A table supports only one writer
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlab.operators.joins import (
    KeyBloomFilter,
    join_null_safe,
    key_hash_sql,
    bloom_prefilter,
)
from liftlab.sources.filesystem import matching_paths, size_in_bytes

VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_cleared"

# At or above this size, key lookups prune files and prefilter rows with a Bloom filter.
SCREEN_FROM_BYTES = 32 << 20
# Spark's default codec, Snappy, cannot compress random IDs, which make up most of the data.
COMPRESSION = "zstd"


class _TablePart(NamedTuple):
    """A directory holding the net changes of versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


_listing_cache: ContextVar[dict[str, list[_TablePart]]] = ContextVar("listings")


@contextmanager
def listed_once() -> Iterator[None]:
    """Cache each table's version listing within the block, which must be its only writer."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


class VersionedTable:
    """A versioned table at ``path``. Commits upsert by ``key``, or append if there is no key.

    A commit writes only the incoming rows. Once a read would span more than ``max_parts``
    directories, the most recent are compacted into one. ``encoding`` holds Parquet writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_parts: int = 16,
        encoding: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_parts = max_parts
        self._encoding = {"compression": COMPRESSION, **(encoding or {})}
        self._schema: StructType | None = None
        self._sizes: dict[_TablePart, int] = {}

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({part.last for part in self._parts()})

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def exists(self, as_of: int | None = None) -> bool:
        return bool(self._chain(as_of))

    def replace(
        self, rows: DataFrame, version: int | None = None, **write_options: object
    ) -> int:
        """Write ``rows`` as a full snapshot in a new version and return the version number.

        ``write_options`` are passed to the Parquet writer, for example ``partitionBy="status"``.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version >= next_version:
            self._write(self._stamped(rows, version), 0, version, **write_options)
        return version

    def commit(
        self,
        rows: DataFrame,
        version: int | None = None,
        cleared: DataFrame | None = None,
    ) -> int:
        """Commit ``rows`` as a new version and return the version number.

        In a keyed table, they replace all existing rows with the same keys. Existing rows for the
        keys in ``cleared`` are also deleted.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version >= next_version:
            self._write(self._stamped(rows, version, cleared), version, version)
            self._fold_recent_parts()
        return version

    def read(
        self,
        as_of: int | None = None,
        keys: DataFrame | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest), optionally filtered to ``keys``.

        ``with_version`` keeps a keyed table's ``VERSION_COLUMN``, the commit that wrote each row.
        """
        rows = self._live(self._net_rows(self._chain(as_of), keys)).drop(
            _TOMBSTONE_COLUMN
        )
        return rows if with_version else rows.drop(VERSION_COLUMN)

    def covering(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return a superset of the rows matching ``keys``, for use as one side of a join.

        Large tables are prefiltered with a Bloom filter, leaving few non-matching rows. If the
        table has no key, all columns of ``keys`` are matched.
        """
        return self._screened(self.read(as_of), keys, as_of)

    def keys_covering(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the key columns of ``covering``, keeping superseded rows to avoid a shuffle."""
        return self._screened(
            self._scan(self._chain(as_of)).select(*self.key), keys, as_of
        )

    def history(self, as_of: int, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys`` without filtering out superseded ones.

        Cheaper than ``read`` when the caller can tolerate stale rows.
        """
        return self._live(self._scan(self._chain(as_of), keys)).drop(
            _TOMBSTONE_COLUMN, VERSION_COLUMN
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a single commit."""
        commit_parts = [
            part for part in self._parts() if part.first == part.last == version
        ]
        return self._live(self._scan(commit_parts[:1])).drop(
            _TOMBSTONE_COLUMN, VERSION_COLUMN
        )

    def folders(self) -> list[str]:
        """Return the directories of the latest version. After ``replace`` there is only one."""
        return [part.path for part in self._chain(None)]

    def superseded_folders(self, keep_from: int) -> list[str]:
        """Return directories not needed by version ``keep_from`` or later, for retention cleanup."""
        retained_parts = set(self._chain(keep_from))
        return [
            p.path
            for p in self._parts()
            if p.last < keep_from and p not in retained_parts
        ]

    def _parts(self) -> list[_TablePart]:
        listings = _listing_cache.get({})
        if self.path not in listings:
            listings[self.path] = []
            for marker in matching_paths(self.spark, f"{self.path}/v*-*-*/_SUCCESS"):
                part_dir = marker.rpartition("/")[0]
                first, last, _ = part_dir.rpartition("/v")[2].split("-")
                listings[self.path].append(_TablePart(int(first), int(last), part_dir))
        return sorted(listings[self.path])

    def _chain(self, as_of: int | None) -> list[_TablePart]:
        """Return the minimal set of parts needed to read version ``as_of``, oldest first."""
        parts: list[_TablePart] = []
        for part in sorted(self._parts(), key=lambda p: (-p.last, p.first)):
            if as_of is None or part.last <= as_of:
                parts.append(part)
                as_of = part.first - 1
        return parts[::-1]

    def _scan(
        self, parts: Sequence[_TablePart], keys: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            raise FileNotFoundError(
                f"The table at {self.path} has no such completed version."
            )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        rows = reader.parquet(*(part.path for part in parts))
        self._schema = rows.schema
        if keys is None:
            return rows
        lookup_keys = keys.select(*self.key).distinct()
        if self._is_large(parts):
            rows = bloom_prefilter(
                self._files_holding(rows, keys), lookup_keys, self.key
            )
        return join_null_safe(rows, lookup_keys, self.key, "left_semi")

    def _screened(
        self, rows: DataFrame, keys: DataFrame, as_of: int | None
    ) -> DataFrame:
        key_cols = self.key or keys.columns
        return (
            bloom_prefilter(rows, keys, key_cols)
            if self._is_large(self._chain(as_of))
            else rows
        )

    def _files_holding(self, scan: DataFrame, keys: DataFrame) -> DataFrame:
        """Prune ``scan`` to the files containing ``keys``, found by reading only the key columns."""
        candidates = bloom_prefilter(
            scan.select(*self.key, "_metadata.file_path"), keys, self.key
        )
        hash_expr = f"{key_hash_sql(self.key)} AS digest"
        key_hashes = keys.selectExpr(hash_expr).distinct()
        matches = candidates.selectExpr(hash_expr, "file_path").join(
            key_hashes, "digest", "left_semi"
        )
        files = matches.select("file_path").distinct()
        return scan.filter(
            F.col("_metadata.file_path").isin([path for (path,) in files.collect()])
        )

    def _is_large(self, parts: Sequence[_TablePart]) -> bool:
        for part in set(parts) - set(self._sizes):
            self._sizes[part] = size_in_bytes(self.spark, part.path)
        return sum(self._sizes[part] for part in parts) >= SCREEN_FROM_BYTES

    def _net_rows(
        self, parts: Sequence[_TablePart], keys: DataFrame | None = None
    ) -> DataFrame:
        if not self.key or len(parts) <= 1:
            return self._scan(parts, keys)
        if keys is not None or not self._is_large(parts):
            return self._newest(self._scan(parts, keys))
        # Rank only the keys written by multiple commits, so that all other rows avoid a shuffle.
        rows = self._scan(parts)
        base_df = self._scan(parts[:1])
        delta_df = self._scan(parts[1:])
        candidates = bloom_prefilter(base_df, delta_df, self.key).unionByName(delta_df)
        updated_keys = KeyBloomFilter.of(
            candidates, self.key, f"min({VERSION_COLUMN}) < max({VERSION_COLUMN})"
        )
        return updated_keys.misses(rows).unionByName(
            self._newest(updated_keys.hits(rows))
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(F.desc(VERSION_COLUMN))
        ranked_df = rows.withColumn("_rank", F.rank().over(version_window))
        return ranked_df.filter("_rank = 1").drop("_rank")

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"NOT {_TOMBSTONE_COLUMN}") if self.key else rows

    def _stamped(
        self, rows: DataFrame, version: int, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Add version metadata and tombstones for a keyed table. Unkeyed rows are left as is."""
        if not self.key:
            return rows
        rows = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if cleared is not None:
            tombstones = (
                cleared.select(*self.key)
                .distinct()
                .withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return rows.withColumn(VERSION_COLUMN, F.expr(f"bigint({version})"))

    def _write(
        self, rows: DataFrame, first: int, last: int, **write_options: object
    ) -> None:
        part_dir = f"{self.path}/v{first:09d}-{last:09d}-{uuid.uuid4().hex}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**self._encoding).save(part_dir, "parquet", **write_options)
        _listing_cache.get({}).get(self.path, []).append(
            _TablePart(first, last, part_dir)
        )
        self._schema = rows.schema

    def _fold_recent_parts(self) -> None:
        """Compact recent parts once the latest version spans more than ``max_parts``.

        To limit write amplification, compaction starts at the oldest part whose successors total
        at least half its size. If there is none, only the last two parts are merged.
        """
        parts = self._chain(None)
        if len(parts) <= self.max_parts:
            return
        sizes = [size_in_bytes(self.spark, part.path) for part in parts]
        candidate_starts = (
            i for i, size in enumerate(sizes[:-1]) if 2 * sum(sizes[i + 1 :]) >= size
        )
        start = next(candidate_starts, len(parts) - 2)
        rows = self._net_rows(parts[start:])
        self._write(
            self._live(rows) if start == 0 else rows, parts[start].first, parts[-1].last
        )


def publish(rows: DataFrame, path: str, **write_options: object) -> DataFrame:
    """Write ``rows`` as a new snapshot of the table at ``path`` and read that version back."""
    table = VersionedTable(rows.sparkSession, path)
    return table.read(as_of=table.replace(rows, **write_options))
