"""Load source files into named tables and export results."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlab.sources.archives import ARCHIVE_ENCODING, read_archive_rows
from liftlab.sources.csv_lines import CSV_DIALECT
from liftlab.sources.filesystem import list_file_uris, get_scheme
from liftlab.sources.tar_csv import STREAMABLE_SCHEMES
from liftlab.sources.text_files import Paths, as_list

JSON, CSV, ARCHIVE = "json", "csv", "archive"

FORMAT_BY_EXTENSION = {
    ".json": JSON,
    ".json.gz": JSON,
    ".jsonl": JSON,
    ".jsonl.gz": JSON,
    ".csv": CSV,
    ".csv.gz": CSV,
    ".tar.gz": ARCHIVE,
    ".tgz": ARCHIVE,
}


class SourceError(ValueError):
    """A source is missing, has an unknown format or lacks a needed column."""


def _conform_to_schema(
    raw_df: DataFrame, schema: StructType | None, paths: Paths
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them. Invalid values become null."""
    if schema is None:
        return raw_df
    missing = [name for name in schema.names if name not in raw_df.columns]
    if missing:
        raise SourceError(f"The files at {paths} lack the columns {missing}.")
    return raw_df.select(*(F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema))


def read_json(
    spark: SparkSession, paths: Paths, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read all rows of JSON Lines files. If no schema is given, an extra pass infers one."""
    return spark.read.options(**options).json(as_list(paths), schema)


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read and deduplicate CSV files. Values are untrimmed strings unless ``schema`` casts them.

    Columns are matched by header name and are null for files that lack them. Quoted fields may
    span lines, so each file is read by a single task, as it would be with gzip anyway. Pass
    ``multiLine="false"`` to let Spark split large uncompressed files.
    """
    defaults = {
        **CSV_DIALECT,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
    }
    dfs = (
        spark.read.options(**defaults | options).csv(path_group)
        for path_group in _group_paths_by_header(spark, as_list(paths), options)
    )
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return _conform_to_schema(df.distinct(), schema, paths)


def _group_paths_by_header(
    spark: SparkSession, paths: list[str], options: Mapping[str, str]
) -> list[list[str]]:
    """Group files by header line, returning ``[paths]`` if they all have the same header."""
    lines_df = spark.read.options(**options).text(paths)
    if len(lines_df._jdf.inputFiles()) < 2:
        return [paths]
    headers_df = (
        lines_df.selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS place"
        )
        .filter("_metadata.file_block_start = 0 AND value != ''")
        .groupBy("file_path")
        .agg(F.min_by("value", "place").alias("header"))
    )
    if headers_df.select("header").distinct().count() < 2:
        return [paths]
    groups = sorted(
        headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    )
    return [[_escape_glob(unquote(uri)) for uri in uris] for _, uris in groups]


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


def read_archives(
    spark: SparkSession, paths: Paths, by_path: bool = True, **options: str
) -> DataFrame:
    """Return each archive's ``file_name`` and ``path`` so that tasks can stream files of any size.

    If ``by_path`` is false, or only Spark can access the file system, each file's binary
    ``content`` is returned instead. In that case Spark rejects files larger than 2 GiB.
    """
    files_df = spark.read.format("binaryFile").options(**options).load(as_list(paths))
    schemes = {get_scheme(spark, path) for path in as_list(paths)}
    source_col = "path" if by_path and schemes <= set(STREAMABLE_SCHEMES) else "content"
    return files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"), source_col
    )


def read_tar_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | None = None,
    encoding: str = ARCHIVE_ENCODING,
    **options: str,
) -> DataFrame:
    """Read and deduplicate archived CSV files. Values are strings unless ``schema`` casts them."""
    columns = schema.names if schema else None
    df = read_archive_rows(read_archives(spark, paths, **options), columns, encoding)
    return _conform_to_schema(df, schema, paths)


@dataclass
class Source:
    """A table's source files: their format, their extensions and the input paths containing them."""

    table: str
    format: str
    endings: set[str] = field(default_factory=set)
    paths: list[str] = field(default_factory=list)

    @property
    def options(self) -> dict[str, str]:
        """Reader options that select only this table's files under ``paths``."""
        escaped_table = _escape_glob(self.table)
        patterns = [
            f"{escaped_table}{infix}{ext}"
            for ext in sorted(self.endings)
            for infix in ("", ".*")
        ]
        return {
            "pathGlobFilter": "{" + ",".join(patterns) + "}",
            "recursiveFileLookup": "true",
        }

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        reader = {JSON: read_json, CSV: read_csv, ARCHIVE: read_tar_csv}[self.format]
        return reader(spark, self.paths, schema, **self.options)


def find_sources(spark: SparkSession, paths: Paths) -> dict[str, Source]:
    """Discover the files under ``paths`` (files, directories or globs) and group them by table.

    The table name is the file name up to the first dot, and the extension determines the format.
    """
    sources: dict[str, Source] = {}
    for path in sorted(set(as_list(paths))):
        file_names = sorted(
            unquote(uri.rpartition("/")[2]) for uri in list_file_uris(spark, path)
        )
        if not file_names:
            raise SourceError(f"There are no files at {path}.")
        for file_name in file_names:
            extension = next(filter(file_name.endswith, FORMAT_BY_EXTENSION), None)
            if extension is None:
                supported = ", ".join(FORMAT_BY_EXTENSION)
                raise SourceError(
                    f"{file_name} has an unknown format; known endings are {supported}."
                )
            table = file_name.partition(".")[0]
            file_format = FORMAT_BY_EXTENSION[extension]
            source = sources.setdefault(table, Source(table, file_format))
            if source.format != file_format:
                raise SourceError(
                    f"Table {table} has both {source.format} and {file_format}."
                )
            source.endings.add(extension)
            if source.paths[-1:] != [path]:
                source.paths.append(path)
    return sources


def load_tables(
    spark: SparkSession, paths: Paths, schemas: Mapping[str, StructType] | None = None
) -> dict[str, DataFrame]:
    """Read each table discovered by ``find_sources``, applying its schema if one is given."""
    sources = find_sources(spark, paths)
    return {
        name: source.read(spark, (schemas or {}).get(name))
        for name, source in sources.items()
    }


def write_table(
    df: DataFrame, path: str, format: str = "parquet", **options: str
) -> None:
    """Write ``df`` to a new directory. CSV output has a header and the ``read_csv`` dialect."""
    defaults = {**CSV_DIALECT, "header": "true"} if format == CSV else {}
    df.write.format(format).options(**{**defaults, **options}).save(path)
