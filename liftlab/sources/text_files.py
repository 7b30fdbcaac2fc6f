"""Read text files into a DataFrame with one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.session import get_parallelism

# Below this size, parsing a gzip file in a single task is faster than repartitioning its lines.
LARGE_GZIP_BYTES = 16 << 20

Paths = str | Sequence[str]


def as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _select_lines_with_file_name(text: DataFrame) -> DataFrame:
    return text.selectExpr("_metadata.file_name AS file_name", "value AS raw_line")


def has_oversized_gzip(spark: SparkSession, paths: Paths, **options: str) -> bool:
    """Return whether a gzip file, which is not splittable, far exceeds the mean bytes per task."""
    files = spark.read.format("binaryFile").options(**options).load(as_list(paths))
    max_gzip_bytes = "max(length) FILTER (WHERE path LIKE '%.gz')"
    bytes_per_task = f"sum(length) / {spark.sparkContext.defaultParallelism}"
    is_oversized = f"({max_gzip_bytes} > greatest({LARGE_GZIP_BYTES}, 2 * {bytes_per_task})) IS TRUE"
    return files.selectExpr(is_oversized).first()[0]


def read_lines(spark: SparkSession, paths: Paths, **options: str) -> DataFrame:
    """Read plain or compressed text files as ``file_name`` and ``raw_line`` columns.

    If a gzip file is oversized, the lines are repartitioned so that its task only decompresses.
    """
    lines = _select_lines_with_file_name(
        spark.read.options(**options).text(as_list(paths))
    )
    if has_oversized_gzip(spark, paths, **options):
        # A file's lines get the same IDs on every attempt, so retries partition deterministically.
        num_partitions = max(lines.rdd.getNumPartitions(), get_parallelism(spark))
        return lines.repartition(num_partitions, F.monotonically_increasing_id())
    return lines


def read_lines_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the text files in a directory as ``file_name`` and ``raw_line`` columns."""
    return _select_lines_with_file_name(spark.readStream.options(**options).text(path))
