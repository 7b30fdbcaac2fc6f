"""Read Parquet tables as streams, either live or replayed to backfill a job's tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftlab.sources.filesystem import is_file
from liftlab.sources.store import COMPRESSION

# Maximum input size per micro-batch, which also bounds the reprocessing after a failure.
MAX_BATCH_BYTES = 64 << 30

# By default, Spark ignores files more than a week older than the newest file it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

_ROWS_PER_FILE = 1_000_000
_MIN_FILES, _MAX_BATCH_SHARE = 12, 0.45


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream all existing and new Parquet files in the directory ``path``.

    Each batch reads whole files, oldest first, up to ``batch_bytes`` but always at least one file.
    """
    reader = spark.readStream.schema(schema).options(
        **ALL_FILES_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(path)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a Parquet file or directory as multiple micro-batches, regardless of its file layout.

    Each call first splits any files added since the previous call into small files under
    ``staging_dir``, exactly once. Each batch then reads less than half of the staged data, capped
    at ``batch_bytes``. To read evenly sized files in place, use ``read_parquet_stream``.
    """
    row_count = spark.read.schema(schema).parquet(path).count()
    if is_file(spark, path):
        # The file source rejects a single-file path but accepts a glob matching only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    (
        read_parquet_stream(spark, path, schema, batch_bytes)
        .writeStream.option(
            "maxRecordsPerFile", min(math.ceil(row_count / _MIN_FILES), _ROWS_PER_FILE)
        )
        .option("compression", COMPRESSION)
        .option("checkpointLocation", f"{staging_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{staging_dir}/files", "parquet")
        .awaitTermination()
    )
    staged_files = spark.read.format("binaryFile").load(f"{staging_dir}/files")
    byte_limit = (
        staged_files.selectExpr(f"ceil({_MAX_BATCH_SHARE}D * sum(length))").first()[0]
        or 1
    )
    return read_parquet_stream(
        spark, f"{staging_dir}/files", schema, min(batch_bytes, byte_limit)
    )
