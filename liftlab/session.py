"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# These settings do not affect results; they only improve performance and output readability.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a skewed key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("liftlab")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a single-machine session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="liftlab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that should use the whole cluster."""
    cores = spark.sparkContext.defaultParallelism
    tasks = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A cluster may gain executors after planning. In local mode, extra tasks only add overhead.
    return (
        min(tasks, 4 * cores)
        if spark.sparkContext.master.startswith("local[")
        else tasks
    )


def repartition_across_cores(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition across all cores before a stage that is expensive relative to its input size.

    Spark sizes partitions by bytes, so it would otherwise give such a stage too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *partition_cols)


def repartition_if_underparallelized(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if its partitions would occupy at most half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df) if 2 * df.rdd.getNumPartitions() <= cores else df
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[str], DataFrame], names: Iterable[str]
) -> dict[str, DataFrame]:
    """Run ``job`` for each name in a thread pool so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
