"""Read-only listing utilities for any file system that Spark can access.

Listings are transferred from the JVM as a single delimited string, because one Py4J call per file
would take minutes per million files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SEPARATOR = "\0"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _to_string_list(spark: SparkSession, java_array) -> list[str]:
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString(_SEPARATOR)
    return joined.split(_SEPARATOR) if joined else []


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    return _to_string_list(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )


def list_file_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the files that Spark's readers find for a path, directory or glob pattern.

    Large trees are listed in parallel. Names that start with a dot or an underscore are ignored.
    """
    try:
        files_df = spark.read.format("binaryFile").load(
            pattern, recursiveFileLookup=True
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return _to_string_list(spark, files_df._jdf.inputFiles())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of a path's file system, such as ``file`` or ``s3a``."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
