"""Base classes that handle the storage location, checkpoint and trigger of streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from liftlab.sources.store import VersionedTable, listed_once


class StreamingJob(ABC):
    """A job that stores its checkpoint and tables under ``folder``. They must be kept together.

    When restarted on the same folder, the job resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the configured writer for ``stream``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"5 minutes"``), or use ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class ForeachBatchJob(StreamingJob):
    """A job that commits each micro-batch to its tables, using the batch ID as the version.

    After a restart, Spark replays the unfinished batch. Commits are idempotent: tables that
    already have that version skip it and the others apply it, so no row is lost or double counted.
    """

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Apply ``batch`` to the job's tables as ``version``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(listed_once()(self.process))

    def pinned(self, name: str, df: DataFrame, key: str) -> VersionedTable:
        """Return a static table's snapshot from the first run, which stored aggregates depend on."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}", [key])
        table.replace(df, version=0)
        return table
