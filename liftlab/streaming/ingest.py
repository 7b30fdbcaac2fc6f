"""Streaming ingestion of orders from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from liftlab.sources.json_lines import (
    CLASSIFIED_LINES_SCHEMA,
    select_accepted_orders,
    classify_order_lines,
    summarize_ingest_by_file,
    rejected_lines,
)
from liftlab.streaming.job import StreamingJob


class OrderIngestStream(StreamingJob):
    """Appends accepted lines to an order table and rejected lines to a quarantine table.

    Both are partitions of the same file sink, whose metadata log guarantees that each batch is
    written to both exactly once. The result summarizes the line counts per input file.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = (
            classify_order_lines(stream)
            .writeStream.format("parquet")
            .partitionBy("status")
        )
        return sink.option("path", f"{self.folder}/order_lines")

    def orders(self) -> DataFrame:
        return select_accepted_orders(self._landed())

    def quarantine(self) -> DataFrame:
        return rejected_lines(self._landed())

    def result(self) -> DataFrame:
        return summarize_ingest_by_file(self._landed())

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(CLASSIFIED_LINES_SCHEMA).parquet(
            f"{self.folder}/order_lines"
        )
