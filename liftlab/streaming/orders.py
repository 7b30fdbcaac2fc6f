"""Streaming jobs that maintain the cleaned orders and their lifecycle labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.jobs.lifecycle_table import LifecycleTable
from liftlab.jobs.order_table import OrderTable
from liftlab.operators.orders import SPEND_COLUMNS
from liftlab.schemas import ORDER
from liftlab.streaming.job import ForeachBatchJob


class LatestOrdersStream(ForeachBatchJob):
    """Maintains the latest version of each order and the number of rows received for it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.orders = OrderTable(spark, f"{folder}/orders")

    def process(self, batch: DataFrame, version: int) -> None:
        self.orders.merge(batch, version)

    def result(self) -> DataFrame:
        return self.orders.read().select(*ORDER.names, "deliveries")


class LifecycleStream(ForeachBatchJob):
    """Maintains weekly lifecycle labels, recomputing past weeks for late or updated orders."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.orders = OrderTable(spark, f"{folder}/orders", SPEND_COLUMNS)
        self.weeks = LifecycleTable(self.orders, f"{folder}/lifecycle_segments")

    def process(self, batch: DataFrame, version: int) -> None:
        self.orders.merge(batch, version)
        self.weeks.refresh()

    def result(self) -> DataFrame:
        return self.weeks.read()
