"""Marketplace source tables, campaign dates, and the derived DataFrames shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from liftlab import schemas
from liftlab.operators.effects import with_status_at
from liftlab.operators.enrichment import enrich_orders
from liftlab.operators.lifecycle import lifecycle_segments
from liftlab.operators.metrics import customer_metrics
from liftlab.operators.orders import DEDUP_ORDER_COLUMNS, SPEND_COLUMNS, latest_orders
from liftlab.operators.samples import segment_samples
from liftlab.operators.units import (
    clean_arm_assignments,
    experiment_units,
    with_profiles,
    with_tenure,
)
from liftlab.session import new_scratch_path
from liftlab.streaming.job import StreamingJob
from liftlab.streaming.replay import replay

FIRST_REPORT_DATE = date(2024, 1, 8)
CAMPAIGN_START = date(2024, 2, 12)
MODEL_CUTOFF = date(2024, 3, 25)
RUN_DATE = date(2024, 4, 22)

TABLE_SCHEMAS = {
    "order_feed": schemas.ORDER_FEED,
    "consumer": schemas.CONSUMER,
    "restaurant": schemas.RESTAURANT,
    "ab_test_ref": schemas.ASSIGNMENT,
    "order_drop_lines": schemas.FILE_LINES,
    "restaurant_drop_lines": schemas.FILE_LINES,
    "assignment_archives": schemas.ARCHIVES,
    "coupon_redemptions": schemas.REDEMPTIONS,
    "order_margins": schemas.MARGINS,
}


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path under the shared scratch directory."""
    return output or new_scratch_path(spark, "tables")


@dataclass
class Marketplace:
    """Reader for the tables in ``TABLE_SCHEMAS``, stored as ``<name>.parquet`` under ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, job: StreamingJob) -> DataFrame:
        """Read an entire table as a streaming source for ``job``."""
        path = f"{self.folder}/{name}.parquet"
        return replay(
            self.spark, path, TABLE_SCHEMAS[name], f"{job.folder}/replay/{name}"
        )

    def replay(self, name: str, job: StreamingJob) -> DataFrame:
        """Replay an entire table through a streaming job and return the job's result."""
        return job.catch_up(self.stream(name, job))

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("order_feed")

    @cached_property
    def consumers(self) -> DataFrame:
        return self.table("consumer")

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.table("restaurant")

    @cached_property
    def assignments(self) -> DataFrame:
        return self.table("ab_test_ref")

    @cached_property
    def redemptions(self) -> DataFrame:
        return self.table("coupon_redemptions")

    @cached_property
    def archives(self) -> DataFrame:
        return self.table("assignment_archives")

    @cached_property
    def arms(self) -> DataFrame:
        return clean_arm_assignments(self.assignments)

    def orders(self, *extra_columns: str) -> DataFrame:
        """Return deduplicated orders with timestamp, amount, customer and any ``extra_columns``."""
        return latest_orders(self.feed, [*SPEND_COLUMNS, *extra_columns])

    def enriched_orders(self) -> DataFrame:
        # Derive the segments from the same wide DataFrame so both branches reuse one shuffle.
        orders = self.orders(*DEDUP_ORDER_COLUMNS)
        return enrich_orders(
            orders, lifecycle_segments(orders), self.assignments, self.restaurants
        )

    def metrics(self) -> DataFrame:
        return customer_metrics(
            self.orders("items"), self.assignments, self.restaurants
        )

    def samples(self, *metrics: str) -> DataFrame:
        """Return the sample values of ``metrics`` used to compute the lift verdicts."""
        return segment_samples(self.metrics(), schemas.SEGMENT, metrics)

    def units(self, start: date) -> DataFrame:
        return experiment_units(self.orders(), self.arms, start)

    def units_with_status(self, start: date) -> DataFrame:
        """Return experiment units with their lifecycle status at campaign start."""
        return with_status_at(self.units(start), self.orders(), start)

    def profiled_units(self, start: date, *attributes: str) -> DataFrame:
        """Return experiment units with sign-up date, tenure and the given consumer columns."""
        return with_tenure(
            with_profiles(self.units(start), self.consumers, *attributes), start
        )
