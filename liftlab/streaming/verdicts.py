"""Lift verdicts, updated incrementally from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.jobs.lifecycle_table import LifecycleTable
from liftlab.jobs.moment_table import MomentTable
from liftlab.jobs.order_table import OrderTable
from liftlab.jobs.verdict_table import VerdictTable
from liftlab.operators.enrichment import distinct_arm_labels, merchant_profiles
from liftlab.operators.metrics import aggregate_customer_metrics
from liftlab.sources.store import VersionedTable
from liftlab.streaming.job import ForeachBatchJob


class LiftVerdictStream(ForeachBatchJob):
    """Publishes lift verdicts over all orders received so far after every batch.

    Metrics of customers whose orders changed are recomputed from their stored weekly aggregates.
    The new metrics then replace the previous ones in the per-arm moments.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        assignments: DataFrame,
        restaurants: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        merchants = self.pinned(
            "merchants", merchant_profiles(restaurants), "merchant_id"
        )
        self.labels = self.pinned(
            "arm_labels", distinct_arm_labels(assignments), "customer_id"
        )
        self.orders = OrderTable(spark, f"{folder}/orders", ["items"])
        self.weeks = LifecycleTable(self.orders, f"{folder}/customer_weeks", merchants)
        self.metrics = VersionedTable(
            spark, f"{folder}/customer_metrics", key=["customer_id"]
        )
        self.moments = MomentTable(spark, f"{folder}/moments")
        self.verdicts = VerdictTable(spark, f"{folder}/lift_verdict")

    def process(self, batch: DataFrame, version: int) -> None:
        self.orders.merge(batch, version)
        self.weeks.refresh()
        self._remeasure(self.orders.movements(version), version)
        self.verdicts.publish(self.moments.read(version), version)

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _remeasure(self, order_changes: DataFrame, version: int) -> None:
        # Repartition by customer so the aggregation and the arm label join share one shuffle.
        metrics = aggregate_customer_metrics(
            self.weeks.rewritten(version).repartition("customer_id")
        )
        labelled_metrics = metrics.join(
            self.labels.covering(order_changes), "customer_id", "left"
        )
        self.metrics.commit(
            labelled_metrics, version, cleared=order_changes.filter("sign < 0")
        )
        deltas = self.metrics.changes(version).withColumn("sign", F.lit(1))
        if self.metrics.exists(version - 1):
            previous_metrics = self.metrics.read(version - 1, order_changes)
            deltas = deltas.union(previous_metrics.withColumn("sign", F.lit(-1)))
        self.moments.update(deltas, version)
