"""Streaming daily totals of orders, customers and spend per experiment arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.times import to_day
from liftlab.jobs.order_table import OrderTable
from liftlab.jobs.tallies import sum_by_grain, amount_partial_sums, combine_partial_sums
from liftlab.operators.orders import SPEND_COLUMNS
from liftlab.operators.units import clean_arm_assignments
from liftlab.sources.store import VersionedTable
from liftlab.streaming.job import ForeachBatchJob

UNASSIGNED = "unassigned"

_CUSTOMER_DAY_KEY = ("customer_id", "order_date")


class DailyTotalsStream(ForeachBatchJob):
    """Maintains totals that count each order once; a correction retracts the previous version.

    A stored order count per customer and day keeps the distinct customer count exact: a customer
    is added to a day's total when that count rises above 0 and removed when it returns to 0.
    """

    def __init__(
        self, spark: SparkSession, folder: str, assignments: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.arms = self.pinned(
            "arms", clean_arm_assignments(assignments), "customer_id"
        )
        self.orders = OrderTable(spark, f"{folder}/orders", SPEND_COLUMNS)
        self.customer_days = VersionedTable(
            spark, f"{folder}/customer_days", key=_CUSTOMER_DAY_KEY
        )
        self.totals = VersionedTable(spark, f"{folder}/daily_totals")

    def process(self, batch: DataFrame, version: int) -> None:
        self.orders.merge(batch, version)
        self._update_customer_days(version)
        self._update_totals(version)

    def result(self) -> DataFrame:
        gmv = F.zeroifnull(combine_partial_sums("order_total_amount")).alias("gmv")
        return self.totals.read().select(
            "order_date", "arm", "orders", "customers", gmv
        )

    def _update_customer_days(self, version: int) -> None:
        """Upsert each affected customer-day's order count, with its order and amount deltas."""
        counts = self.orders.movements(version).select(
            "customer_id",
            to_day("ordered_at").alias("order_date"),
            F.expr("sign AS orders"),
            F.expr("sign AS added_orders"),
            *amount_partial_sums("order_total_amount"),
        )
        if self.customer_days.exists(version - 1):
            stored = self.customer_days.read(version - 1, counts).select(
                *_CUSTOMER_DAY_KEY, "orders"
            )
            counts = counts.unionByName(stored, allowMissingColumns=True)
        self.customer_days.commit(sum_by_grain(counts, _CUSTOMER_DAY_KEY), version)

    def _update_totals(self, version: int) -> None:
        changes = self.customer_days.changes(version)
        totals = changes.join(
            self.arms.covering(changes), "customer_id", "left"
        ).selectExpr(
            "* EXCEPT (customer_id, is_target, orders, added_orders)",
            f"coalesce(is_target, '{UNASSIGNED}') AS arm",
            "added_orders AS orders",
            "bigint(orders > 0) - bigint(orders > added_orders) AS customers",
        )
        if self.totals.exists(version - 1):
            totals = totals.unionByName(self.totals.read(version - 1))
        self.totals.replace(
            sum_by_grain(totals, ["order_date", "arm"]).filter("orders > 0"), version
        )
