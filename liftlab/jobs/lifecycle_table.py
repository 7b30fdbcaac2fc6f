"""Materialized lifecycle labels, updated incrementally for each merge into the order table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import to_week_start
from liftlab.jobs.order_table import OrderTable
from liftlab.jobs.tallies import sum_by_grain, amount_partial_sums, combine_partial_sums
from liftlab.operators.joins import broadcast_if_small, join_null_safe
from liftlab.operators.lifecycle import LIFECYCLE_COLUMNS, label_customer_weeks
from liftlab.operators.metrics import ORDER_AMOUNTS, ORDER_COUNTS, with_order_measures
from liftlab.schemas import SEGMENT
from liftlab.sources.store import VersionedTable

_DIFFERENCES_SCHEMA = """customer_id string, week date, change string, old_orders long, new_orders long,
                  old_label string, new_label string"""


class LifecycleTable:
    """Incrementally maintained view of ``lifecycle_segments`` over an order table.

    Each merge's signed deltas are added to the stored weekly counts of the affected customers, and
    those customers are relabelled. Their order history is not rescanned, so a refresh costs the
    same for the highest-volume account as for any other.

    Given a table of ``merchant_profiles``, each week also stores the sums used by customer metrics.
    """

    def __init__(
        self, orders: OrderTable, path: str, merchants: VersionedTable | None = None
    ) -> None:
        self.orders, self.merchants = orders, merchants
        self.amounts, self.counts = (
            (ORDER_AMOUNTS, ORDER_COUNTS) if merchants else ((), ())
        )
        self.table = VersionedTable(orders.table.spark, path, key=["customer_id"])

    def read(
        self, as_of: int | None = None, customers_df: DataFrame | None = None
    ) -> DataFrame:
        return self._presented(self.table.read(as_of, customers_df))

    def rewritten(self, version: int) -> DataFrame:
        """Return all weeks of the customers affected by a merge, as of that version."""
        return self._presented(self.table.changes(version))

    def refresh(self, up_to: int | None = None) -> list[int]:
        """Apply pending merges from the order table and return their versions."""
        next_version = self.table.next_version()
        pending_versions = [
            version
            for version in self.orders.table.versions()
            if next_version <= version and (up_to is None or version <= up_to)
        ]
        for version in pending_versions:
            self._apply(version)
        return pending_versions

    def differences(self, versions: Sequence[int]) -> DataFrame:
        """Return the customer weeks ``added``, ``removed`` or ``changed`` by consecutive merges."""
        if not versions:
            return self.table.spark.createDataFrame([], _DIFFERENCES_SCHEMA)
        deltas_df = reduce(DataFrame.union, map(self.orders.movements, versions))
        row_struct = f"struct({', '.join(LIFECYCLE_COLUMNS)})"
        old_version = versions[0] - 1
        new_version = versions[-1]
        new_df = (
            self.rewritten(new_version)
            if len(versions) == 1
            else self.read(new_version, deltas_df)
        )
        old_df = (
            self.read(old_version, deltas_df)
            if self.table.exists(old_version)
            else new_df.limit(0)
        )
        return (
            join_null_safe(
                old_df.selectExpr("customer_id", "week", f"{row_struct} AS old"),
                new_df.selectExpr("customer_id", "week", f"{row_struct} AS new"),
                ["customer_id", "week"],
                "full",
            )
            .filter("NOT old <=> new")
            .selectExpr(
                "customer_id",
                "week",
                """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                        ELSE 'changed' END AS change""",
                "old.orders_by_week AS old_orders",
                "new.orders_by_week AS new_orders",
                f"old.{SEGMENT} AS old_label",
                f"new.{SEGMENT} AS new_label",
            )
        )

    def _presented(self, stored_df: DataFrame) -> DataFrame:
        totals = [combine_partial_sums(name).alias(name) for name in self.amounts]
        return stored_df.select(*LIFECYCLE_COLUMNS, *totals, *self.counts)

    def _apply(self, version: int) -> None:
        deltas_df = self.orders.movements(version)
        grain = ["customer_id", "week"]
        counts_df = sum_by_grain(self._weekly_effects(deltas_df), grain)
        if self.table.exists(version - 1):
            stored_df = self.table.read(version - 1, deltas_df).select(
                *counts_df.columns
            )
            # Orders are already aggregated by week, so one shuffle by customer serves both the
            # aggregation and the labelling.
            counts_df = sum_by_grain(
                counts_df.union(stored_df).repartition("customer_id"), grain
            )
        weeks_df = counts_df.filter("order_rows > 0")
        self.table.commit(
            label_customer_weeks(weeks_df),
            version,
            cleared=deltas_df.filter("sign < 0"),
        )

    def _weekly_effects(self, deltas_df: DataFrame) -> DataFrame:
        if self.merchants:
            merchants_df = broadcast_if_small(self.merchants.covering(deltas_df))
            deltas_df = with_order_measures(deltas_df, merchants_df)
        return deltas_df.select(
            "customer_id",
            to_week_start("ordered_at").alias("week"),
            F.expr("sign AS order_rows"),
            F.expr("if(order_id IS NULL, 0, sign) AS orders_by_week"),
            *(F.expr(f"sign * {name} AS {name}") for name in self.counts),
            *(
                partial_sum
                for name in self.amounts
                for partial_sum in amount_partial_sums(name)
            ),
        )
