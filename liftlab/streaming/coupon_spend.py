"""Daily campaign cost, computed incrementally from the redemption and order streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.times import to_day
from liftlab.jobs.order_table import OrderTable
from liftlab.jobs.tallies import sum_by_grain
from liftlab.operators.coupons import NO_ORDER, VALID, audit_redemptions
from liftlab.operators.orders import SPEND_COLUMNS
from liftlab.operators.units import clean_arm_assignments
from liftlab.session import materialize
from liftlab.sources.store import VersionedTable
from liftlab.streaming.job import ForeachBatchJob

_CLAIM_COLUMNS = (
    "order_id",
    "customer_id",
    "redeemed_on",
    "redemption_id",
    "coupon_cents",
    "copies",
)


def union_redemptions_and_orders(
    redemptions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union the two streams. Only redemption rows have a non-null ``redemption_id``."""
    return redemptions.unionByName(orders, allowMissingColumns=True)


class CouponSpendStream(ForeachBatchJob):
    """Maintains daily coupon costs, regardless of whether a redemption or its order arrives first.

    Redemptions are deduplicated into *claims*, one row per order, customer and day, so retries
    do not grow the state. Each batch re-audits the claims of the orders affected by either
    stream and replaces their previous contribution to the daily totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, assignments: DataFrame, start: date
    ) -> None:
        super().__init__(spark, folder)
        self.campaign_start = start
        self.arms = self.pinned(
            "arms", clean_arm_assignments(assignments), "customer_id"
        )
        self.orders = OrderTable(spark, f"{folder}/orders", SPEND_COLUMNS)
        self.claims = VersionedTable(spark, f"{folder}/claims", key=["order_id"])
        self.figures = VersionedTable(spark, f"{folder}/daily_spend")

    def process(self, batch: DataFrame, version: int) -> None:
        self.orders.merge(batch.filter("redemption_id IS NULL"), version)
        claims = _to_claims(batch.filter("redemption_id IS NOT NULL"))
        retracted = None
        if self.claims.exists(version - 1):
            changed_order_ids = self.orders.movements(version).select("order_id")
            affected_order_ids = claims.select("order_id").union(changed_order_ids)
            retracted = materialize(self.claims.read(version - 1, affected_order_ids))
            claims = claims.union(retracted.select(*_CLAIM_COLUMNS))
        self._judge(materialize(_merge_claims(claims)), version)
        totals = _figures(self.claims.changes(version), sign=1)
        if retracted is not None:
            totals = totals.union(_figures(retracted, -1)).union(
                self.figures.read(version - 1)
            )
        self.figures.replace(sum_by_grain(totals, ["redeemed_on"]), version)

    def result(self) -> DataFrame:
        running_total = (
            "sum(charged_cents) OVER (ORDER BY redeemed_on) AS cumulative_cents"
        )
        return self.figures.read().selectExpr("*", running_total)

    def _judge(self, claims: DataFrame, version: int) -> None:
        orders = self.orders.table.read(version, claims)
        arms = self.arms.covering(claims)
        self.claims.commit(
            audit_redemptions(claims, orders, arms, self.campaign_start), version
        )


def _to_claims(redemptions: DataFrame) -> DataFrame:
    """Convert redemptions to claims, nulling the keys of rows that can never be valid to merge them."""
    is_matchable = F.expr("coupon_cents > 0 AND order_id IS NOT NULL")
    return redemptions.select(
        *(
            F.when(is_matchable, F.col(name)).alias(name)
            for name in ("order_id", "customer_id")
        ),
        to_day("redeemed_at").alias("redeemed_on"),
        "redemption_id",
        "coupon_cents",
        F.expr("1L AS copies"),
    )


def _merge_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate claims, counting attempts and keeping the lowest redemption ID and its amount."""
    has_positive_amount = F.expr("(coupon_cents > 0) IS TRUE")
    return (
        claims.groupBy("order_id", "customer_id", "redeemed_on", has_positive_amount)
        .agg(
            F.min("redemption_id").alias("redemption_id"),
            F.min_by("coupon_cents", "redemption_id").alias("coupon_cents"),
            F.sum("copies").alias("copies"),
        )
        .select(*_CLAIM_COLUMNS)
    )


def _figures(audited_claims: DataFrame, sign: int) -> DataFrame:
    return audited_claims.selectExpr(
        "redeemed_on",
        f"{sign} * copies AS redemptions",
        f"{sign} * if(status = '{NO_ORDER}', copies, 0) AS unmatched",
        f"{sign} * bigint(charged) AS charged",
        f"{sign} * if(charged, coupon_cents, 0) AS charged_cents",
        f"{sign} * if(charged AND status != '{VALID}', coupon_cents, 0) AS leaked_cents",
    )
