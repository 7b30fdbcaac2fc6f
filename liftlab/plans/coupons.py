"""Queries that join redemptions and margins to orders: coupon cost, leakage, profit and uptake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import coupons
from liftlab.operators.units import experiment_units
from liftlab.plans.marketplace import CAMPAIGN_START, Marketplace, resolve_output_dir
from liftlab.session import materialize, run_concurrently
from liftlab.sources.store import publish


def coupon_redemption_audit(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Identify which logged redemptions incurred a cost, and flag leakage outside the campaign."""
    data = Marketplace(spark, data_dir)
    return _load_audited_redemptions(data, data.orders(), start).drop("redeemed_at")


def order_profit_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-order profit net of coupons; store unmatched margins and redemptions separately."""
    data = Marketplace(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    orders = materialize(data.orders())
    margins = data.table("order_margins")
    tables = {
        "order_profits": coupons.order_profits(
            orders, margins, _load_audited_redemptions(data, orders)
        ),
        "unmatched_margins": coupons.find_orphan_rows(margins, orders),
        "unmatched_redemptions": coupons.find_orphan_rows(data.redemptions, orders),
    }
    published = run_concurrently(
        spark, lambda name: publish(tables[name], f"{output_dir}/{name}"), tables
    )
    return published["order_profits"]


def coupon_redeemer_effect(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate incremental orders and spend per customer who redeemed the coupon."""
    data = Marketplace(spark, data_dir)
    orders = materialize(data.orders())
    units = experiment_units(orders, data.arms, start)
    return coupons.redeemer_effect(
        units, _load_audited_redemptions(data, orders, start)
    )


def _load_audited_redemptions(
    data: Marketplace, orders: DataFrame, start: date = CAMPAIGN_START
) -> DataFrame:
    return coupons.audit_redemptions(data.redemptions, orders, data.arms, start)
