"""Queries for the campaign effect on all assigned customers: overall, by group and over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import adjustment, economics, effects, timeline
from liftlab.operators.ttest import lift_verdict, segmented_ttest
from liftlab.operators.units import BASELINE_COLUMNS, OUTCOME_COLUMNS
from liftlab.plans.marketplace import CAMPAIGN_START, Marketplace
from liftlab.sources.archives import read_archive_rows


def experiment_units(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Return each validly assigned customer with their activity before and during the campaign."""
    units = Marketplace(spark, data_dir).profiled_units(start, "city")
    return units.select(
        "customer_id",
        "is_target",
        "city",
        "signup_date",
        *BASELINE_COLUMNS,
        *OUTCOME_COLUMNS,
    )


def intent_to_treat_effect(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate the campaign's incremental orders and spend, per assigned customer and in total."""
    return effects.intent_to_treat(Marketplace(spark, data_dir).units(start))


def pre_period_adjusted_effect(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate the campaign effect, adjusting for pre-period activity to reduce variance."""
    return adjustment.baseline_adjusted_effect(
        Marketplace(spark, data_dir).units(start)
    )


def ttest_by_city(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Compute lift verdicts for campaign orders and spend by city."""
    units = Marketplace(spark, data_dir).profiled_units(start, "city")
    return lift_verdict(
        segmented_ttest(units, segment="city", metrics=OUTCOME_COLUMNS, arm="is_target")
    )


def pre_campaign_segment_effects(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Compute lift verdicts by lifecycle status at campaign start."""
    units = Marketplace(spark, data_dir).units_with_status(start)
    return lift_verdict(segmented_ttest(units, "status", OUTCOME_COLUMNS))


def retention_rate_test(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Test whether weekly retention of pre-campaign buyers differs between arms."""
    data = Marketplace(spark, data_dir)
    return timeline.retention_rate_test(data.orders(), data.arms, start)


def cumulative_weekly_effect(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Run a t-test on cumulative spend at the end of each campaign week."""
    data = Marketplace(spark, data_dir)
    return timeline.cumulative_weekly_effect(data.orders(), data.arms, start)


def restaurant_level_lift(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate order lift per restaurant, controlling the false discovery rate."""
    data = Marketplace(spark, data_dir)
    return effects.restaurant_level_lift(data.orders("merchant_id"), data.arms, start)


def coupon_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coupon value in the archived experiment with that experiment's control group."""
    data = Marketplace(spark, data_dir)
    assignments = read_archive_rows(
        data.archives, ["customer_id", "is_target", "coupon_value"]
    )
    return effects.coupon_value_comparison(data.orders(), assignments)


def sequential_spend_test(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Flag the weeks when the experiment could have stopped without inflating type I error."""
    data = Marketplace(spark, data_dir)
    return timeline.sequential_spend_test(data.orders(), data.arms, start)


def dish_level_lift(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate the campaign's lift per dish."""
    data = Marketplace(spark, data_dir)
    return effects.dish_level_lift(data.orders("items"), data.arms, start)


def order_hour_lift(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate the campaign's order lift by hour of day."""
    data = Marketplace(spark, data_dir)
    return effects.order_hour_lift(data.orders(), data.arms, start)


def spend_lift_decomposition(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Decompose spend lift into conversion, frequency and order value, by pre-campaign status."""
    units = Marketplace(spark, data_dir).units_with_status(start)
    return economics.spend_lift_decomposition(units, "status")


def coupon_break_even(
    spark: SparkSession,
    data_dir: str,
    start: date = CAMPAIGN_START,
    margin: float = economics.DEFAULT_MARGIN,
) -> DataFrame:
    """Compute the break-even coupon cost per customer, by pre-campaign status."""
    units = Marketplace(spark, data_dir).units_with_status(start)
    return economics.coupon_break_even(units, "status", margin)
