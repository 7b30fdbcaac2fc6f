"""Queries for experiment validity checks and follow-up experiment design."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import design, offers
from liftlab.operators.churn import churn_watchlist
from liftlab.operators.ttest import segment_moments
from liftlab.operators.units import BASELINE_COLUMNS, with_profiles
from liftlab.plans.marketplace import (
    CAMPAIGN_START,
    RUN_DATE,
    Marketplace,
    resolve_output_dir,
)
from liftlab.schemas import ASSIGNMENT, SEGMENT, TARGET
from liftlab.sources.store import publish


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch against the planned even split, overall and by city."""
    data = Marketplace(spark, data_dir)
    return design.sample_ratio_check(
        with_profiles(data.arms, data.consumers, "city"), by="city"
    )


def covariate_balance(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Check that the arms are balanced on pre-campaign orders, spend and tenure."""
    units = Marketplace(spark, data_dir).profiled_units(start)
    return design.covariate_balance(units, [*BASELINE_COLUMNS, "tenure_days"])


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the false positive rate with A/A tests between halves of the control group."""
    return design.aa_false_positive_rate(Marketplace(spark, data_dir).metrics())


def next_test_sample_size(
    spark: SparkSession, data_dir: str, relative_change: float = 0.05
) -> DataFrame:
    """Compute each segment's follow-up sample size and current minimum detectable effect."""
    moments = segment_moments(
        Marketplace(spark, data_dir).metrics().dropna(subset=SEGMENT)
    )
    return design.sample_size_plan(moments, [SEGMENT, "metric"], relative_change)


def stratified_assignment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Assign arms for a follow-up test, stratified by status, and write them to ``ab_test_ref``."""
    customers = churn_watchlist(Marketplace(spark, data_dir).orders(), as_of)
    assignments = design.stratified_assignment(customers, "status", seed)
    publish(
        assignments.select(*ASSIGNMENT.names),
        f"{resolve_output_dir(spark, output)}/ab_test_ref",
    )
    return assignments


def next_campaign_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Assign each buyer an offer and arm, then write per-offer send lists and ``ab_test_ref``."""
    orders = Marketplace(spark, data_dir).orders("merchant_id")
    output_dir = resolve_output_dir(spark, output)
    campaign_plan = publish(
        offers.plan_next_campaign(orders, as_of, seed), f"{output_dir}/next_campaign"
    )
    for offer in offers.OFFERS:
        recipients = campaign_plan.filter(
            f"offer = '{offer}' AND is_target = '{TARGET}'"
        )
        publish(
            recipients.drop("is_target"),
            f"{output_dir}/send_lists/{offer.replace(' ', '_')}",
        )
    publish(campaign_plan.select(*ASSIGNMENT.names), f"{output_dir}/ab_test_ref")
    return campaign_plan
