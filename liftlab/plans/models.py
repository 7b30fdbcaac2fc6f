"""Queries that fit and evaluate models of customer behaviour and coupon response."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import (
    clustering,
    evaluation,
    forecasts,
    regression,
    subgroups,
    uplift,
)
from liftlab.operators.churn import churn_watchlist
from liftlab.operators.effects import with_status_at
from liftlab.plans.marketplace import (
    CAMPAIGN_START,
    MODEL_CUTOFF,
    RUN_DATE,
    Marketplace,
)


def ordering_odds_regression(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate the coupon's effect on the odds of ordering, controlling for pre-period activity."""
    units = Marketplace(spark, data_dir).units(start)
    return regression.logistic_regression(
        units, "post_orders > 0", regression.ORDERING_TERMS
    )


def churn_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each buyer's churn probability for the next four weeks, with the observed outcome."""
    return forecasts.churn_risk(Marketplace(spark, data_dir).orders(), cutoff)


def churn_score_calibration(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Compare predicted and observed churn by risk decile, highest risk first."""
    return evaluation.churn_score_calibration(churn_risk_model(spark, data_dir, cutoff))


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Forecast each buyer's spend for the next four weeks, alongside their actual spend."""
    return forecasts.spend_forecast(Marketplace(spark, data_dir).orders(), cutoff)


def coupon_uplift_model(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START, seed: int = 1
) -> DataFrame:
    """Predict each customer's incremental orders from the coupon."""
    return uplift.score_coupon_uplift(
        Marketplace(spark, data_dir).profiled_units(start), seed=seed
    )


def uplift_gain_curve(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START, seed: int = 1
) -> DataFrame:
    """Estimate the incremental orders from targeting the top deciles by predicted uplift."""
    return evaluation.uplift_gain_curve(
        coupon_uplift_model(spark, data_dir, start, seed)
    )


def customer_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    watchlist = churn_watchlist(Marketplace(spark, data_dir).orders(), as_of)
    return clustering.behaviour_clusters(watchlist, clusters, seed)


def lift_subgroup_discovery(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START, seed: int = 1
) -> DataFrame:
    """Find rules for subgroups with unusual order lift and validate them on a holdout set."""
    data = Marketplace(spark, data_dir)
    units = with_status_at(
        data.profiled_units(start, "city", "lang"), data.orders(), start
    )
    return subgroups.discover_subgroups(units, seed=seed)
