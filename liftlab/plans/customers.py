"""Queries for customer churn, retention and loyalty."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import churn, loyalty, retention
from liftlab.operators.lifecycle import lifecycle_segments
from liftlab.plans.marketplace import (
    CAMPAIGN_START,
    FIRST_REPORT_DATE,
    RUN_DATE,
    Marketplace,
)


def churn_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each buyer's lifecycle status as of a Monday, flagging those at risk of churn."""
    return churn.churn_watchlist(Marketplace(spark, data_dir).orders(), as_of)


def weekly_status_flows(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_REPORT_DATE,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Count customer status transitions between consecutive Mondays."""
    return churn.weekly_status_flows(
        Marketplace(spark, data_dir).orders(), first, as_of
    )


def lifecycle_status_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_REPORT_DATE,
    as_of: date = RUN_DATE,
    weeks: int = 12,
) -> DataFrame:
    """Forecast weekly customer counts per status, assuming historical transition rates hold."""
    return churn.status_forecast(
        weekly_status_flows(spark, data_dir, first, as_of), as_of, weeks
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer transitions between lifecycle segments, by arm."""
    data = Marketplace(spark, data_dir)
    return retention.segment_transitions(lifecycle_segments(data.orders()), data.arms)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves by arm and first-order week."""
    data = Marketplace(spark, data_dir)
    return retention.cohort_retention(data.orders(), data.arms)


def second_order_survival(
    spark: SparkSession,
    data_dir: str,
    start: date = CAMPAIGN_START,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Estimate time to second order for newly acquired customers, by arm."""
    data = Marketplace(spark, data_dir)
    return retention.second_order_survival(data.orders(), data.arms, start, as_of)


def favourite_restaurants(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each customer's top restaurants by order count."""
    return loyalty.favourite_restaurants(
        Marketplace(spark, data_dir).orders("merchant_id"), top
    )


def preferred_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent order hour and day of week."""
    return loyalty.preferred_order_time(Marketplace(spark, data_dir).orders())


def loyalty_reward_orders(
    spark: SparkSession, data_dir: str, every: int = 5
) -> DataFrame:
    """Return the orders that would earn a loyalty reward: by default, every fifth per customer."""
    return loyalty.loyalty_reward_orders(Marketplace(spark, data_dir).orders(), every)
