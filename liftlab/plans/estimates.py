"""Approximate queries with known error bounds, for tables where exact queries are too slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import density, sketches
from liftlab.operators.metrics import METRICS, SPEND_METRIC
from liftlab.plans.marketplace import Marketplace
from liftlab.schemas import SEGMENT


def approx_weekly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly orders per customer using an approximate distinct customer count."""
    return sketches.approx_weekly_frequency(Marketplace(spark, data_dir).orders())


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per arm over rolling 1-, 7- and 28-day windows."""
    data = Marketplace(spark, data_dir)
    return sketches.rolling_active_customers(data.orders(), data.arms)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each metric by segment and arm."""
    samples = Marketplace(spark, data_dir).samples(*METRICS)
    return sketches.approx_quantiles(samples, [SEGMENT, "is_target", "metric"])


def approx_metric_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned density estimates of the continuous metrics by segment and arm."""
    continuous_metrics = [SPEND_METRIC, "aov", "items_per_order"]
    return density.metric_densities(
        Marketplace(spark, data_dir).metrics(), SEGMENT, continuous_metrics
    )


def approx_dominant_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: shared accounts and chains with enough order rows to skew a test."""
    return sketches.find_heavy_hitters(Marketplace(spark, data_dir).feed, share)
