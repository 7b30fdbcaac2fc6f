"""Compare target and control by lifecycle segment: means, ranks, distributions and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import (
    adjustment,
    density,
    multiplicity,
    ranks,
    resampling,
    ttest,
)
from liftlab.operators.metrics import METRICS, SPEND_METRIC
from liftlab.operators.samples import unpivot_metrics
from liftlab.plans.marketplace import Marketplace
from liftlab.schemas import SEGMENT


def lift_verdict(
    spark: SparkSession, data_dir: str, alpha: float = ttest.ALPHA
) -> DataFrame:
    """Run Student's t-test per segment and metric, and flag significant lifts from the coupon."""
    return ttest.lift_verdict(
        ttest.segmented_ttest(Marketplace(spark, data_dir).metrics()), alpha
    )


def gmv_distribution_comparison(
    spark: SparkSession,
    data_dir: str,
    metric: str = SPEND_METRIC,
    caps: dict[str, float] = density.SPEND_CAPS,
) -> DataFrame:
    """Compare spend densities by arm for new and active customers, with means and test results."""
    metrics = Marketplace(spark, data_dir).metrics()
    return density.compare_distributions(metrics, SEGMENT, metric, caps)


def arm_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per segment, arm label and metric, including untested groups."""
    group_cols = [SEGMENT, "is_target"]
    long_df = unpivot_metrics(
        Marketplace(spark, data_dir).metrics(), group_cols, METRICS
    )
    return ranks.describe_values(long_df, [*group_cols, "metric"])


def welch_lift_intervals(
    spark: SparkSession, data_dir: str, alpha: float = ttest.ALPHA
) -> DataFrame:
    """Compute Welch (unequal variance) confidence intervals for the differences between arms."""
    moments = ttest.segment_moments(
        Marketplace(spark, data_dir).metrics().dropna(subset=SEGMENT)
    )
    return ttest.welch_intervals(moments, [SEGMENT, "metric"], alpha)


def multiple_test_correction(
    spark: SparkSession, data_dir: str, alpha: float = ttest.ALPHA
) -> DataFrame:
    """Report which lifts stay significant after the Holm and Benjamini-Hochberg corrections."""
    tests = ttest.segmented_ttest(Marketplace(spark, data_dir).metrics()).dropna(
        subset="p_value"
    )
    return multiplicity.with_corrected_verdicts(
        tests.select(SEGMENT, "metric", "t_stat", "p_value"), alpha
    )


def winsorized_lift_verdict(
    spark: SparkSession, data_dir: str, pct: int = 99
) -> DataFrame:
    """Compute lift verdicts on winsorized metrics to show their sensitivity to high outliers."""
    return ranks.winsorized_verdict(
        Marketplace(spark, data_dir).metrics(), SEGMENT, METRICS, pct
    )


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on spend and order frequency in each segment."""
    samples = Marketplace(spark, data_dir).samples(SPEND_METRIC, "freq")
    return ranks.rank_sum_test(samples, [SEGMENT, "metric"])


def distribution_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the arms' spend in each segment."""
    return ranks.distribution_shift_test(
        Marketplace(spark, data_dir).samples(SPEND_METRIC), [SEGMENT]
    )


def quantile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact spend percentiles by arm to distinguish low, typical and high spenders."""
    return ranks.quantile_lift(
        Marketplace(spark, data_dir).samples(SPEND_METRIC), [SEGMENT]
    )


def robust_spend_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, dispersion and Huber mean of spend for each segment and arm."""
    return ranks.robust_means(
        Marketplace(spark, data_dir).samples(SPEND_METRIC), [SEGMENT, "is_target"]
    )


def order_value_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the difference in average order value, treating customers as the independent units."""
    return adjustment.ratio_test(Marketplace(spark, data_dir).metrics())


def bootstrap_lift_interval(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Compute a bootstrap confidence interval for the difference in spend in each segment."""
    samples = Marketplace(spark, data_dir).samples(SPEND_METRIC)
    return resampling.bootstrap_interval(samples, [SEGMENT], seed=seed)


def permutation_test(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Compute a p-value for the difference in spend in each segment by permuting arm labels."""
    samples = Marketplace(spark, data_dir).samples(SPEND_METRIC)
    return resampling.permutation_test(samples, [SEGMENT], seed=seed)
