"""Exact percentiles, rank tests and outlier-robust estimators.

All of them operate on a sample's distinct values and their cumulative counts, which avoids data
skew from a very large segment or a value that most customers share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.distributions import normal_p_value
from liftlab.functions.numbers import round_metric
from liftlab.operators.joins import broadcast_if_small, join_null_safe
from liftlab.operators.running import SlicedWindow, WindowFrame, WindowAggregate
from liftlab.operators.samples import arm_moments, segment_samples, value_counts
from liftlab.operators.ttest import (
    ALPHA,
    TEST_COLUMNS,
    VERDICT_FLAGS,
    lift_verdict,
    student_ttest,
)
from liftlab.schemas import ARMS
from liftlab.session import materialize

LIFT_PERCENTILES = (10, 25, 50, 75, 90, 99)

# Asymptotic Kolmogorov-Smirnov coefficient at significance level 0.05.
KS_COEFFICIENT = 1.3581
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normal data.
MAD_TO_STD = 1.4826
# Huber threshold, in standard deviations, for 95% efficiency on normal data.
HUBER_THRESHOLD = 1.345

_ARM_SIZE_EXPRS = [f"sum(copies_{arm}) AS n_{arm}" for arm in ARMS]
_MEDIAN_SQL = "(min(value) FILTER (WHERE 2 * upto >= n) + min(value) FILTER (WHERE 2 * upto > n)) / 2"


def _percentile_sql(pct: int, suffix: str = "") -> str:
    """Return a SQL aggregate for the value at rank ceil(pct * n / 100), from cumulative counts."""
    return f"min(value) FILTER (WHERE 100 * upto{suffix} >= {pct} * n{suffix})"


def _with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], **extra_aggs: WindowAggregate
) -> DataFrame:
    """Add the inclusive cumulative count ``upto`` and the sample size ``n`` to value counts."""
    non_null_count_sql = "if(value IS NULL, 0, copies)"
    aggs = {
        "upto": WindowAggregate("sum", non_null_count_sql),
        "n": WindowAggregate("sum", non_null_count_sql, WindowFrame.WHOLE_GROUP),
    }
    return (
        SlicedWindow.of(counts_df, keys, ["value"])
        .with_totals(**aggs, **extra_aggs)
        .rows
    )


def _cumulative_counts_by_arm(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per-arm cumulative counts (e.g. ``upto_target``) for keys with values in both arms."""
    aggs = {}
    for arm in ARMS:
        aggs[f"upto_{arm}"] = WindowAggregate("sum", f"copies_{arm}")
        aggs[f"n_{arm}"] = WindowAggregate(
            "sum", f"copies_{arm}", WindowFrame.WHOLE_GROUP
        )
    window = SlicedWindow.of(value_counts(samples, keys), keys, ["value"])
    return window.with_totals(**aggs).rows.filter("n_target > 0 AND n_control > 0")


def describe_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, null count, mean, stddev, range and exact median of ``value`` per key."""
    counts_df = df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    value_sum = WindowAggregate(
        "sum", "coalesce(value * copies, 0)", WindowFrame.WHOLE_GROUP
    )
    sum_squares_sql = "sum(copies * pow(value - try_divide(value_sum, n), 2))"
    return (
        _with_cumulative_counts(counts_df, keys, value_sum=value_sum)
        .groupBy(*keys)
        .agg(
            F.expr("max(n) AS n_values"),
            F.expr("sum(copies) - max(n) AS n_missing"),
            F.expr("try_divide(max(value_sum), max(n)) AS mean_value"),
            F.expr(
                f"sqrt(try_divide(if(min(value) = max(value), 0, {sum_squares_sql}), max(n) - 1))"
            ).alias("std_value"),
            F.expr("min(value) AS min_value"),
            F.expr(f"{_MEDIAN_SQL} AS median_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def quantile_lift(
    samples: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = LIFT_PERCENTILES,
) -> DataFrame:
    """Return each arm's exact percentiles, without interpolation, and their difference."""
    structs_sql = ", ".join(
        f"""struct({pct} AS pct, {_percentile_sql(pct, "_target")} AS value_target,
                   {_percentile_sql(pct, "_control")} AS value_control)"""
        for pct in percentiles
    )
    return (
        _cumulative_counts_by_arm(samples, keys)
        .groupBy(*keys)
        .agg(F.expr(f"array({structs_sql}) AS pairs"))
        .select(*keys, F.inline("pairs"))
        .withColumn("difference", round_metric("value_target - value_control"))
    )


def rank_sum_test(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney U test with tie correction and no continuity correction.

    ``u_stat`` counts the (target, control) pairs where the target value is greater, with ties
    counting as 0.5. It is derived from cumulative counts, so no cross join is needed.
    """
    stats_df = (
        _cumulative_counts_by_arm(samples, keys)
        .groupBy(*keys)
        .agg(
            *map(F.expr, _ARM_SIZE_EXPRS),
            F.expr(
                "sum(copies_target * (upto_control - copies_control / 2)) AS u_stat"
            ),
            F.expr("double(sum(copies_target)) * sum(copies_control) AS pairs"),
            F.expr("double(sum(copies)) AS n"),
            F.expr("if(count(*) > 1, sum(pow(copies, 3) - copies), NULL) AS ties"),
        )
    )
    return stats_df.select(
        *keys,
        "n_target",
        "n_control",
        "u_stat",
        F.expr("u_stat / pairs AS win_rate"),
        F.expr(
            "try_divide(u_stat - pairs / 2, sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))))"
        ).alias("z_stat"),
    ).withColumn("p_value", normal_p_value("z_stat"))


def distribution_shift_test(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the two-sample Kolmogorov-Smirnov statistic and the smallest value attaining it."""
    # Cross-multiply integer counts so that equal distances compare equal without rounding error.
    cdf_gap_sql = """abs(CAST(upto_target AS decimal(18, 0)) * CAST(n_control AS decimal(18, 0))
                 - CAST(upto_control AS decimal(18, 0)) * CAST(n_target AS decimal(18, 0)))"""
    max_gap_df = (
        _cumulative_counts_by_arm(samples, keys)
        .groupBy(*keys)
        .agg(
            *map(F.expr, _ARM_SIZE_EXPRS),
            F.expr(f"min(struct(-{cdf_gap_sql} AS negated_gap, value)) AS widest"),
        )
    )
    return max_gap_df.select(
        *keys,
        "n_target",
        "n_control",
        F.expr(
            "double(-widest.negated_gap) / (double(n_target) * n_control) AS ks_stat"
        ),
        F.expr("widest.value AS at_value"),
        F.expr(
            f"{KS_COEFFICIENT} * sqrt(1 / n_target + 1 / n_control) AS critical_value"
        ),
    ).withColumn("differs", F.expr("ks_stat > critical_value"))


def winsorized_verdict(
    units: DataFrame,
    segment: str,
    metrics: Sequence[str],
    pct: int = 99,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return lift verdicts on values capped at the ``pct``-th percentile of the pooled arms."""
    keys = [segment, "metric"]
    units = materialize(units.select(segment, "is_target", *metrics))
    samples = segment_samples(units, segment, metrics)
    caps_df = (
        _with_cumulative_counts(value_counts(samples, keys), keys)
        .groupBy(*keys)
        .agg(F.expr(f"{_percentile_sql(pct)} AS clip_at"))
    )
    clipped_df = samples.join(
        broadcast_if_small(materialize(caps_df)), keys
    ).withColumns(
        {"is_clipped": F.expr("value > clip_at"), "value": F.least("value", "clip_at")}
    )
    moments = arm_moments(
        clipped_df, [*keys, "clip_at"], F.count_if("is_clipped").alias("clipped")
    )
    return lift_verdict(student_ttest(moments), alpha).select(
        *keys, *TEST_COLUMNS, *VERDICT_FLAGS, "clip_at", "clipped"
    )


def robust_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the median, scaled MAD and Huber location estimate for each key."""
    counts_df = materialize(
        df.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
    )

    def join_to_counts(summary_df: DataFrame) -> DataFrame:
        return join_null_safe(
            counts_df, broadcast_if_small(materialize(summary_df)), keys, "inner"
        )

    medians_df = (
        _with_cumulative_counts(counts_df, keys)
        .groupBy(*keys)
        .agg(F.expr(f"{_MEDIAN_SQL} AS median_value"))
    )
    deviations_df = join_to_counts(medians_df).select(
        *keys,
        "median_value",
        "copies",
        F.expr("abs(value - median_value) AS value"),
    )
    scales_df = (
        _with_cumulative_counts(deviations_df, keys)
        .groupBy(*keys, "median_value")
        .agg(
            F.expr("max(n) AS n_values"),
            F.expr(f"{MAD_TO_STD} * {_MEDIAN_SQL} AS spread"),
        )
    )
    return _huber_location(join_to_counts(scales_df), keys)


def _huber_location(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve for the m at which the clipped residuals ``value - m`` sum to 0, without iterating.

    The sum is piecewise linear and non-increasing in m: each value contributes to the slope
    between the breakpoints ``value - limit`` and ``value + limit``. Running totals over the
    breakpoints give every linear piece, and the last piece that starts above zero contains the
    root. Breakpoints are centered on the median.
    """
    breakpoints_df = counts_df.withColumn(
        "limit", F.expr(f"{HUBER_THRESHOLD} * spread")
    ).select(
        *keys,
        "n_values",
        "median_value",
        "spread",
        "limit",
        F.expr(
            """inline(array(struct(value - median_value - limit AS kink, copies AS turn),
                            struct(value - median_value + limit AS kink, -copies AS turn)))"""
        ),
    )
    roots_df = (
        SlicedWindow.of(breakpoints_df, keys, ["kink", "turn"])
        .with_totals(
            slope=WindowAggregate("sum", "turn"),
            moment=WindowAggregate("sum", "turn * kink"),
        )
        .rows.withColumn("root", F.expr("try_divide(n_values * limit + moment, slope)"))
    )
    return roots_df.groupBy(*keys, "n_values", "median_value", "spread").agg(
        F.expr(
            """median_value + coalesce(
                 max_by(root, struct(kink, turn)) FILTER (WHERE spread > 0 AND kink <= root), 0)"""
        ).alias("robust_mean")
    )
