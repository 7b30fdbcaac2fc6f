"""Hypothesis tests for per-customer ratio metrics and baseline-adjusted outcomes.

Both need the variance of ``y - slope * x``, where the slope is only known after a pass over the
data. It can be derived from the variances and the covariance, so a single pass is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.distributions import normal_p_value
from liftlab.operators.metrics import SPEND_METRIC
from liftlab.operators.samples import (
    arm_aggregates,
    per_arm_columns,
    with_metric_placeholders,
)
from liftlab.operators.ttest import SAMPLE_COLUMNS, student_ttest
from liftlab.operators.units import BASELINE_COLUMNS, OUTCOME_COLUMNS
from liftlab.schemas import SEGMENT

# Relative differences below this tolerance are treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-13

_PAIRED_MOMENTS = {
    "n": "count(y)",
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "var_x": "var_samp(x)",
    "var_y": "var_samp(y)",
    "cov": "covar_samp(x, y)",
}


def _residual_variance_sql(slope: str, suffix: str) -> str:
    """Build SQL for the variance of ``y - slope * x``, exactly 0 for a constant or single value."""
    variance = (
        f"var_y{suffix} - 2 * {slope} * cov{suffix} + pow({slope}, 2) * var_x{suffix}"
    )
    threshold = f"{_VARIANCE_TOLERANCE} * var_y{suffix} + pow({_VARIANCE_TOLERANCE} * mean_y{suffix}, 2)"
    return f"if({variance} > {threshold}, {variance}, 0)"


def ratio_test(
    units: DataFrame,
    segment: str = SEGMENT,
    numerator: str = SPEND_METRIC,
    denominator: str = "freq",
) -> DataFrame:
    """Compare a ratio of sums, such as spend per order, between arms using the delta method.

    Standard errors treat customers, not orders, as the independent units. A segment needs at least
    two customers with a positive denominator in each arm. Null numerators are treated as 0.
    """
    pairs = units.selectExpr(
        f"`{segment}`",
        "is_target",
        f"double(`{denominator}`) AS x",
        f"double(coalesce(`{numerator}`, 0)) AS y",
    ).filter(f"`{segment}` IS NOT NULL AND x > 0")
    ratio_variance = (
        _residual_variance_sql("ratio_{arm}", "_{arm}")
        + " / (n_{arm} * pow(mean_x_{arm}, 2))"
    )
    return (
        pairs.groupBy(segment)
        .agg(*arm_aggregates(**_PAIRED_MOMENTS))
        .filter("least(n_target, n_control) >= 2")
        .withColumns(per_arm_columns(ratio="mean_y_{arm} / mean_x_{arm}"))
        .withColumns(per_arm_columns(noise=ratio_variance))
        .withColumn("std_error", F.expr("sqrt(noise_target + noise_control)"))
        .select(
            segment,
            "n_target",
            "n_control",
            "ratio_target",
            "ratio_control",
            "std_error",
        )
        .withColumn(
            "z_stat", F.expr("try_divide(ratio_target - ratio_control, std_error)")
        )
        .withColumn("p_value", normal_p_value("z_stat"))
    )


def baseline_adjusted_effect(
    units: DataFrame,
    outcomes: Sequence[str] = OUTCOME_COLUMNS,
    baselines: Sequence[str] = BASELINE_COLUMNS,
) -> DataFrame:
    """Run a t-test on each outcome after adjusting for its pre-campaign baseline (CUPED).

    ``theta`` is the regression slope of the outcome on the baseline, pooled over both arms.
    ``variance_reduction`` is the fraction of the outcome's variance removed by the adjustment.
    """
    metric_structs = ", ".join(
        f"struct('{y}' AS metric, double(`{x}`) AS x, double(`{y}`) AS y)"
        for y, x in zip(outcomes, baselines, strict=True)
    )
    samples = units.selectExpr("is_target", f"inline(array({metric_structs}))").dropna(
        subset=["x", "y"]
    )
    moments = (
        with_metric_placeholders(samples, outcomes)
        .groupBy("metric")
        .agg(
            *arm_aggregates(**_PAIRED_MOMENTS),
            *(
                F.expr(aggregate).alias(name)
                for name, aggregate in _PAIRED_MOMENTS.items()
            ),
            F.expr("min(x) < max(x) AS x_varies"),
            F.expr("min(y) < max(y) AS y_varies"),
        )
        .withColumn("theta", F.expr("if(x_varies AND y_varies, cov / var_x, 0)"))
        .withColumn("var_left", F.expr(_residual_variance_sql("theta", "")))
        .withColumns(
            per_arm_columns(
                mean="""if(var_left = 0 AND n_{arm} > 0,
                           mean_y, mean_y_{arm} - theta * (mean_x_{arm} - mean_x))""",
                var=_residual_variance_sql("theta", "_{arm}"),
            )
        )
    )
    return student_ttest(moments).selectExpr(
        "metric",
        "theta",
        *SAMPLE_COLUMNS,
        "difference",
        "t_stat",
        "p_value",
        "if(y_varies, 1 - var_left / var_y, NULL) AS variance_reduction",
    )
