"""Two-sample t-tests by segment and metric, and the resulting lift verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.distributions import student_critical_value, student_p_value
from liftlab.operators.metrics import METRICS
from liftlab.operators.samples import metric_moments
from liftlab.schemas import CONTROL, SEGMENT, TARGET

ALPHA = 0.05

SAMPLE_COLUMNS = ("n_target", "n_control", "mean_target", "mean_control")
TEST_COLUMNS = (*SAMPLE_COLUMNS, "dof", "t_stat", "p_value")
VERDICT_FLAGS = ("is_significant", "is_positive", "has_lift")


def student_ttest(moments: DataFrame) -> DataFrame:
    """Add Student's pooled-variance t-test of target minus control to the per-arm moments.

    ``t_stat`` and the two-sided ``p_value`` are null if a sample is empty, ``dof`` is 0 or all
    values are equal. If both samples are constant but differ, ``t_stat`` is a signed infinity and
    ``p_value`` is 0. Also adds ``difference`` and its ``std_error``.
    """
    return (
        moments.selectExpr(
            "*",
            "if(least(n_target, n_control) > 0, n_target + n_control - 2, NULL) AS dof",
            "mean_target - mean_control AS difference",
        )
        .selectExpr(
            "*",
            """sqrt(try_divide((n_target - 1) * var_target + (n_control - 1) * var_control, dof)
                    * (try_divide(1, n_target) + try_divide(1, n_control))) AS std_error""",
        )
        .selectExpr(
            "*",
            """CASE
                 WHEN std_error > 0 THEN difference / std_error
                 WHEN std_error = 0 AND difference != 0 THEN difference * double('inf')
               END AS t_stat""",
        )
        .withColumn("p_value", student_p_value("t_stat", "dof"))
    )


def segment_moments(
    units: DataFrame,
    segment: str = SEGMENT,
    metrics: Sequence[str] = METRICS,
    arm: str = "is_target",
    target: object = TARGET,
    control: object = CONTROL,
) -> DataFrame:
    """Compute per-arm moments for each observed segment and each metric in a single pass.

    ``arm`` is the column whose ``target`` and ``control`` values identify the two samples. Units
    with any other label or a null segment are excluded from both samples, but their segment still
    appears in the output.
    """
    arm_label = F.when(F.isnotnull(segment), F.col(arm))
    normalized_arm = F.when(arm_label == target, TARGET).when(
        arm_label == control, CONTROL
    )
    return metric_moments(
        units.withColumn("is_target", normalized_arm), [segment], metrics
    )


def segmented_ttest(
    units: DataFrame,
    segment: str = SEGMENT,
    metrics: Sequence[str] = METRICS,
    arm: str = "is_target",
    target: object = TARGET,
    control: object = CONTROL,
) -> DataFrame:
    """Run Student's t-test per segment and metric on the samples defined by ``segment_moments``."""
    moments = segment_moments(units, segment, metrics, arm, target, control)
    return student_ttest(moments).select(segment, "metric", *TEST_COLUMNS)


def lift_verdict(test_results: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Flag each test as significant, positive (favouring the target arm), or both (``has_lift``).

    Lifecycle segments are derived from the same orders as the outcomes, so lift within a segment
    is descriptive only. See ``effects`` for causal estimates.
    """
    is_significant = F.expr(f"(p_value <= double({alpha})) IS TRUE")
    is_positive = F.expr("(t_stat > 0) IS TRUE")
    return test_results.withColumns(
        {
            "is_significant": is_significant,
            "is_positive": is_positive,
            "has_lift": is_significant & is_positive,
        }
    )


def welch_intervals(
    moments: DataFrame, keys: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Compute Welch's t-test and confidence interval, which don't assume equal variances.

    Both require at least two values per arm and nonzero variance in at least one arm.
    ``difference`` is reported even when these conditions are not met.
    """
    welch_stats = (
        moments.selectExpr(
            "*",
            "mean_target - mean_control AS difference",
            "try_divide(var_target, n_target) AS noise_target",
            "try_divide(var_control, n_control) AS noise_control",
        )
        .withColumn(
            "std_error",
            F.expr("""if(least(n_target, n_control) > 1,
                      nullif(sqrt(noise_target + noise_control), 0), NULL)"""),
        )
        .selectExpr(
            "*",
            "difference / std_error AS t_stat",
            """pow(std_error, 4) / nullif(
                 try_divide(pow(noise_target, 2), n_target - 1)
                 + try_divide(pow(noise_control, 2), n_control - 1), 0) AS dof""",
        )
        .withColumn("critical_t", student_critical_value("dof", alpha))
    )
    return welch_stats.select(
        *keys,
        "difference",
        F.expr("try_divide(difference, mean_control) AS relative_lift"),
        "std_error",
        "dof",
        "t_stat",
        student_p_value("t_stat", "dof").alias("p_value"),
        F.expr("difference - critical_t * std_error AS ci_low"),
        F.expr("difference + critical_t * std_error AS ci_high"),
    )
