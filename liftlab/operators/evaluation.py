"""Evaluation of customer scores against observed outcomes, by score band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.running import SlicedWindow
from liftlab.operators.samples import arm_aggregates

NUM_BANDS = 10


def with_score_bands(
    scored: DataFrame, score_column: str, num_bands: int = NUM_BANDS
) -> DataFrame:
    """Assign customers to equal-sized, 1-based bands by descending score, breaking ties by id."""
    negated = scored.withColumn("_negated", F.negative(score_column))
    ranked = SlicedWindow.of(negated, [], ["_negated", "customer_id"]).numbered(
        "_place", "_size"
    )
    band = F.expr(f"int((_place - 1) * {num_bands} div _size) + 1 AS band")
    return ranked.rows.select(*scored.columns, band)


def uplift_gain_curve(scored: DataFrame, num_bands: int = NUM_BANDS) -> DataFrame:
    """Compute the observed order lift and cumulative gain per ``predicted_uplift`` band.

    ``extra_orders`` estimates the incremental orders from sending the coupon to all customers in
    this band and higher-scoring bands. Its peak marks the optimal targeting cutoff.
    """
    window = "OVER (ORDER BY band)"
    cumulative_lift = f"""try_divide(sum(orders_target) {window}, sum(n_target) {window})
                      - try_divide(sum(orders_control) {window}, sum(n_control) {window})"""
    return (
        with_score_bands(scored, "predicted_uplift", num_bands)
        .groupBy("band")
        .agg(
            F.avg("predicted_uplift").alias("predicted_uplift"),
            *arm_aggregates(n="count(*)", orders="sum(post_orders)"),
        )
        .selectExpr(
            "band",
            "n_target",
            "n_control",
            "predicted_uplift",
            """try_divide(orders_target, n_target) - try_divide(orders_control, n_control)
               AS observed_uplift""",
            f"({cumulative_lift}) * sum(n_target + n_control) {window} AS extra_orders",
        )
    )


def churn_score_calibration(scored: DataFrame, num_bands: int = NUM_BANDS) -> DataFrame:
    """Compare predicted and observed churn rates per ``churn_probability`` band.

    ``churners_reached`` is cumulative recall: the share of all churners in this or a riskier band.
    """
    return (
        with_score_bands(scored, "churn_probability", num_bands)
        .groupBy("band")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("churned").alias("churners"),
            F.avg("churn_probability").alias("predicted_rate"),
        )
        .selectExpr(
            "*",
            "churners / customers AS observed_rate",
            """try_divide(sum(churners) OVER (ORDER BY band), sum(churners) OVER ())
               AS churners_reached""",
        )
    )
