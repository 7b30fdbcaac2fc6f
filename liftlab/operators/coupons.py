"""Coupon redemption auditing, order profit net of coupon cost, and the effect on redeemers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import to_day
from liftlab.operators.joins import join_dimension
from liftlab.operators.samples import (
    arm_aggregates,
    unpivot_metrics,
    per_arm_columns,
    with_metric_placeholders,
)
from liftlab.operators.ttest import ALPHA
from liftlab.operators.units import OUTCOME_COLUMNS
from liftlab.schemas import TARGET

BAD_VALUE = "bad_value"
NO_ORDER = "no_order"
WRONG_CUSTOMER = "wrong_customer"
REPEAT = "repeat"
OUTSIDE_CAMPAIGN = "outside_campaign"
NOT_TARGET = "not_target"
VALID = "valid"
# The marketplace pays for these coupons, whether or not the redemption was eligible.
CHARGED_STATUSES = (OUTSIDE_CAMPAIGN, NOT_TARGET, VALID)


def audit_redemptions(
    redemptions: DataFrame, orders: DataFrame, arms: DataFrame, campaign_start: date
) -> DataFrame:
    """Add a validation ``status`` and a ``charged`` flag to each logged redemption.

    Among rows that have a positive value and match an order and its customer, only the first per
    order is charged. It is valid if the order falls within the campaign and the customer is in the
    target arm. Deduplication uses a ``min`` aggregate, so it scales to any number of retries.
    """
    order_buyers = orders.selectExpr("order_id", "customer_id AS buyer", "ordered_at")
    with_orders = join_dimension(redemptions, order_buyers, ["order_id"])
    attempts = redemptions.filter("coupon_cents > 0").groupBy("order_id", "customer_id")
    first_redemptions = attempts.agg(F.min("redemption_id").alias("redemption_id"))
    target_flags = join_dimension(first_redemptions, arms, ["customer_id"]).selectExpr(
        "redemption_id", f"is_target <=> '{TARGET}' AS first_by_target"
    )
    status_sql = f"""
        CASE
          WHEN (coupon_cents > 0) IS NOT TRUE THEN '{BAD_VALUE}'
          WHEN buyer IS NULL THEN '{NO_ORDER}'
          WHEN NOT customer_id <=> buyer THEN '{WRONG_CUSTOMER}'
          WHEN first_by_target IS NULL THEN '{REPEAT}'
          WHEN (ordered_at >= TIMESTAMP_NTZ '{campaign_start}') IS NOT TRUE THEN '{OUTSIDE_CAMPAIGN}'
          WHEN NOT first_by_target THEN '{NOT_TARGET}'
          ELSE '{VALID}'
        END AS status
    """
    joined = with_orders.join(target_flags, "redemption_id", "left")
    return joined.selectExpr(
        *redemptions.columns, status_sql, f"status IN {CHARGED_STATUSES} AS charged"
    )


def order_profits(
    orders: DataFrame, margins: DataFrame, audited_redemptions: DataFrame
) -> DataFrame:
    """Compute each order's profit as its latest booked margin minus any charged coupon."""
    latest_margins = (
        margins.filter("margin_cents IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max_by("margin_cents", F.struct("booked_at", "entry_id")).alias(
                "margin_cents"
            )
        )
    )
    charges = audited_redemptions.filter("charged").select("order_id", "coupon_cents")
    return (
        orders.join(latest_margins, "order_id", "left")
        .join(charges, "order_id", "left")
        .fillna(0, "coupon_cents")
        .select(
            "order_id",
            "customer_id",
            to_day("ordered_at").alias("order_date"),
            "margin_cents",
            "coupon_cents",
            F.expr("margin_cents - coupon_cents AS profit_cents"),
        )
    )


def find_orphan_rows(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows whose ``order_id`` is null or has no match in ``orders``."""
    return join_dimension(
        df, orders.select("order_id"), ["order_id"], "left_anti"
    ).select(*df.columns)


def redeemer_effect(
    units: DataFrame,
    audited_redemptions: DataFrame,
    outcomes: Sequence[str] = OUTCOME_COLUMNS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Estimate the effect on redeemers: the difference in arm means over the difference in uptake.

    This is the Wald estimator with assignment as the instrument, so it attributes the whole effect
    to redemption. The standard error needs the variance of ``outcome - effect * uptake``, which is
    derived from per-arm variances and covariances, so one pass over the customers is enough.
    """
    redeemers = audited_redemptions.filter(
        F.col("status").isin(VALID, NOT_TARGET)
    ).select("customer_id")
    flagged_units = units.join(
        redeemers.distinct().withColumn("used", F.lit(1)), "customer_id", "left"
    )
    metric_values = unpivot_metrics(
        flagged_units.fillna(0, "used"), ["is_target", "used"], outcomes
    )
    moment_aggs = arm_aggregates(
        n="count(*)",
        uptake="avg(used)",
        mean="avg(value)",
        value_var="var_samp(value)",
        used_var="var_samp(used)",
        covar="covar_samp(value, used)",
    )
    residual_var_sql = """abs(value_var_{arm} - 2 * redeemer_effect * covar_{arm}
                      + pow(redeemer_effect, 2) * used_var_{arm})"""
    z = round(NormalDist().inv_cdf(1 - alpha / 2), 6)
    return (
        with_metric_placeholders(metric_values, outcomes)
        .groupBy("metric")
        .agg(*moment_aggs)
        .selectExpr(
            "*",
            "uptake_target - uptake_control AS gap",
            "mean_target - mean_control AS difference",
            "try_divide(difference, gap) AS redeemer_effect",
        )
        .withColumns(
            per_arm_columns(noise=f"try_divide({residual_var_sql}, n_{{arm}})")
        )
        .selectExpr(
            "metric",
            "n_target",
            "n_control",
            "uptake_target",
            "uptake_control",
            "difference",
            "redeemer_effect",
            "try_divide(sqrt(noise_target + noise_control), abs(gap)) AS std_error",
            f"redeemer_effect - {z}D * std_error AS ci_low",
            f"redeemer_effect + {z}D * std_error AS ci_high",
        )
    )
