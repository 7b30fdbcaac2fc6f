"""Weekly retention and cumulative spend tests that track the campaign effect over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.distributions import normal_p_value
from liftlab.functions.numbers import round_float_noise, sum_or_zero
from liftlab.operators.lifecycle import customer_week_window, aggregate_customer_weeks
from liftlab.operators.orders import filter_orders_since, timed_orders
from liftlab.operators.samples import (
    arm_aggregates,
    arm_moments,
    merge_moments,
    pad_with_zeros,
    per_arm_columns,
)
from liftlab.operators.ttest import ALPHA, SAMPLE_COLUMNS, student_ttest


def retention_rate_test(orders: DataFrame, arms: DataFrame, start: date) -> DataFrame:
    """Compute weekly retention of pre-campaign buyers by arm, from ``start`` (a Monday) onward.

    The two retention rates are compared with a pooled two-proportion z-test.
    """
    customer_window = customer_week_window()
    cohort_weeks = (
        aggregate_customer_weeks(timed_orders(orders))
        .withColumn("first_week", F.first("week").over(customer_window))
        .filter(f"first_week < DATE '{start}'")
        .join(arms, "customer_id")
    )
    # Aggregate to one row per calendar week. Each customer counts as `first` in exactly one week.
    weekly_counts = cohort_weeks.groupBy("week").agg(
        *arm_aggregates(retained="count(*)", first="count_if(week = first_week)")
    )
    pooled_rate = "(retained_target + retained_control) / (n_target + n_control)"
    std_error = f"""sqrt({pooled_rate} * (1 - {pooled_rate})
                         * (try_divide(1, n_target) + try_divide(1, n_control)))"""
    return (
        weekly_counts.withColumns(per_arm_columns(n="sum(first_{arm}) OVER ()"))
        .filter(f"week >= DATE '{start}'")
        .select("week", "n_target", "n_control", "retained_target", "retained_control")
        .withColumns(per_arm_columns(rate="try_divide(retained_{arm}, n_{arm})"))
        .withColumn(
            "z_stat", F.expr(f"try_divide(rate_target - rate_control, {std_error})")
        )
        .withColumn("p_value", normal_p_value("z_stat"))
    )


def cumulative_spend_moments(
    orders: DataFrame, arms: DataFrame, start: date
) -> DataFrame:
    """Compute moments of all customers' cumulative spend since ``start`` for each week with orders.

    A customer's running total is constant from one active week until their next. Totals are
    aggregated per such interval, and only the aggregates are exploded across the weeks they cover,
    which avoids a cross join of customers and weeks.
    """
    customer_window = customer_week_window()
    running_totals = (
        aggregate_customer_weeks(
            filter_orders_since(orders, start),
            sum_or_zero("order_total_amount").alias("gmv"),
        )
        .withColumns(
            {
                "spend": F.sum("gmv").over(customer_window),
                "until": F.lead("week").over(customer_window),
            }
        )
        .withColumn("value", round_float_noise("spend"))
        .join(arms, "customer_id")
    )
    interval_moments = arm_moments(running_totals, ["week", "until"]).withColumn(
        "weeks", F.expr("collect_set(week) OVER ()")
    )
    exploded_moments = interval_moments.withColumn(
        "week",
        F.expr("explode(filter(weeks, w -> w >= week AND (w < until) IS NOT FALSE))"),
    )
    return pad_with_zeros(merge_moments(exploded_moments, ["week"]), arms)


def cumulative_weekly_effect(
    orders: DataFrame, arms: DataFrame, start: date
) -> DataFrame:
    """Run a t-test on cumulative spend at the end of each week, with no correction for peeking."""
    weekly_moments = cumulative_spend_moments(orders, arms, start).withColumn(
        "week_no", F.row_number().over(Window.orderBy("week"))
    )
    return student_ttest(weekly_moments).select(
        "week", "week_no", *SAMPLE_COLUMNS, "t_stat", "p_value"
    )


def sequential_spend_test(
    orders: DataFrame, arms: DataFrame, start: date, alpha: float = ALPHA
) -> DataFrame:
    """Test cumulative spend weekly, using alpha spending to allow early stopping after any week.

    The interim analysis after campaign week k uses the level ``alpha / (k * (k + 1))``. The levels
    sum to less than ``alpha``, bounding the type I error for any campaign length and any dependence
    between weeks. ``can_stop`` is true from the first week that is significant at its own level.
    """
    return (
        student_ttest(cumulative_spend_moments(orders, arms, start))
        .withColumn(
            "campaign_week",
            F.expr(f"int(ceil(datediff(week + 7, DATE '{start}') / 7))"),
        )
        .withColumn(
            "level", F.expr(f"double({alpha}) / campaign_week / (campaign_week + 1)")
        )
        .selectExpr(
            "week",
            "campaign_week",
            "difference",
            "p_value",
            "level",
            "bool_or((p_value <= level) IS TRUE) OVER (ORDER BY week) AS can_stop",
        )
    )
