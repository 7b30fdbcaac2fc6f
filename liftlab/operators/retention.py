"""Customer retention by arm: cohorts, segment transitions and time to second order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.times import to_day
from liftlab.operators.lifecycle import customer_week_window, aggregate_customer_weeks
from liftlab.operators.orders import filter_orders_before, timed_orders
from liftlab.schemas import SEGMENT


def cohort_retention(orders: DataFrame, arms: DataFrame) -> DataFrame:
    """Return the share of customers ordering at each week offset, by arm and first-order week."""
    cohort_window = Window.partitionBy("is_target", "cohort_week")
    return (
        aggregate_customer_weeks(timed_orders(orders))
        .withColumn("cohort_week", F.first("week").over(customer_week_window()))
        .join(arms, "customer_id")
        .withColumn("week_offset", F.expr("int(datediff(week, cohort_week) / 7)"))
        .groupBy("is_target", "cohort_week", "week_offset")
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .select(
            "is_target", "cohort_week", "week_offset", "cohort_size", "active_customers"
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def segment_transitions(segments: DataFrame, arms: DataFrame) -> DataFrame:
    """Count lifecycle segment transitions from each customer's week to their next, by arm."""
    return (
        segments.filter("week IS NOT NULL")
        .withColumn("to_label", F.lead(SEGMENT).over(customer_week_window()))
        .filter("to_label IS NOT NULL")
        .join(arms, "customer_id")
        .groupBy("is_target", F.expr(f"{SEGMENT} AS from_label"), "to_label")
        .agg(
            F.count("*").alias("transitions"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .withColumn(
            "share",
            F.expr(
                "transitions / sum(transitions) OVER (PARTITION BY is_target, from_label)"
            ),
        )
    )


def second_order_survival(
    orders: DataFrame, arms: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Return Kaplan-Meier curves of the days from first to second order, by arm.

    Only customers acquired on or after ``start`` are included. Those without a second order
    before ``as_of`` are censored on that day.
    """
    day_window = Window.partitionBy("customer_id").orderBy("day")
    first_orders_df = (
        filter_orders_before(orders, as_of)
        .groupBy("customer_id", to_day("ordered_at").alias("day"))
        .agg(F.count("*").alias("orders"))
        .withColumns(
            {
                "next_day": F.lead("day").over(day_window),
                "no": F.row_number().over(day_window),
            }
        )
        .filter(f"no = 1 AND day >= DATE '{start}'")
        .withColumn("second_day", F.expr("if(orders > 1, day, next_day)"))
        .withColumn(
            "duration_days",
            F.expr(f"datediff(coalesce(second_day, DATE '{as_of}'), day)"),
        )
    )
    durations_df = (
        first_orders_df.join(arms, "customer_id")
        .groupBy("is_target", "duration_days")
        .agg(F.count("second_day").alias("repeated"), F.count("*").alias("ended"))
    )
    arm_window = Window.partitionBy("is_target")
    survival_prob = F.product(F.expr("1 - repeated / at_risk"))
    return (
        durations_df.withColumn(
            "at_risk", F.sum("ended").over(arm_window.orderBy(F.desc("duration_days")))
        )
        .selectExpr(
            "is_target",
            "duration_days",
            "at_risk",
            "repeated",
            "ended - repeated AS censored",
        )
        .withColumn("survival", survival_prob.over(arm_window.orderBy("duration_days")))
    )
