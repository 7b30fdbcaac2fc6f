"""Experiment units: customers with a valid arm assignment, including those with no orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.numbers import round_metric, sum_or_zero
from liftlab.functions.times import to_day, parse_timestamp
from liftlab.schemas import CONTROL, TARGET

OUTCOME_COLUMNS = ("post_orders", "post_gmv")
# Pre-campaign counterparts of ``OUTCOME_COLUMNS``, in the same order.
BASELINE_COLUMNS = ("pre_orders", "pre_gmv")


def clean_arm_assignments(assignments: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``is_target`` for customers assigned to exactly one arm."""
    return (
        assignments.filter(
            f"customer_id IS NOT NULL AND is_target IN ('{TARGET}', '{CONTROL}')"
        )
        .groupBy("customer_id")
        .agg(
            F.expr(f"bool_or(is_target = '{TARGET}') AS in_target"),
            F.expr(f"bool_or(is_target = '{CONTROL}') AS in_control"),
        )
        .filter("in_target != in_control")
        .selectExpr(
            "customer_id", f"if(in_target, '{TARGET}', '{CONTROL}') AS is_target"
        )
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count and GMV per customer, including orders with a null timestamp."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), sum_or_zero("order_total_amount").alias("gmv")
    )


def experiment_units(orders: DataFrame, arms: DataFrame, start: date) -> DataFrame:
    """Return each customer in ``arms`` with order count and spend before and since ``start``."""
    is_pre_period = f"ordered_at < TIMESTAMP_NTZ '{start}'"
    activity = orders.groupBy("customer_id").agg(
        F.expr(f"count_if({is_pre_period}) AS pre_orders"),
        round_metric(f"sum(order_total_amount) FILTER (WHERE {is_pre_period})").alias(
            "pre_gmv"
        ),
        F.expr(f"count_if(NOT {is_pre_period}) AS post_orders"),
        round_metric(
            f"sum(order_total_amount) FILTER (WHERE NOT {is_pre_period})"
        ).alias("post_gmv"),
    )
    return arms.join(activity, "customer_id", "left").fillna(
        0, [*BASELINE_COLUMNS, *OUTCOME_COLUMNS]
    )


def with_profiles(
    customers: DataFrame, consumers: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``signup_date`` and the given consumer columns, using the minimum if values conflict."""
    profiles = (
        consumers.withColumn("signed_up_at", parse_timestamp("created_at"))
        .groupBy("customer_id")
        .agg(
            *(F.min(name).alias(name) for name in attributes),
            to_day("min(signed_up_at)").alias("signup_date"),
        )
    )
    return customers.join(profiles, "customer_id", "left")


def with_tenure(customers: DataFrame, start: date) -> DataFrame:
    """Add ``tenure_days``, from ``signup_date`` to ``start``; negative for later sign-ups."""
    return customers.withColumn(
        "tenure_days", F.expr(f"datediff(DATE '{start}', signup_date)")
    )
