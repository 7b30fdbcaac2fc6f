"""Campaign effect estimates over all assigned customers, including non-buyers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.distributions import normal_quantile
from liftlab.functions.numbers import round_float_noise
from liftlab.operators.churn import churn_watchlist
from liftlab.operators.items import explode_order_items
from liftlab.operators.joins import join_dimension
from liftlab.operators.lifecycle import NEW
from liftlab.operators.multiplicity import with_corrected_verdicts
from liftlab.operators.orders import filter_orders_since
from liftlab.operators.samples import arm_moments, metric_moments, pad_with_zeros
from liftlab.operators.ttest import (
    ALPHA,
    SAMPLE_COLUMNS,
    TEST_COLUMNS,
    lift_verdict,
    student_ttest,
)
from liftlab.operators.units import OUTCOME_COLUMNS, customer_totals
from liftlab.schemas import ARMS, CONTROL, TARGET
from liftlab.session import materialize


def intent_to_treat(
    units: DataFrame, metrics: Sequence[str] = OUTCOME_COLUMNS, alpha: float = ALPHA
) -> DataFrame:
    """Estimate the per-customer effect, its confidence interval and the total target-arm lift."""
    margin = f"{normal_quantile(1 - alpha / 2)} * std_error"
    return student_ttest(metric_moments(units, [], metrics)).selectExpr(
        "metric",
        *SAMPLE_COLUMNS,
        "difference",
        "try_divide(difference, mean_control) AS relative_lift",
        "difference * n_target AS incremental_total",
        f"difference - {margin} AS ci_low",
        f"difference + {margin} AS ci_high",
        "t_stat",
        "p_value",
    )


def with_status_at(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Add each customer's lifecycle ``status`` as of a Monday, or ``new`` if they had no orders.

    When ``as_of`` is the campaign start, this is a pre-treatment segment unaffected by the coupon.
    """
    statuses = churn_watchlist(orders, as_of).select("customer_id", "status")
    return customers.join(statuses, "customer_id", "left").fillna(NEW, ["status"])


def coupon_groups(assignments: DataFrame) -> DataFrame:
    """Return customers assigned to exactly one group: a coupon value or control (null value)."""
    is_control = f"is_target = '{CONTROL}'"
    return (
        assignments.filter("customer_id IS NOT NULL")
        .filter(
            f"{is_control} OR (is_target = '{TARGET}' AND coupon_value IS NOT NULL)"
        )
        .selectExpr(
            "customer_id",
            f"struct(is_target, if({is_control}, NULL, coupon_value) AS coupon_value) AS listed",
        )
        .groupBy("customer_id")
        .agg(F.min("listed").alias("listed"), F.max("listed").alias("also_listed"))
        .filter("listed = also_listed")
        .select("customer_id", "listed.*")
    )


def coupon_value_comparison(
    orders: DataFrame, assignments: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Test each coupon value for lift in ``orders`` and ``gmv`` against the shared control."""
    metrics = ["orders", "gmv"]
    totals = customer_totals(orders).withColumn("gmv", round_float_noise("gmv"))
    units = (
        coupon_groups(assignments)
        .join(totals, "customer_id", "left")
        .fillna(0, metrics)
    )
    moments = materialize(metric_moments(units, ["coupon_value"], metrics))
    control_columns = [name for name in moments.columns if name.endswith("_control")]
    control = moments.filter("coupon_value IS NULL").select("metric", *control_columns)
    coupons = moments.filter("coupon_value IS NOT NULL").drop(*control_columns)
    paired = coupons.join(control, "metric", "left").fillna(0, ["n_control"])
    return lift_verdict(
        student_ttest(paired).select("coupon_value", "metric", *TEST_COLUMNS), alpha
    )


def count_lift(
    events: DataFrame, arms: DataFrame, key: str, alpha: float = ALPHA
) -> DataFrame:
    """Test whether target customers have more ``events`` than control for each ``key`` value.

    Every test includes all customers in ``arms``, most with a count of 0. ``has_lift`` controls
    the false discovery rate across all keys at ``alpha``.
    """
    counts = (
        events.filter(F.isnotnull(key))
        .groupBy(key, "customer_id")
        .agg(F.expr("double(count(*)) AS value"))
    )
    totals = [
        F.expr(f"sum(if(is_target = '{arm}', bigint(value), 0)) AS orders_{arm}")
        for arm in ARMS
    ]
    moments = arm_moments(
        join_dimension(counts, arms, ["customer_id"], "inner"), [key], *totals
    )
    tests = student_ttest(pad_with_zeros(moments, arms)).select(
        key, "orders_target", "orders_control", "t_stat", "p_value"
    )
    return with_corrected_verdicts(tests, alpha).select(
        *tests.columns, "q_value", F.col("lift_fdr").alias("has_lift")
    )


def restaurant_level_lift(
    orders: DataFrame, arms: DataFrame, start: date, alpha: float = ALPHA
) -> DataFrame:
    """Count orders since ``start`` by restaurant and arm, and test each restaurant for lift."""
    return count_lift(filter_orders_since(orders, start), arms, "merchant_id", alpha)


def dish_level_lift(
    orders: DataFrame, arms: DataFrame, start: date, alpha: float = ALPHA
) -> DataFrame:
    """Count orders since ``start`` that contain each dish, by arm, and test each dish for lift."""
    items = explode_order_items(filter_orders_since(orders, start), "customer_id")
    dishes = items.select("order_id", "customer_id", "item_name").distinct()
    return count_lift(dishes, arms, "item_name", alpha)


def order_hour_lift(
    orders: DataFrame, arms: DataFrame, start: date, alpha: float = ALPHA
) -> DataFrame:
    """Count orders since ``start`` by UTC hour of day and arm, and test each hour for lift."""
    hourly = filter_orders_since(orders, start).withColumn(
        "order_hour", F.hour("ordered_at")
    )
    return count_lift(hourly, arms, "order_hour", alpha)
