"""Per-customer spend, frequency and basket metrics by segment and arm.

The metrics are defined over the enriched orders but computed without building them: a merchant's
listing count becomes a weight on the order, and segments and arms are attached to weekly totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.numbers import round_metric
from liftlab.operators.enrichment import distinct_arm_labels, merchant_profiles
from liftlab.operators.items import with_item_totals
from liftlab.operators.joins import join_dimension
from liftlab.operators.lifecycle import (
    ENGAGED_MIN_ORDERS,
    to_order_segments,
    aggregate_customer_weeks,
    label_customer_weeks,
)
from liftlab.schemas import HIGH_PRICE_RANGES, LOW_PRICE_RANGES, SEGMENT

SPEND_METRIC = "gmv_per_user"
METRICS = (
    SPEND_METRIC,
    "aov",
    "freq",
    "items_per_order",
    "freq_low_price_range",
    "freq_high_price_range",
)

# Additive order-level measures that are summed into customer totals.
ORDER_AMOUNTS = ("gmv", "item_count")
ORDER_COUNTS = ("low_price_orders", "high_price_orders")
ORDER_MEASURES = (*ORDER_AMOUNTS, *ORDER_COUNTS)


def with_order_measures(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the ``ORDER_MEASURES`` columns, using the output of ``merchant_profiles``.

    Amounts and items are multiplied by the merchant's listing count, while each order is counted
    once. The ``items`` column is not required if ``items_tt`` is already present.
    """
    with_totals = orders if "items_tt" in orders.columns else with_item_totals(orders)
    return join_dimension(with_totals, merchants, ["merchant_id"]).selectExpr(
        "*",
        "order_total_amount * coalesce(listings, 1) AS gmv",
        "items_tt * coalesce(listings, 1) AS item_count",
        "if(order_id IS NOT NULL AND is_low_price, 1, 0) AS low_price_orders",
        "if(order_id IS NOT NULL AND is_high_price, 1, 0) AS high_price_orders",
    )


def _aggregate_weekly_measures(
    order_measures: DataFrame, engaged_min: int
) -> DataFrame:
    sums = [F.expr(f"sum({name}) AS {name}") for name in ORDER_MEASURES]
    return label_customer_weeks(
        aggregate_customer_weeks(order_measures, *sums), engaged_min
    )


def aggregate_customer_metrics(weeks: DataFrame) -> DataFrame:
    """Roll up labelled weekly sums of ``ORDER_MEASURES`` into metrics by customer and segment."""
    return (
        to_order_segments(weeks)
        .groupBy("customer_id", SEGMENT)
        .agg(
            round_metric("sum(gmv)").alias(SPEND_METRIC),
            round_metric("try_divide(sum(gmv), sum(orders_by_week))").alias("aov"),
            F.expr("sum(orders_by_week) AS freq"),
            round_metric("try_divide(sum(item_count), sum(orders_by_week))").alias(
                "items_per_order"
            ),
            F.expr("bigint(sum(low_price_orders)) AS freq_low_price_range"),
            F.expr("bigint(sum(high_price_orders)) AS freq_high_price_range"),
        )
    )


def customer_metrics(
    orders: DataFrame,
    assignments: DataFrame,
    restaurants: DataFrame,
    low: Sequence[str] = LOW_PRICE_RANGES,
    high: Sequence[str] = HIGH_PRICE_RANGES,
    engaged_min: int = ENGAGED_MIN_ORDERS,
) -> DataFrame:
    """Compute the six ``METRICS`` per segment, arm label and customer.

    Orders without a timestamp have a null segment, and unassigned customers have a null arm. The
    two per-order metrics divide by all orders, including those without an amount or items.
    """
    order_measures = with_order_measures(
        orders, merchant_profiles(restaurants, low, high)
    )
    return (
        aggregate_customer_metrics(
            _aggregate_weekly_measures(order_measures, engaged_min)
        )
        .join(distinct_arm_labels(assignments), "customer_id", "left")
        .select(SEGMENT, "is_target", "customer_id", *METRICS)
    )


def segment_kpi_cube(
    orders: DataFrame,
    assignments: DataFrame,
    restaurants: DataFrame,
    engaged_min: int = ENGAGED_MIN_ORDERS,
) -> DataFrame:
    """Aggregate orders, customers and spend by week, segment and arm, with all subtotals.

    Distinct counts are not additive, and a naive cube would shuffle each id eight times to compute
    them. Instead, each customer's first week, first week per segment and first arm label are
    flagged. Subtotals count only the flagged rows for the dimensions they roll up, so the cube
    runs on a small pre-aggregated table.
    """
    dimensions = ["week", SEGMENT, "is_target"]
    segment_window = Window.partitionBy("customer_id", SEGMENT).orderBy("week")
    label_window = Window.partitionBy("customer_id").orderBy("is_target")
    order_measures = with_order_measures(orders, merchant_profiles(restaurants))
    weeks = to_order_segments(
        _aggregate_weekly_measures(order_measures, engaged_min)
    ).withColumn("week_no_in_segment", F.row_number().over(segment_window))
    ranked_labels = distinct_arm_labels(assignments).withColumn(
        "label_no", F.row_number().over(label_window)
    )
    pre_aggregated = (
        weeks.join(ranked_labels, "customer_id", "left")
        .groupBy(*dimensions, F.expr("coalesce(label_no, 1) = 1 AS first_label"))
        .agg(
            F.expr("sum(orders_by_week) AS orders"),
            F.expr("count(*) AS in_week"),
            F.expr("count_if(week_no_in_segment = 1) AS in_segment"),
            F.expr("count_if(orders_last_week IS NULL) AS in_total"),
            F.expr("sum(gmv) AS gmv"),
        )
    )

    def distinct_count_sql(column: str) -> str:
        return f"if(grouping(is_target) = 0, sum({column}), sum(if(first_label, {column}, 0)))"

    totals = pre_aggregated.cube(*dimensions).agg(
        F.expr("grouping(week) = 0 AS by_week"),
        F.expr(f"grouping({SEGMENT}) = 0 AS by_segment"),
        F.expr("grouping(is_target) = 0 AS by_arm"),
        F.expr(f"{distinct_count_sql('orders')} AS orders"),
        F.expr(f"""
            CASE
              WHEN grouping(week) = 0 THEN {distinct_count_sql("in_week")}
              WHEN grouping({SEGMENT}) = 0 THEN {distinct_count_sql("in_segment")}
              ELSE {distinct_count_sql("in_total")}
            END AS customers
            """),
        F.expr("sum(gmv) AS gmv"),
    )
    grouping_flags = ["by_week", "by_segment", "by_arm"]
    return totals.select(
        *grouping_flags, *dimensions, "orders", "customers", "gmv"
    ).withColumn("aov", F.try_divide("gmv", "orders"))
