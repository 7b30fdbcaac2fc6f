"""Loyalty offer inputs: favourite restaurants, preferred order times and reward cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.numbers import sum_or_zero
from liftlab.functions.times import to_day
from liftlab.operators.orders import timed_orders
from liftlab.operators.running import SlicedWindow


def favourite_restaurants(orders: DataFrame, top: int = 3) -> DataFrame:
    """Return each customer's ``top`` restaurants, ranked by order count, recency and then id.

    Spark applies the top-N limit within each task before the shuffle. Customer totals are
    aggregated separately because a window sum would need all of an account's rows in one task.
    """
    valid_orders = orders.filter("merchant_id IS NOT NULL")
    merchant_counts = valid_orders.groupBy("customer_id", "merchant_id").agg(
        F.count("*").alias("orders"), to_day("max(ordered_at)").alias("last_order_date")
    )
    totals = valid_orders.groupBy("customer_id").agg(F.count("*").alias("all_orders"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("orders"), F.desc_nulls_last("last_order_date"), "merchant_id"
    )
    return (
        merchant_counts.withColumn("favourite_no", F.row_number().over(rank_window))
        .filter(f"favourite_no <= {top}")
        .join(totals, "customer_id")
        .selectExpr(
            "customer_id",
            "favourite_no",
            "merchant_id",
            "orders",
            "last_order_date",
            "orders / all_orders AS order_share",
        )
    )


def preferred_order_time(orders: DataFrame) -> DataFrame:
    """Return each customer's busiest UTC hour and weekday (Monday = 1); ties go to the earliest."""

    def histogram(column: str, num_bins: int) -> Column:
        counts = ", ".join(f"count_if({column} = {value})" for value in range(num_bins))
        return F.expr(f"array({counts}) AS by_{column}")

    return (
        timed_orders(orders)
        .selectExpr(
            "customer_id", "hour(ordered_at) AS hour", "weekday(ordered_at) AS weekday"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"), histogram("hour", 24), histogram("weekday", 7)
        )
        .selectExpr(
            "customer_id",
            "orders",
            "int(array_position(by_hour, array_max(by_hour))) - 1 AS best_hour",
            "array_max(by_hour) / orders AS hour_share",
            "int(array_position(by_weekday, array_max(by_weekday))) AS best_weekday",
            "array_max(by_weekday) / orders AS weekday_share",
        )
    )


def loyalty_reward_orders(orders: DataFrame, cycle_size: int = 5) -> DataFrame:
    """Return every ``cycle_size``-th order per customer, with the cycle's spend and length in days.

    Orders are numbered in evenly sized slices, so high-volume shared accounts do not cause skew.
    """
    eligible = (
        timed_orders(orders)
        .filter("order_id IS NOT NULL")
        .select("customer_id", "ordered_at", "order_id", "order_total_amount")
    )
    window = SlicedWindow.of(eligible, ["customer_id"], ["ordered_at", "order_id"])
    numbered = window.numbered("order_no", "orders")
    return (
        numbered.rows.groupBy(
            "customer_id", F.expr(f"(order_no - 1) div {cycle_size} + 1 AS reward_no")
        )
        .agg(
            F.expr(
                f"max(order_id) FILTER (WHERE order_no % {cycle_size} = 0) AS order_id"
            ),
            to_day("max(ordered_at)").alias("earned_on"),
            sum_or_zero("order_total_amount").alias("cycle_gmv"),
            F.datediff(to_day("max(ordered_at)"), to_day("min(ordered_at)")).alias(
                "cycle_days"
            ),
        )
        .filter("order_id IS NOT NULL")
    )
