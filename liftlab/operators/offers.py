"""Per-customer offer selection and arm assignment for the next campaign."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.churn import churn_watchlist
from liftlab.operators.design import stratified_assignment
from liftlab.operators.lifecycle import CHURN_STATUSES, NEW
from liftlab.operators.loyalty import favourite_restaurants, preferred_order_time
from liftlab.operators.orders import filter_orders_before
from liftlab.session import materialize

SMALLER_COUPON, COUPON_RETEST, LOYALTY = OFFERS = (
    "smaller coupon",
    "coupon retest",
    "loyalty",
)


def plan_next_campaign(
    orders: DataFrame, as_of: date, seed: int = 1, cycle_size: int = 5
) -> DataFrame:
    """Assign a segment, offer and arm to each customer who ordered before the Monday ``as_of``.

    Customers who first ordered last week get a smaller coupon, and churned customers get a coupon
    retest. Active customers get a loyalty offer with their favourite restaurant, preferred hour
    and orders remaining until the next reward, which is earned every ``cycle_size`` orders. Each
    segment is split evenly between the arms.
    """
    history = materialize(filter_orders_before(orders, as_of))
    is_new = "weeks_since = 1 AND orders = orders_in_last_week"
    segments = churn_watchlist(history, as_of).selectExpr(
        "customer_id", f"if({is_new}, '{NEW}', status) AS segment"
    )
    loyalty_profiles = (
        history.groupBy("customer_id")
        .agg(
            F.expr(
                f"int({cycle_size} - count(order_id) % {cycle_size}) AS orders_to_reward"
            )
        )
        .join(
            preferred_order_time(history).select("customer_id", "best_hour"),
            "customer_id",
        )
        .join(favourite_restaurants(history, top=1), "customer_id", "left")
        .withColumnRenamed("best_hour", "send_hour")
    )
    offer = (
        F.when(F.col("segment") == NEW, SMALLER_COUPON)
        .when(F.col("segment").isin(*CHURN_STATUSES), COUPON_RETEST)
        .otherwise(LOYALTY)
    )
    loyalty_columns = ("merchant_id", "send_hour", "orders_to_reward")
    return (
        stratified_assignment(segments, "segment", seed)
        .join(loyalty_profiles, "customer_id")
        .select(
            "customer_id",
            "segment",
            offer.alias("offer"),
            *(
                F.when(offer == LOYALTY, F.col(name)).alias(name)
                for name in loyalty_columns
            ),
            "is_target",
        )
    )
