"""Weekly activity and lifecycle labels for each week in which a customer orders.

Orders are aggregated by customer and week before any window function runs, so even the largest
account's window partition has at most one row per calendar week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftlab.functions.times import to_week_start
from liftlab.schemas import SEGMENT

# Lifecycle labels, ordered from new to longest inactive, plus a fallback for invalid data.
NEW = "new"
ENGAGED = "active engaged"
ACTIVE = "active"
EARLY_CHURN = "early churn"
MIDDLE_CHURN = "middle churn"
LATE_CHURN = "late/lost churn"
OTHERS = "others"

CHURN_STATUSES = (EARLY_CHURN, MIDDLE_CHURN, LATE_CHURN)
STATUSES = (ENGAGED, ACTIVE, *CHURN_STATUSES)

# Minimum orders in a week for a customer to count as engaged the following week.
ENGAGED_MIN_ORDERS = 3

LIFECYCLE_COLUMNS = (
    "week",
    "customer_id",
    "orders_by_week",
    "orders_last_week",
    "previous_order",
    "week_diff",
    SEGMENT,
)


def customer_week_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by week, nulls first."""
    return Window.partitionBy("customer_id").orderBy("week")


def lifecycle_status_expr(
    weeks_since: str, order_count: str, engaged_min: int = ENGAGED_MIN_ORDERS
) -> Column:
    """Derive the status from the weeks since the last active week and that week's order count."""
    return F.expr(f"""
        CASE
          WHEN {weeks_since} = 1 AND {order_count} > 0
            THEN if({order_count} >= {engaged_min}, '{ENGAGED}', '{ACTIVE}')
          WHEN {weeks_since} = 2 THEN '{EARLY_CHURN}'
          WHEN {weeks_since} = 3 THEN '{MIDDLE_CHURN}'
          WHEN {weeks_since} >= 4 THEN '{LATE_CHURN}'
        END
        """)


def aggregate_customer_weeks(orders: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate orders by customer and week into ``orders_by_week`` and any extra ``measures``.

    Orders without a timestamp are grouped under a null week.
    """
    return orders.groupBy("customer_id", to_week_start("ordered_at").alias("week")).agg(
        F.expr("count(order_id) AS orders_by_week"), *measures
    )


def weekly_frequency(orders: DataFrame, counted: bool = False) -> DataFrame:
    """Compute the order count, customer count and orders per customer for each week.

    Set ``counted`` if the input comes from ``aggregate_customer_weeks``, to avoid a second shuffle
    by customer.
    """
    weeks = orders if counted else aggregate_customer_weeks(orders)
    return (
        weeks.groupBy("week")
        .agg(F.sum("orders_by_week").alias("orders"), F.count("*").alias("customers"))
        .withColumn("freq", F.expr("round(orders / customers, 1)"))
    )


def label_customer_weeks(
    weeks: DataFrame, engaged_min: int = ENGAGED_MIN_ORDERS
) -> DataFrame:
    """Label each customer week by the gap since the previous active week and that week's orders."""
    window = customer_week_window()
    label = F.coalesce(
        F.when(F.isnull("orders_last_week"), NEW),
        lifecycle_status_expr("week_diff", "orders_last_week", engaged_min),
        F.lit(OTHERS),
    )
    return (
        weeks.withColumns(
            {
                "orders_last_week": F.lag("orders_by_week").over(window),
                "previous_order": F.lag("week").over(window),
            }
        )
        .withColumn("week_diff", F.expr("datediff(week, previous_order) / 7"))
        .withColumn(SEGMENT, label)
    )


def to_order_segments(weeks: DataFrame) -> DataFrame:
    """Clear the segment of null weeks so that orders without a timestamp get no segment."""
    return weeks.withColumn(SEGMENT, F.expr(f"if(week IS NULL, NULL, {SEGMENT})"))


def lifecycle_segments(
    orders: DataFrame, engaged_min: int = ENGAGED_MIN_ORDERS
) -> DataFrame:
    """Label each week in which a customer orders as new, active, engaged or a return from churn.

    Inactive weeks have no row, so a churn label marks the week the customer returned. For
    customers who have not returned, see ``churn.churn_watchlist``.
    """
    return label_customer_weeks(aggregate_customer_weeks(orders), engaged_min).select(
        *LIFECYCLE_COLUMNS
    )
