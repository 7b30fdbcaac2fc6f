"""Weekly lifecycle status snapshots and transitions for all customers, including inactive ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.numbers import sum_or_zero
from liftlab.operators.lifecycle import (
    CHURN_STATUSES,
    EARLY_CHURN,
    ENGAGED_MIN_ORDERS,
    MIDDLE_CHURN,
    NEW,
    STATUSES,
    customer_week_window,
    aggregate_customer_weeks,
    lifecycle_status_expr,
)
from liftlab.operators.orders import filter_orders_before


def require_monday(day: date) -> None:
    """Raise ``ValueError`` unless ``day`` is a Monday, since statuses are based on whole weeks."""
    if day.weekday() != 0:
        raise ValueError(f"{day} is a {day:%A}; weeks start on Monday.")


def _customer_weeks_before(orders: DataFrame, as_of: date) -> DataFrame:
    require_monday(as_of)
    return aggregate_customer_weeks(
        filter_orders_before(orders, as_of),
        F.count("*").alias("orders"),
        sum_or_zero("order_total_amount").alias("gmv"),
    )


def churn_watchlist(
    orders: DataFrame, as_of: date, engaged_min: int = ENGAGED_MIN_ORDERS
) -> DataFrame:
    """Return the status on Monday ``as_of`` of every customer with an earlier order.

    Customers in early or middle churn are flagged as ``at_risk``.
    """
    return (
        _customer_weeks_before(orders, as_of)
        .groupBy("customer_id")
        .agg(
            F.expr("max(week) AS last_week"),
            F.expr("max_by(orders, week) AS orders_in_last_week"),
            F.expr(f"int(datediff(DATE '{as_of}', max(week)) / 7) AS weeks_since"),
            F.expr("sum(orders) AS orders"),
            F.expr("sum(gmv) AS gmv"),
        )
        .withColumn(
            "status",
            lifecycle_status_expr("weeks_since", "orders_in_last_week", engaged_min),
        )
        .selectExpr(
            "* EXCEPT (orders, gmv)",
            f"status IN ('{EARLY_CHURN}', '{MIDDLE_CHURN}') AS at_risk",
            "orders",
            "gmv",
        )
    )


def weekly_status_flows(
    orders: DataFrame, start: date, end: date, engaged_min: int = ENGAGED_MIN_ORDERS
) -> DataFrame:
    """Count customers by previous and current status for each Monday from ``start`` to ``end``.

    An active week determines a customer's statuses until their next active week. Customers with
    the same interval are aggregated first, so only the counts are exploded to one row per Monday.
    """
    require_monday(start)
    window = customer_week_window()
    customer_weeks = _customer_weeks_before(orders, end).select(
        "week",
        F.least("orders", F.lit(engaged_min)).alias("volume"),
        F.lag("week").over(window).alias("previous_week"),
        F.lag("orders").over(window).alias("previous_orders"),
        F.lead("week").over(window).alias("next_week"),
    )
    entry_status = lifecycle_status_expr(
        "datediff(week, previous_week) / 7", "previous_orders", engaged_min
    )
    intervals = customer_weeks.groupBy(
        "week",
        "volume",
        F.coalesce(entry_status, F.lit(NEW)).alias("on_entry"),
        F.expr(f"greatest(week + 7, DATE '{start}') AS first_monday"),
        F.expr(f"coalesce(next_week, DATE '{end}') AS last_monday"),
    ).count()
    snapshots = (
        intervals.filter("first_monday <= last_monday")
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_monday, first_monday), 7)) AS days"
        )
        .withColumn("as_of", F.date_add("first_monday", "days"))
        .withColumn("age", F.expr("datediff(as_of, week) / 7"))
    )
    previous_status = F.coalesce(
        lifecycle_status_expr("age - 1", "volume", engaged_min), "on_entry"
    )
    return (
        snapshots.groupBy(
            "as_of",
            previous_status.alias("previous_status"),
            lifecycle_status_expr("age", "volume", engaged_min).alias("status"),
        )
        .agg(F.sum("count").alias("customers"))
        .withColumn(
            "share",
            F.expr(
                "customers / sum(customers) OVER (PARTITION BY as_of, previous_status)"
            ),
        )
    )


def status_forecast(
    flows: DataFrame, as_of: date, horizon_weeks: int = 12
) -> DataFrame:
    """Forecast customers per status from ``as_of``, using average weekly transitions in ``flows``.

    The model is a Markov chain over the five statuses. No new customers are added, and a status
    with no observed transitions is treated as absorbing.
    """

    def count_sql(condition: str) -> str:
        return f"double(coalesce(sum(customers) FILTER (WHERE {condition}), 0))"

    def transition_prob_sql(source: str, target: str) -> str:
        source_filter = f"previous_status = '{source}'"
        transition_count = count_sql(f"{source_filter} AND status = '{target}'")
        return f"coalesce(try_divide({transition_count}, {count_sql(source_filter)}), {int(source == target)})"

    def array_sql(items: list[str]) -> str:
        return f"array({', '.join(items)})"

    initial_counts = array_sql(
        [count_sql(f"as_of = DATE '{as_of}' AND status = '{s}'") for s in STATUSES]
    )
    transition_matrix = array_sql(
        [
            array_sql([transition_prob_sql(source, s) for source in STATUSES])
            for s in STATUSES
        ]
    )
    next_counts = """transform(inflows, chances -> aggregate(
        zip_with(chances, element_at(path, -1), (chance, n) -> chance * n), 0D, (a, b) -> a + b))"""
    return (
        flows.agg(
            F.expr(f"{initial_counts} AS today"),
            F.expr(f"{transition_matrix} AS inflows"),
        )
        .selectExpr(
            f"""posexplode(aggregate(array_repeat(0, {horizon_weeks}), array(today),
                  (path, week) -> array_append(path, {next_counts}))) AS (weeks_ahead, counts)"""
        )
        .select(
            "weeks_ahead",
            F.explode(F.map_from_arrays(F.lit(list(STATUSES)), "counts")).alias(
                "status", "expected_customers"
            ),
        )
    )


def churn_alerts(customer_weeks: DataFrame, today: date) -> DataFrame:
    """Return alerts due by ``today``, one for each of the first three weeks of every inactive period.

    ``customer_weeks`` has one row per ``customer_id`` and active ``week``.
    """
    alert_structs = ", ".join(
        f"struct(week + {7 * (inactive_weeks + 1)} AS alert_date, '{status}' AS status)"
        for inactive_weeks, status in enumerate(CHURN_STATUSES, start=1)
    )
    return (
        customer_weeks.filter("week IS NOT NULL")
        .withColumn("next_week", F.lead("week").over(customer_week_window()))
        .selectExpr(
            "customer_id", "week", "next_week", f"inline(array({alert_structs}))"
        )
        .filter(f"alert_date <= least(next_week, DATE '{today}')")
        .selectExpr("customer_id", "alert_date", "week AS last_week", "status")
    )
