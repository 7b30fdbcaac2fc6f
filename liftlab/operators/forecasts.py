"""Per-customer churn and spend forecasts over a four-week horizon.

Models are trained on features as of four weeks before the cutoff, with labels from those four
weeks, and then score features as of the cutoff. Later orders are used only for the actual
outcome columns that the forecasts are evaluated against.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.orders import timed_orders
from liftlab.session import materialize

HORIZON_DAYS = 28

# Cap the feature lookback so that features are consistent between training and scoring.
_LOOKBACK_DAYS = 56
# Prior weight, in orders, for shrinking a customer's typical order value towards the global one.
_PRIOR_ORDERS = 5

_RECENCY_SQL = "exp(-days_since_last / 14)"
_TENURE_SQL = f"least(days_since_first, {_LOOKBACK_DAYS})"
_CHURN_FEATURES = (
    f"ln(least(days_since_last, {_LOOKBACK_DAYS}))",
    f"least(days_since_last, {2 * _LOOKBACK_DAYS})",
    f"ln({_TENURE_SQL})",
    "log1p(orders_14d)",
    "log1p(orders_28d)",
    "log1p(orders_56d)",
)
_SPEND_FEATURES = (
    "orders_14d",
    "orders_28d",
    "orders_56d",
    _RECENCY_SQL,
    f"orders_56d * {_RECENCY_SQL}",
    f"orders_56d / ({_TENURE_SQL} + 14)",
)


def customer_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each buyer's history and four-week outcomes at ``cutoff`` and four weeks earlier.

    The earlier snapshot has ``is_training`` set. Both are computed in a single aggregation.
    """

    def spend_sql(condition: str) -> str:
        return f"coalesce(sum(amount) FILTER (WHERE {condition}), 0)"

    in_horizon = f"age <= 0 AND age > -{HORIZON_DAYS}"
    with_age = timed_orders(orders).selectExpr(
        "customer_id",
        "order_total_amount AS amount",
        f"datediff(DATE '{cutoff}', date(ordered_at)) AS age",
        "explode(array(false, true)) AS is_training",
    )
    return (
        with_age.withColumn("age", F.expr(f"age - if(is_training, {HORIZON_DAYS}, 0)"))
        .groupBy("customer_id", "is_training")
        .agg(
            F.expr("count_if(age > 0) AS prior_orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {days}) AS orders_{days}d")
                for days in (14, 28, _LOOKBACK_DAYS)
            ),
            F.expr("count_if(age > 0 AND amount > 0) AS paid_orders"),
            F.expr("avg(ln(amount)) FILTER (WHERE age > 0) AS log_value"),
            F.expr(f"{spend_sql(f'age BETWEEN 1 AND {HORIZON_DAYS}')} AS previous_gmv"),
            F.expr(f"count_if({in_horizon}) AS actual_orders"),
            F.expr(f"{spend_sql(in_horizon)} AS actual_gmv"),
        )
        .filter("prior_orders > 0")
    )


def _with_features(snapshots: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return snapshots.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )


def churn_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict each buyer's probability of no orders in the four weeks from ``cutoff``.

    The observed outcome is returned as ``churned``.
    """
    snapshots = _with_features(
        materialize(customer_snapshots(orders, cutoff)), _CHURN_FEATURES
    )
    training = snapshots.filter("is_training").withColumn(
        "label", F.expr("int(actual_orders = 0)")
    )
    scored = snapshots.filter("NOT is_training")
    n_train, n_churned = training.selectExpr("count(*)", "count_if(label = 1)").first()
    if 0 < n_churned < n_train:
        scored = (
            LogisticRegression(regParam=1 / n_train, tol=1e-5)
            .fit(training)
            .transform(scored)
        )
        probability = F.get(vector_to_array(F.col("probability")), 1)
    else:
        probability = F.lit((n_churned + 1) / (n_train + 2))
    return scored.select(
        "customer_id",
        "days_since_last",
        F.expr("actual_orders = 0 AS churned"),
        F.round(probability, 6).alias("churn_probability"),
    )


def spend_forecast(
    orders: DataFrame, cutoff: date, outlier_multiple: float = 3
) -> DataFrame:
    """Predict each buyer's spend in the four weeks from ``cutoff``, alongside the actual spend.

    The model predicts spend in multiples of the customer's typical order value. Frequent buyers
    have higher variance and are down-weighted, so a shared account has no more influence than an
    individual. Training labels are capped at ``outlier_multiple`` typical values per order.
    """
    snapshots = materialize(customer_snapshots(orders, cutoff))
    log_prior, n_active = (
        snapshots.filter("is_training")
        .selectExpr("round(coalesce(avg(log_value), 0), 9)", "count_if(actual_gmv > 0)")
        .first()
    )
    typical_order = f"""exp((coalesce(paid_orders * log_value, 0) + {_PRIOR_ORDERS} * {log_prior!r}D)
                            / (paid_orders + {_PRIOR_ORDERS}))"""
    snapshots = _with_features(snapshots, _SPEND_FEATURES).withColumn(
        "unit", F.expr(typical_order)
    )
    training = snapshots.filter("is_training").selectExpr(
        "features",
        f"greatest(0, least(actual_gmv / unit, {outlier_multiple} * actual_orders)) AS label",
        "1 / (1 + orders_56d + pow(orders_56d / 10, 2)) AS weight",
    )
    scored = snapshots.filter("NOT is_training")
    if n_active:
        regression = LinearRegression(
            regParam=1 / n_active, weightCol="weight", solver="normal"
        )
        scored = regression.fit(training).transform(scored)
    else:
        scored = scored.withColumn("prediction", F.expr("previous_gmv / unit"))
    return scored.selectExpr(
        "customer_id",
        "prior_orders",
        "previous_gmv",
        "actual_gmv",
        "round(greatest(0, prediction * unit), 2) AS predicted_gmv",
    )
