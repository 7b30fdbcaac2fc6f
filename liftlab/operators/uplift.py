"""Uplift model that predicts each customer's incremental orders from the coupon."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from liftlab.operators.regression import (
    cross_products,
    linear_predictor_sql,
    to_symmetric_matrix,
    weighted_sums,
)
from liftlab.schemas import TARGET
from liftlab.session import materialize

# Knots of the piecewise-linear tenure features, in days from sign-up to campaign start.
_TENURE_KNOTS = (-56, -14, 14, 60, 180, 540)
# Accounts above this multiple of their fold's 99th-percentile activity are downweighted.
_SHARED_ACCOUNT_MULTIPLIER = 4
# Ridge shrinkage of the effect coefficients towards 0, equivalent to about this many customers.
_SHRINKAGE = 20

_SCALED_PRE_ORDERS_SQL = "pre_orders / 10"
_FEATURES = (
    "1",
    "tenure_days IS NULL",
    *(
        f"least(1, greatest(0, (tenure_days - {start}) / {end - start}))"
        for start, end in zip(_TENURE_KNOTS, _TENURE_KNOTS[1:])
    ),
    "pre_orders = 0",
    _SCALED_PRE_ORDERS_SQL,
    f"if(tenure_days <= 60, {_SCALED_PRE_ORDERS_SQL}, 0)",
    "least(2, greatest(0, try_divide(pre_gmv, pre_orders) / 100))",
)


def score_coupon_uplift(units: DataFrame, folds: int = 5, seed: int = 1) -> DataFrame:
    """Predict out-of-fold uplift for each experiment unit; ``units`` must have ``tenure_days``.

    Orders are regressed on the features and their interactions with the arm; the interaction terms
    give the treatment effect. Sufficient statistics are aggregated per fold and arm in one pass,
    and each fold's model is fitted on the other folds' statistics. Accounts with outlying activity
    for their fold are downweighted rather than capped, so a shared account cannot dominate the fit.
    """
    feature_columns = [f"x{index}" for index in range(len(_FEATURES))]
    passthrough_columns = ["customer_id", "is_target", "post_orders"]
    features = materialize(
        units.select(*passthrough_columns, "tenure_days", "pre_orders", "pre_gmv")
    ).selectExpr(
        *passthrough_columns,
        f"pmod(xxhash64({seed}, customer_id), {folds}) AS fold",
        "1 + pre_orders + post_orders AS activity",
        *(
            f"double({feature_sql}) AS {name}"
            for feature_sql, name in zip(_FEATURES, feature_columns)
        ),
    )
    outlier_thresholds = features.groupBy("fold").agg(
        F.expr(
            f"{_SHARED_ACCOUNT_MULTIPLIER} * percentile_disc(0.99) WITHIN GROUP (ORDER BY activity) fence"
        )
    )
    fold_stats = (
        features.join(F.broadcast(outlier_thresholds), "fold")
        .withColumn("weight", F.expr("pow(least(1, fence / activity), 4)"))
        .groupBy("fold", "is_target")
        .agg(
            cross_products(feature_columns, "weight").alias("xx"),
            weighted_sums(feature_columns, "weight * post_orders").alias("xy"),
        )
        .collect()
    )
    models = (
        _solve_effect_coefficients(
            [row for row in sorted(fold_stats) if row.fold != fold]
        )
        for fold in range(folds)
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {linear_predictor_sql(feature_columns, model)}"
        for fold, model in enumerate(models)
    )
    return features.selectExpr(
        *passthrough_columns,
        f"round(CASE fold {when_clauses} END, 6) AS predicted_uplift",
    )


def _solve_effect_coefficients(fold_stats: Sequence[Row]) -> np.ndarray:
    """Solve the ridge normal equations and return the treatment effect coefficients.

    The model is ``orders = x . baseline +/- x . effect / 2``, with + for target and - for control.
    """
    n_features = len(_FEATURES)
    xtx = np.zeros((2 * n_features, 2 * n_features))
    xty = np.zeros(2 * n_features)
    for row in fold_stats:
        arm_coding = np.array([1, 0.5 if row.is_target == TARGET else -0.5])
        xtx += np.kron(
            np.outer(arm_coding, arm_coding), to_symmetric_matrix(row.xx, n_features)
        )
        xty += np.kron(arm_coding, row.xy)
    penalty = np.diag(np.repeat([0.01, _SHRINKAGE / 4], n_features))
    return np.linalg.solve(xtx + penalty, xty)[n_features:]
