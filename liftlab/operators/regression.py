"""Regressions that aggregate cross products in Spark and solve a small linear system locally."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.schemas import TARGET
from liftlab.session import materialize

# Predictors of whether a customer orders in the campaign, as SQL over experiment units.
ORDERING_TERMS = {
    "intercept": "1",
    "target": f"is_target = '{TARGET}'",
    "log_pre_orders": "ln(1 + pre_orders)",
    "no_history": "pre_orders = 0",
}

_MAX_ITERATIONS = 40
_TOLERANCE = 1e-7
_MAX_CONDITION_NUMBER = 1e12


def cross_products(features: Sequence[str], weight: str) -> Column:
    """Return the weighted Gram matrix's upper triangle, for ``to_symmetric_matrix`` to expand."""
    index_pairs = zip(*np.triu_indices(len(features)))
    sums_sql = ", ".join(
        f"sum({weight} * {features[i]} * {features[j]})" for i, j in index_pairs
    )
    return F.expr(f"array({sums_sql})")


def weighted_sums(features: Sequence[str], weight: str) -> Column:
    """Return the weighted sum of each feature as an array column."""
    return F.expr(f"array({', '.join(f'sum({weight} * {name})' for name in features)})")


def to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def linear_predictor_sql(features: Sequence[str], coefficients: np.ndarray) -> str:
    """Return SQL for the dot product of the features and their coefficients."""
    return " + ".join(
        f"{c!r}D * {name}" for c, name in zip(coefficients.tolist(), features)
    )


def logistic_regression(
    df: DataFrame,
    outcome: str,
    terms: Mapping[str, str],
    max_steps: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Return each term's unpenalized maximum-likelihood coefficient, standard error and odds ratio.

    ``outcome`` and the ``terms`` are SQL expressions. All three results are null under
    collinearity or separation, where a general-purpose optimizer would return arbitrary numbers.
    Rows are first aggregated by covariate pattern, and Newton's method runs on the counts. Raises
    ``ArithmeticError`` if the likelihood is still increasing after ``max_steps`` iterations.
    """
    features = [f"x{i}" for i in range(len(terms))]
    counts_df = materialize(
        df.groupBy(
            *(F.expr(f"double({t}) AS {x}") for t, x in zip(terms.values(), features))
        )
        .agg(
            F.expr(f"count_if({outcome}) AS yes"),
            F.expr(f"count_if(NOT ({outcome})) AS no"),
        )
        .dropna()
    )
    estimates = _maximize_likelihood(counts_df, features, max_steps) or [
        (None, None)
    ] * len(terms)
    term_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficient).cast("double").alias("coefficient"),
            F.lit(std_error).cast("double").alias("std_error"),
        )
        for term, (coefficient, std_error) in zip(terms, estimates)
    ]
    return (
        df.sparkSession.range(0, 1, numPartitions=1)
        .select(F.inline(F.array(*term_structs)))
        .withColumn("odds_ratio", F.exp("coefficient"))
    )


def _maximize_likelihood(
    counts_df: DataFrame, features: Sequence[str], max_steps: int
) -> list[tuple[float, float]] | None:
    beta = np.zeros(len(features))
    step = np.zeros(len(features))
    best_log_likelihood = -np.inf
    improvement = np.inf
    for _ in range(max_steps):
        log_likelihood, gradient, information = (
            counts_df.withColumn(
                "eta", F.expr(linear_predictor_sql(features, beta + step))
            )
            .selectExpr("*", "1 / (1 + exp(-eta)) AS p", "1 / (1 + exp(eta)) AS q")
            .agg(
                F.expr("-sum(yes * log1p(exp(-eta)) + no * log1p(exp(eta)))"),
                weighted_sums(features, "(yes * q - no * p)"),
                cross_products(features, "(yes + no) * p * q"),
            )
            .first()
        )
        if log_likelihood is None:
            return None
        if not log_likelihood >= best_log_likelihood * (1 + 1e-12):
            step /= 2
            continue
        beta, best_log_likelihood, improvement = (
            beta + step,
            log_likelihood,
            log_likelihood - best_log_likelihood,
        )
        information = to_symmetric_matrix(information, len(features))
        if np.linalg.cond(information) > _MAX_CONDITION_NUMBER:
            return None
        covariance = np.linalg.inv(information)
        step = covariance @ np.array(gradient)
        if np.abs(step).max() < _TOLERANCE:
            return list(
                zip((beta + step).tolist(), np.sqrt(np.diag(covariance)).tolist())
            )
    if improvement > _TOLERANCE * (1 - best_log_likelihood):
        raise ArithmeticError(f"The regression has not converged in {max_steps} steps.")
    # The likelihood has plateaued but the steps are still large, so there is no finite maximum.
    return None
