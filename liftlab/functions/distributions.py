"""Tail probabilities and quantiles, using the Commons Math functions that ship with Spark."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# From this many degrees of freedom, a corrected normal approximation of the Student's t tail is
# more accurate than the beta function in double precision.
_NORMAL_APPROX_MIN_DOF = 1_000_000
_NEWTON_STEPS = 8


def _special_function_sql(function: str, *args: str) -> str:
    class_name, method = function.split(".")
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def _normal_p_value_sql(z: str) -> str:
    return _special_function_sql("Erf.erfc", f"abs({z}) / sqrt(2)")


def _student_p_value_sql(t: str, dof: str) -> str:
    t_squared = f"pow({t}, 2)"
    normal_approx = _normal_p_value_sql(
        f"{t} * (1 - 0.25D / {dof}) / sqrt(1 + {t_squared} / (2 * {dof}))"
    )
    central_prob = _special_function_sql(
        "Beta.regularizedBeta",
        f"{t_squared} / ({dof} + {t_squared})",
        "0.5",
        f"{dof} / 2",
    )
    tail_prob = _special_function_sql(
        "Beta.regularizedBeta", f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5"
    )
    return f"""
        CASE
          WHEN {t_squared} = double('inf') THEN 0
          WHEN {t_squared} >= 0 AND {dof} >= {_NORMAL_APPROX_MIN_DOF} THEN {normal_approx}
          WHEN {t_squared} < 1 THEN 1 - {central_prob}
          WHEN {t_squared} >= 1 THEN {tail_prob}
        END
    """


def normal_p_value(z: str) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return F.expr(f"CASE WHEN ({z}) IS NOT NULL THEN {_normal_p_value_sql(z)} END")


def student_p_value(t: str, dof: str) -> Column:
    """Return the two-sided p-value of Student's t; ``dof`` is positive and may be fractional."""
    return F.expr(_student_p_value_sql(f"({t})", f"({dof})"))


def normal_quantile(probability: float) -> float:
    """Return a standard normal quantile, rounded to six decimals to match published tables."""
    return round(NormalDist().inv_cdf(probability), 6)


def student_critical_value(dof: str, alpha: float) -> Column:
    """Return the two-sided critical value of Student's t at significance level ``alpha``.

    Uses Newton's method on log p as a function of log t, which is concave and nearly linear.
    """
    dof = f"({dof})"
    p_value = _student_p_value_sql("t", dof)
    log_beta = _special_function_sql("Beta.logBeta", f"{dof} / 2", "0.5")
    density = f"exp(-({dof} + 1) / 2 * log1p(t * t / {dof}) - {log_beta}) / sqrt({dof})"
    return F.expr(f"""
        aggregate(
          sequence(1, {_NEWTON_STEPS}),
          double({normal_quantile(1 - alpha / 2)}),
          (t, step) -> t * exp(ln({p_value} / {alpha}) * {p_value} / (2 * t * {density})))
        """)
