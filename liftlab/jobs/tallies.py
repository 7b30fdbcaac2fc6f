"""Incrementally maintained sums that support adding and retracting order versions.

Rows carry a ``sign`` of 1 or -1, as in ``OrderTable.movements``. Sums use decimals because a
mistyped amount would leave a permanent rounding error in a floating-point sum, even once corrected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Amounts of this magnitude or more could overflow a decimal sum, so sum them separately as doubles.
_OVERFLOW_THRESHOLD = "1e18"


def amount_partial_sums(amount_col: str) -> list[Column]:
    """Return the additive partial-sum columns that represent the sum of ``amount_col``."""
    signed_amount = f"sign * {amount_col}"
    fits_decimal = f"abs({amount_col}) < {_OVERFLOW_THRESHOLD}"
    return [
        F.expr(
            f"CAST(if({fits_decimal}, {signed_amount}, 0) AS decimal(38, 10)) AS {amount_col}_exact"
        ),
        F.expr(f"if(NOT {fits_decimal}, {signed_amount}, 0) AS {amount_col}_huge"),
        F.expr(f"if({amount_col} IS NULL, 0, sign) AS {amount_col}_values"),
    ]


def combine_partial_sums(amount_col: str) -> Column:
    """Combine aggregated ``amount_partial_sums`` into a total; null if there are no non-null values."""
    return F.expr(
        f"if({amount_col}_values > 0, double({amount_col}_exact) + {amount_col}_huge, NULL)"
    )


def sum_by_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Group by the ``grain`` columns and sum all other columns."""
    sums = [
        F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in grain
    ]
    return df.groupBy(*grain).agg(*sums)
