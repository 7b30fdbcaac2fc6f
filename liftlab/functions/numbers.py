"""Column expressions for parsing, summing and rounding amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_DECIMALS = 5

_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, ``NaN``, ``Infinity`` and ``2d`` give null."""
    return F.when(F.rlike(text, F.lit(_DECIMAL_PATTERN)), text).try_cast("double")


def sum_or_zero(amount: str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.expr(f"coalesce(sum({amount}), 0)")


def round_float_noise(value: str) -> Column:
    """Round away the floating-point error in a sum, which depends on summation order."""
    return F.expr(f"round({value}, {2 * METRIC_DECIMALS})")


def round_metric(value: str) -> Column:
    """Round half up to five decimals, without float error deciding ties such as 0.01 / 16."""
    return F.round(round_float_noise(value), METRIC_DECIMALS)
