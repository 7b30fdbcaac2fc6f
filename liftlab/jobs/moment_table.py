"""Per-arm moments stored as running sums, so updating verdicts needs only the changed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.numbers import METRIC_DECIMALS
from liftlab.jobs.tallies import sum_by_grain
from liftlab.operators.metrics import METRICS
from liftlab.operators.samples import merge_moments, unpivot_metrics, per_arm_columns
from liftlab.schemas import CONTROL, SEGMENT, TARGET
from liftlab.sources.store import VersionedTable

_SCALE = 10**METRIC_DECIMALS
# Squaring values this large or larger could overflow a decimal sum, so each gets its own row.
_OVERFLOW_THRESHOLD = "1e9"


class MomentTable:
    """Count, sum and sum of squares of each metric by segment and arm.

    Metrics are rounded, so they can be represented as fixed-point integers. The sums are
    therefore exact, and retracting a customer's old values leaves no rounding error.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def update(self, metrics_df: DataFrame, version: int) -> None:
        """Add the customer metrics with ``sign`` 1 and retract those with ``sign`` -1."""
        is_in_experiment = (
            f"{SEGMENT} IS NOT NULL AND is_target IN ('{TARGET}', '{CONTROL}')"
        )
        scaled_value = (
            f"bigint(rint(if(abs(value) < {_OVERFLOW_THRESHOLD}, value, 0) * {_SCALE}))"
        )
        sums_df = unpivot_metrics(
            metrics_df, [SEGMENT, "is_target", "sign"], METRICS
        ).selectExpr(
            SEGMENT,
            "metric",
            f"if({is_in_experiment}, is_target, NULL) AS is_target",
            f"if(abs(value) < {_OVERFLOW_THRESHOLD}, NULL, value) AS huge_value",
            "sign AS customers",
            "if(value IS NULL, 0, sign) AS n",
            f"CAST(sign * {scaled_value} AS decimal(38)) AS total",
            f"CAST(sign * {scaled_value} AS decimal(38)) * {scaled_value} AS squares",
        )
        if self.table.exists(version - 1):
            sums_df = sums_df.union(self.table.read(version - 1))
        grain = [SEGMENT, "metric", "is_target", "huge_value"]
        self.table.replace(
            sum_by_grain(sums_df, grain).filter("customers > 0"), version
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the moments by segment and metric. ``min`` and ``max`` are only bounds."""
        # Centre the sum of squares on the integer part of the mean while it is still exact.
        centred_df = self.table.read(as_of).selectExpr(
            "*",
            "total div nullif(n, 0) AS centre",
            "total - centre * n AS remainder",
            "double(squares - centre * (total + remainder)) AS scatter",
            f"coalesce(huge_value, (centre + try_divide(double(remainder), n)) / {_SCALE}) AS mean",
        )
        moment_exprs = {
            "mean": "mean",
            "var": f"try_divide(scatter - pow(remainder, 2) / n, n - 1) / pow({_SCALE}, 2)",
            "min": "if(scatter = 0, mean, double('-inf'))",
            "max": "if(scatter = 0, mean, double('inf'))",
        }
        arm_condition = "is_target = '{arm}' AND n > 0"
        partial_moments_df = centred_df.withColumns(
            per_arm_columns(
                n=f"if({arm_condition}, n, 0)",
                **{
                    name: f"if({arm_condition}, coalesce({sql}, 0), NULL)"
                    for name, sql in moment_exprs.items()
                },
            )
        )
        return merge_moments(partial_moments_df, [SEGMENT, "metric"])
