"""Versioned table of published lift verdicts; all earlier versions remain readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators.joins import join_null_safe
from liftlab.operators.ttest import ALPHA, TEST_COLUMNS, lift_verdict, student_ttest
from liftlab.schemas import SEGMENT
from liftlab.sources.store import VersionedTable


class VerdictTable:
    """Lift verdicts, stored as one table version per publication."""

    def __init__(self, spark: SparkSession, path: str, alpha: float = ALPHA) -> None:
        self.table = VersionedTable(spark, path)
        self.alpha = alpha

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.table.read(as_of)

    def publish(self, moments: DataFrame, version: int | None = None) -> int:
        """Run a t-test per segment and metric on the arms' moments, and write a new version."""
        test_results = student_ttest(moments).select(SEGMENT, "metric", *TEST_COLUMNS)
        return self.table.replace(lift_verdict(test_results, self.alpha), version)

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Compare two versions side by side; ``flipped`` is true where ``has_lift`` changed."""
        join_keys = [SEGMENT, "metric"]
        result_cols = ["t_stat", "p_value", "has_lift"]
        old, new = (
            self.read(version).selectExpr(
                *join_keys, *(f"{name} AS {side}_{name}" for name in result_cols)
            )
            for side, version in (("old", old_version), ("new", new_version))
        )
        return (
            join_null_safe(old, new, join_keys, "full")
            .fillna(False, ["old_has_lift", "new_has_lift"])
            .selectExpr(
                *join_keys,
                *(f"{side}_{name}" for name in result_cols for side in ("old", "new")),
                "old_has_lift != new_has_lift AS flipped",
            )
        )
