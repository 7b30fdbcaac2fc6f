"""Multiple hypothesis testing corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.running import SlicedWindow, WindowFrame, WindowAggregate
from liftlab.operators.ttest import ALPHA
from liftlab.session import materialize


def adjust_p_values(tests: DataFrame) -> DataFrame:
    """Add Holm's ``p_holm`` and the Benjamini-Hochberg ``q_value`` to a test family of any size.

    Rows with a null ``p_value`` are excluded from the family and get nulls. Tied p-values get the
    same results in any order, so a hash is used as a tiebreaker to spread them across slices.
    """
    # Materialize first: recomputation could change a p-value's low-order bits, and so its slice.
    materialized = materialize(tests).selectExpr(
        "*", "p_value IS NOT NULL AS _in_family", "xxhash64(*) AS _tie_break"
    )
    adjusted = (
        SlicedWindow.of(materialized, ["_in_family"], ["p_value", "_tie_break"])
        .numbered("_rank", "_tests")
        .with_totals(
            p_holm=WindowAggregate("max", "(_tests - _rank + 1) * p_value"),
            q_value=WindowAggregate(
                "min", "_tests / _rank * p_value", WindowFrame.FROM_HERE
            ),
        )
    )
    return adjusted.rows.select(*tests.columns, "p_holm", "q_value").withColumn(
        "p_holm", F.expr("if(p_holm > 1, 1, p_holm)")
    )


def with_corrected_verdicts(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Flag significant positive lifts under FWER (``lift_holm``) and FDR (``lift_fdr``) control."""
    return adjust_p_values(tests).selectExpr(
        "*",
        f"(p_holm <= double({alpha}) AND t_stat > 0) IS TRUE AS lift_holm",
        f"(q_value <= double({alpha}) AND t_stat > 0) IS TRUE AS lift_fdr",
    )
