"""Campaign economics: coupon break-even cost and spend lift decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.samples import arm_aggregates, per_arm_columns
from liftlab.operators.ttest import ALPHA, segment_moments, welch_intervals

# Default take rate: the share of customer spend that the marketplace keeps.
DEFAULT_MARGIN = 0.15


def coupon_break_even(
    units: DataFrame, segment: str, margin: float = DEFAULT_MARGIN, alpha: float = ALPHA
) -> DataFrame:
    """Compute the break-even coupon cost per targeted customer for each segment.

    ``break_even_cost`` is ``margin`` times the incremental campaign spend per customer.
    ``safe_cost`` uses the lower bound of the Welch confidence interval instead, and is 0 when
    there is no significant positive lift.
    """
    moments = segment_moments(units, segment, ["post_gmv"])
    return welch_intervals(
        moments, [segment, "n_target", "n_control"], alpha
    ).selectExpr(
        f"`{segment}`",
        "n_target",
        "n_control",
        "difference AS extra_gmv",
        "ci_low",
        "ci_high",
        f"{margin} * difference AS break_even_cost",
        f"{margin} * greatest(ci_low, 0) AS safe_cost",
    )


def spend_lift_decomposition(units: DataFrame, segment: str) -> DataFrame:
    """Decompose each segment's spend lift into buyer share, orders per buyer and order value.

    Spend per customer is the product of the three factors. Each factor's ``contribution`` is its
    Shapley value: its marginal effect averaged over all orderings in which the factors could change
    from control to target. The contributions therefore sum to the total difference. Segments are
    dropped unless both arms have at least one buyer.
    """
    factors = {
        "buyer_share": "buyers_{arm} / n_{arm}",
        "orders_per_buyer": "orders_{arm} / buyers_{arm}",
        "order_value": "gmv_{arm} / orders_{arm}",
    }

    def contribution_sql(factor: str) -> str:
        a, b = (other for other in factors if other != factor)
        weight_sql = f"""({a}_control * {b}_control + {a}_target * {b}_target) / 3
                     + ({a}_control * {b}_target + {a}_target * {b}_control) / 6"""
        return f"""struct('{factor}' AS factor,
                          {factor}_target AS value_target, {factor}_control AS value_control,
                          ({factor}_target - {factor}_control) * ({weight_sql}) AS contribution)"""

    total_aggs = arm_aggregates(
        n="count(*)",
        buyers="sum(int(post_orders > 0))",
        orders="sum(post_orders)",
        gmv="sum(post_gmv)",
    )
    return (
        units.groupBy(segment)
        .agg(*total_aggs)
        .filter("buyers_target > 0 AND buyers_control > 0")
        .withColumns(per_arm_columns(**factors))
        .select(
            segment,
            F.expr(f"inline(array({', '.join(map(contribution_sql, factors))}))"),
        )
    )
