"""Subgroup discovery: interpretable rules under which the coupon's lift is unusually high or low."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.distributions import normal_p_value
from liftlab.operators.samples import arm_aggregates
from liftlab.operators.ttest import ALPHA
from liftlab.schemas import ARMS
from liftlab.session import materialize

CATEGORICAL_ATTRIBUTES = ("status", "city", "lang")
NUMERIC_THRESHOLDS = {
    "tenure_days": (0, 42, 100, 365),
    "pre_orders": (0, 2, 6),
    "pre_gmv": (100, 300),
}

_SUM_COLUMNS = [f"{name}_{arm}" for name in ("n", "sum", "squares") for arm in ARMS]


def discover_subgroups(
    units: DataFrame,
    outcome: str = "post_orders",
    categories: Sequence[str] = CATEGORICAL_ATTRIBUTES,
    thresholds: Mapping[str, Sequence[float]] = NUMERIC_THRESHOLDS,
    top_n: int = 5,
    min_arm_size: int = 20,
    alpha: float = ALPHA,
    seed: int = 1,
) -> DataFrame:
    """Find the ``top_n`` rules each with ``higher`` and ``lower`` lift than all other customers.

    A rule is one condition on a pre-campaign attribute, or two on different attributes. Rules are
    ranked on a random half of the customers, where a two-condition rule must outperform each of
    its conditions alone. They are then evaluated on the holdout half: ``p_value`` is one-sided,
    and ``confirmed`` applies a Bonferroni correction for the number of rules reported.
    """
    contrasts_df = materialize(
        _compute_contrasts(
            _aggregate_by_rule(units, outcome, categories, thresholds, seed)
        )
    )
    top_rules_df = _select_top_rules(
        contrasts_df.filter("NOT is_holdout"), top_n, min_arm_size
    )
    return (
        top_rules_df.join(contrasts_df.filter("is_holdout"), "conditions", "left")
        .withColumn("tail", normal_p_value("z_stat") / 2)
        .selectExpr(
            "direction",
            "rule_no",
            "array_join(conditions, ' and ') AS rule",
            "discovery_lift",
            "discovery_z",
            "coalesce(customers, 0) AS holdout_customers",
            "lift AS holdout_lift",
            "lift_elsewhere AS holdout_lift_elsewhere",
            "if(z_stat * discovery_z > 0, tail, 1 - tail) AS p_value",
        )
        .withColumn(
            "confirmed",
            F.expr(f"(p_value * count(*) OVER () <= double({alpha})) IS TRUE"),
        )
    )


def _select_top_rules(
    contrasts_df: DataFrame, top_n: int, min_arm_size: int
) -> DataFrame:
    """Select the ``top_n`` rules in each direction, deduplicated by attribute set."""
    rules_df = contrasts_df.filter(
        f"smallest_arm >= {min_arm_size} AND z_stat != 0"
    ).selectExpr(
        "conditions",
        "attributes",
        "if(z_stat > 0, 'higher', 'lower') AS direction",
        "lift AS discovery_lift",
        "z_stat AS discovery_z",
    )
    single_condition_df = contrasts_df.filter("size(conditions) = 1").selectExpr(
        "conditions[0] AS condition", "abs(z_stat) AS strength_alone"
    )
    for i in (0, 1):
        rules_df = (
            rules_df.withColumn("condition", F.get("conditions", i))
            .join(single_condition_df, "condition", "left")
            .filter("size(conditions) = 1 OR abs(discovery_z) > strength_alone + 1e-9")
            .drop("condition", "strength_alone")
        )
    sort_order = [F.abs("discovery_z").desc(), "conditions"]
    attributes_window = Window.partitionBy("direction", "attributes").orderBy(
        *sort_order
    )
    direction_window = Window.partitionBy("direction").orderBy(*sort_order)
    return (
        rules_df.withColumn("rule_no", F.row_number().over(attributes_window))
        .filter("rule_no = 1")
        .withColumn("rule_no", F.row_number().over(direction_window))
        .filter(f"rule_no <= {top_n}")
    )


def _candidate_rules_sql(attributes: Sequence[str]) -> str:
    """Return SQL for all rules of up to two conditions; ``met[i]`` tests ``attributes[i]``."""
    rules = []
    for size in (0, 1, 2):
        for indices in combinations(range(len(attributes)), size):
            names = sorted({attributes[i] for i in indices})
            if len(names) == size:
                conditions_sql = ", ".join(f"met[{i}]" for i in indices)
                rules.append(
                    f"(array({conditions_sql}) AS conditions, '{','.join(names)}' AS attributes)"
                )
    return f"array({', '.join(rules)})"


def _aggregate_by_rule(
    units: DataFrame,
    outcome: str,
    categories: Sequence[str],
    thresholds: Mapping[str, Sequence[float]],
    seed: int,
) -> DataFrame:
    """Aggregate the outcome by rule, holdout split and arm; the empty rule matches all customers.

    Customers who meet the same conditions are pre-aggregated before the rules are enumerated.
    """
    conditions = [(name, f"concat('{name} = ', {name})") for name in categories] + [
        (
            name,
            f"concat('{name} ', elt(1 + int({name} > {cutoff}), '<=', '>'), ' {cutoff}')",
        )
        for name, cutoffs in thresholds.items()
        for cutoff in cutoffs
    ]
    grouped_df = units.groupBy(
        F.expr(f"pmod(xxhash64({seed}, customer_id), 2) = 1 AS is_holdout"),
        F.expr(f"array({', '.join(sql for _, sql in conditions)}) AS met"),
    ).agg(
        *arm_aggregates(
            n=f"count({outcome})",
            sum=f"sum(double({outcome}))",
            squares=f"sum(pow({outcome}, 2))",
        )
    )
    return (
        grouped_df.selectExpr(
            "*", f"inline({_candidate_rules_sql([name for name, _ in conditions])})"
        )
        .filter("size(array_compact(conditions)) = size(conditions)")
        .groupBy("is_holdout", "conditions", "attributes")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def _compute_contrasts(sums_df: DataFrame) -> DataFrame:
    """Compute the lift inside and outside each rule, and the z-statistic of their difference."""
    sums_df = materialize(sums_df)
    totals_df = sums_df.filter("size(conditions) = 0").selectExpr(
        "is_holdout", *(f"{name} AS all_{name}" for name in _SUM_COLUMNS)
    )
    sizes, means, squared_std_errors = [], [], []
    for template in ("{0}_{1}", "(all_{0}_{1} - {0}_{1})"):
        for arm in ARMS:
            n, total, sum_squares = (
                template.format(name, arm) for name in ("n", "sum", "squares")
            )
            mean = f"try_divide({total}, {n})"
            sizes.append(n)
            means.append(mean)
            squared_std_errors.append(
                f"try_divide({sum_squares} - {total} * {mean}, double({n}) * ({n} - 1))"
            )
    # Safe to broadcast: `totals_df` has one row for each split (discovery and holdout).
    return (
        sums_df.filter("size(conditions) > 0")
        .join(F.broadcast(totals_df), "is_holdout")
        .selectExpr(
            "is_holdout",
            "conditions",
            "attributes",
            "n_target + n_control AS customers",
            f"least({', '.join(sizes)}) AS smallest_arm",
            f"{means[0]} - {means[1]} AS lift",
            f"{means[2]} - {means[3]} AS lift_elsewhere",
            f"sqrt(greatest(0, {' + '.join(squared_std_errors)})) AS std_error",
        )
        .withColumn("z_stat", F.expr("try_divide(lift - lift_elsewhere, std_error)"))
    )
