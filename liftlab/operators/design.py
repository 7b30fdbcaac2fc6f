"""Experiment design: validity checks, power analysis and stratified randomization."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.distributions import normal_p_value
from liftlab.operators.metrics import METRICS
from liftlab.operators.running import SlicedWindow
from liftlab.operators.samples import arm_aggregates, metric_moments
from liftlab.operators.ttest import ALPHA, SAMPLE_COLUMNS, student_ttest
from liftlab.schemas import CONTROL, SEGMENT, TARGET

# A p-value below this under a 50/50 split indicates sample ratio mismatch (broken assignment).
MISMATCH_ALPHA = 0.001
# A covariate is imbalanced if its absolute standardized mean difference exceeds this threshold.
IMBALANCE_LIMIT = 0.1


def sample_ratio_check(
    customers: DataFrame, by: str, alpha: float = MISMATCH_ALPHA
) -> DataFrame:
    """Run a chi-square test of equal arm sizes, overall (``scope`` is ``all``) and per ``by`` value."""
    count_aggs = arm_aggregates(n="count(*)")
    overall_counts = customers.agg(*count_aggs).withColumn("scope", F.lit("all"))
    group_counts = customers.groupBy(by).agg(*count_aggs).withColumn("scope", F.lit(by))
    return (
        group_counts.unionByName(overall_counts, allowMissingColumns=True)
        .select(
            "scope",
            by,
            "n_target",
            "n_control",
            F.expr("try_divide(n_target, n_target + n_control) AS target_share"),
            F.expr(
                "try_divide(pow(n_target - n_control, 2), n_target + n_control) AS chi_square"
            ),
        )
        .withColumn("p_value", normal_p_value("sqrt(chi_square)"))
        .withColumn("mismatch", F.expr(f"(p_value < double({alpha})) IS TRUE"))
    )


def covariate_balance(
    units: DataFrame, covariates: Sequence[str], threshold: float = IMBALANCE_LIMIT
) -> DataFrame:
    """Compute the standardized mean difference between arms for each pre-campaign covariate."""
    return (
        metric_moments(units, [], covariates)
        .selectExpr(
            "metric AS covariate",
            *SAMPLE_COLUMNS,
            """if(least(n_target, n_control) > 1,
                  try_divide(mean_target - mean_control, sqrt((var_target + var_control) / 2)),
                  NULL) AS std_difference""",
        )
        .withColumn(
            "imbalanced", F.expr(f"(abs(std_difference) > double({threshold})) IS TRUE")
        )
    )


def aa_false_positive_rate(
    units: DataFrame,
    segment: str = SEGMENT,
    metrics: Sequence[str] = METRICS,
    alpha: float = ALPHA,
    salt: str = "aa:",
) -> DataFrame:
    """Estimate the false positive rate from A/A tests on random splits of the control group.

    Each of the 64 hex digits of a customer's salted SHA-256 hash assigns them to an arm in one
    split. All splits are partially aggregated in a single pass before the shuffle.
    """
    hash_digits = F.split(F.sha2(F.concat(F.lit(salt), "customer_id"), 256), "")
    aa_splits = (
        units.filter(f"is_target = '{CONTROL}' AND `{segment}` IS NOT NULL")
        .select(segment, *metrics, F.posexplode(hash_digits).alias("split", "digit"))
        .withColumn("is_target", F.expr(f"if(digit <= '7', '{TARGET}', '{CONTROL}')"))
    )
    return (
        student_ttest(metric_moments(aa_splits, [segment, "split"], metrics))
        .groupBy(segment, "metric")
        .agg(
            F.count("p_value").alias("tests"),
            F.expr(f"count_if(p_value <= double({alpha})) AS significant"),
        )
        .withColumn("false_positive_rate", F.try_divide("significant", "tests"))
    )


def sample_size_plan(
    moments: DataFrame,
    keys: Sequence[str],
    relative_change: float = 0.05,
    alpha: float = ALPHA,
    power: float = 0.8,
) -> DataFrame:
    """Compute the sample size per arm needed to detect ``relative_change``.

    Also reports the minimum detectable effect at the current sample sizes.
    """
    z = round(NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power), 6)
    return (
        moments.withColumn(
            "std_control", F.expr("if(n_control > 1, sqrt(var_control), NULL)")
        )
        .select(*keys, "n_target", "n_control", "mean_control", "std_control")
        .selectExpr(
            "*",
            f"""ceil(2 * pow(try_divide({z} * nullif(std_control, 0),
                                        {relative_change} * mean_control), 2)) AS needed_per_arm""",
            f"""{z} * std_control * sqrt(try_divide(1, n_target) + try_divide(1, n_control))
                AS detectable_difference""",
        )
        .withColumn(
            "underpowered",
            F.expr("(least(n_target, n_control) < needed_per_arm) IS TRUE"),
        )
    )


def stratified_assignment(
    customers: DataFrame, stratum: str, seed: int = 1
) -> DataFrame:
    """Randomly split each stratum into two arms whose sizes differ by at most one.

    Customers are sorted by a seeded hash of their id and assigned to alternating arms. A hash of
    the stratum picks the starting arm, so odd-sized strata do not systematically favour one arm.
    """
    hashed = customers.select("customer_id", stratum).withColumn(
        "draw", F.xxhash64(F.lit(seed), "customer_id")
    )
    window = SlicedWindow.of(hashed, [stratum], ["draw", "customer_id"])
    is_target_sql = f"place % 2 = pmod(xxhash64({seed}, `{stratum}`), 2)"
    return window.numbered("place", "stratum_size").rows.select(
        "customer_id",
        stratum,
        "stratum_size",
        F.expr(f"if({is_target_sql}, '{TARGET}', '{CONTROL}') AS is_target"),
    )
