"""Per-arm samples and the moments used by all tests of means.

A moments DataFrame has one row per key with each arm's ``n``, ``mean``, ``var``, ``min`` and
``max`` (e.g. ``mean_target``). Moments are aggregated map-side, so only that row is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.schemas import ARMS, CONTROL, TARGET

_MOMENT_FUNCTIONS = {
    "n": "count",
    "mean": "avg",
    "var": "var_samp",
    "min": "min",
    "max": "max",
}


def per_arm_columns(**templates: str) -> dict[str, Column]:
    """Build ``<name>_target`` and ``<name>_control`` from SQL with an ``{arm}`` placeholder."""
    return {
        f"{name}_{arm}": F.expr(template.format(arm=arm))
        for name, template in templates.items()
        for arm in ARMS
    }


def arm_aggregates(**aggregates: str) -> list[Column]:
    """Apply each SQL aggregate per arm, aliased as ``<name>_target`` and ``<name>_control``."""
    return [
        F.expr(f"{aggregate} FILTER (WHERE is_target = '{arm}') AS {name}_{arm}")
        for name, aggregate in aggregates.items()
        for arm in ARMS
    ]


def _unpivot_values(
    units: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    value_exprs = [f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in metrics]
    return units.selectExpr(*(f"`{key}`" for key in keys), *value_exprs)


def unpivot_metrics(
    units: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per unit and metric (``keys``, ``metric``, ``value``); NaN becomes null."""
    return _unpivot_values(units, keys, metrics).unpivot(
        list(keys), None, "metric", "value"
    )


def with_metric_placeholders(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Append a null row per metric so that its group always exists, without changing aggregates."""
    metric_col = F.explode(F.array(*map(F.lit, metrics))).alias("metric")
    placeholders_df = samples.sparkSession.range(0, 1, numPartitions=1).select(
        metric_col
    )
    return samples.unionByName(placeholders_df, allowMissingColumns=True)


def segment_samples(
    units: DataFrame, segment: str, metrics: Sequence[str]
) -> DataFrame:
    """Return the values to test, keyed by ``segment`` and ``metric``.

    Null segments and labels other than the two arms are excluded. Nulls are dropped per metric.
    """
    valid_df = units.filter(
        f"`{segment}` IS NOT NULL AND is_target IN ('{TARGET}', '{CONTROL}')"
    )
    return unpivot_metrics(valid_df, [segment, "is_target"], metrics).filter(
        "value IS NOT NULL"
    )


def fix_constant_moments(moments: DataFrame) -> DataFrame:
    """Set the exact mean and a variance of exactly 0 for constant and single-value samples."""
    return moments.withColumns(
        per_arm_columns(
            mean="if(min_{arm} = max_{arm}, min_{arm}, mean_{arm})",
            var="if(min_{arm} = max_{arm}, 0, var_{arm})",
        )
    )


def arm_moments(
    samples: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute both arms' moments for each key, plus any extra aggregates."""
    moment_aggs = arm_aggregates(
        **{name: f"{func}(value)" for name, func in _MOMENT_FUNCTIONS.items()}
    )
    return fix_constant_moments(samples.groupBy(*keys).agg(*moment_aggs, *extra_aggs))


def metric_moments(
    units: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute both arms' moments for each key and ``metric``, dropping nulls per metric.

    The metrics are aggregated in wide format and only the aggregates are unpivoted. Without keys,
    every metric has a row even if there are no units.
    """
    structs_sql = ", ".join(
        f"struct('{metric}' AS metric, "
        + ", ".join(
            f"{func}(`{metric}`) AS {name}" for name, func in _MOMENT_FUNCTIONS.items()
        )
        + ")"
        for metric in metrics
    )
    by_arm_df = (
        _unpivot_values(units, [*keys, "is_target"], metrics)
        .groupBy(*keys, "is_target")
        .agg(F.expr(f"inline(array({structs_sql}))"))
    )
    pivoted_df = (
        (by_arm_df if keys else with_metric_placeholders(by_arm_df, metrics))
        .groupBy(*keys, "metric")
        .agg(*arm_aggregates(**{name: f"max({name})" for name in _MOMENT_FUNCTIONS}))
    )
    return fix_constant_moments(pivoted_df.fillna(0, ["n_target", "n_control"]))


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the moments of a few disjoint subsamples into overall moments for each key."""
    window_sql = "OVER (PARTITION BY " + ", ".join(f"`{key}`" for key in keys) + ")"
    pooled_mean_sql = f"try_divide(sum(n_{{arm}} * mean_{{arm}}) {window_sql}, sum(n_{{arm}}) {window_sql})"
    merge_aggs = per_arm_columns(
        n="sum(n_{arm})",
        mean="max(centre_{arm})",
        var="""try_divide(
            sum((n_{arm} - 1) * var_{arm} + n_{arm} * pow(mean_{arm} - centre_{arm}, 2)),
            sum(n_{arm}) - 1)""",
        min="min(min_{arm})",
        max="max(max_{arm})",
    )
    return fix_constant_moments(
        partial_moments.withColumns(per_arm_columns(centre=pooled_mean_sql))
        .groupBy(*keys)
        .agg(*(column.alias(name) for name, column in merge_aggs.items()))
    )


def with_arm_sizes(df: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``size_target`` and ``size_control``, the number of ``units`` in each arm."""
    sizes_df = units.agg(F.struct(*arm_aggregates(size="count(*)")))
    return (
        df.withColumn("_sizes", sizes_df.scalar())
        .select("*", "_sizes.*")
        .drop("_sizes")
    )


def pad_with_zeros(moments: DataFrame, units: DataFrame) -> DataFrame:
    """Extend moments to all ``units``, imputing 0 for unobserved units.

    The zeros are added analytically, so a sparse table of units and keys is never densified.
    """
    observed_df = with_arm_sizes(moments, units).withColumns(
        per_arm_columns(
            zeros="size_{arm} - n_{arm}",
            mean="coalesce(mean_{arm}, 0)",
            squares="coalesce(var_{arm} * (n_{arm} - 1), 0)",
            share="try_divide(n_{arm}, size_{arm})",
        )
    )
    padded_df = observed_df.withColumns(
        per_arm_columns(
            n="size_{arm}",
            mean="mean_{arm} * share_{arm}",
            var="""try_divide(
                squares_{arm} + pow(mean_{arm}, 2) * share_{arm} * zeros_{arm}, size_{arm} - 1)""",
            min="if(zeros_{arm} > 0, least(min_{arm}, 0), min_{arm})",
            max="if(zeros_{arm} > 0, greatest(max_{arm}, 0), max_{arm})",
        )
    )
    return fix_constant_moments(padded_df.select(*moments.columns))


def value_counts(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``copies``) of each distinct value per key, overall and per arm."""
    return samples.groupBy(*keys, "value").agg(
        F.expr("count(*) AS copies"), *arm_aggregates(copies="count(*)")
    )
