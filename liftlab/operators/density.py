"""Gaussian kernel density estimates (KDE), returned as plot-ready tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.joins import broadcast_if_small, join_null_safe
from liftlab.operators.lifecycle import ACTIVE, NEW
from liftlab.operators.metrics import METRICS, SPEND_METRIC
from liftlab.operators.samples import arm_moments, segment_samples
from liftlab.operators.ttest import student_ttest
from liftlab.schemas import SEGMENT, TARGET
from liftlab.session import materialize, repartition_across_cores

GRID_POINTS = 200
# The grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 3
# Customers who spend more than their segment's cap are excluded from its curves.
SPEND_CAPS = {NEW: 100.0, ACTIVE: 500.0}

# Beyond this many bandwidths the kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
# At this bin width, replacing a bin's values with their mean changes their kernel sum by less than
# 0.3%, even nine bandwidths away. This matters when outliers push the grid points far into the tails.
_BINS_PER_BANDWIDTH = 64


class CurveSpec(NamedTuple):
    """A segment and metric to plot for both arms, and the maximum value to include."""

    segment: str
    metric: str
    cap: float

    @classmethod
    def parse(cls, text: str) -> CurveSpec:
        """Parse a ``segment:metric:cap`` string."""
        segment, metric, cap = text.split(":")
        return cls(segment, metric, float(cap))


SPEND_CURVES = tuple(
    CurveSpec(segment, SPEND_METRIC, cap) for segment, cap in SPEND_CAPS.items()
)


def density_curves(
    samples: DataFrame,
    keys: Sequence[str],
    binned: bool = False,
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate the density of non-null ``value`` per key on a uniform grid, using Scott's bandwidth.

    Keys with fewer than two distinct values produce no rows. The kernel is evaluated once per
    distinct value or, if ``binned`` is set, once per narrow bin; the number of bins grows very
    slowly with data size. ``samples`` is scanned twice.
    """
    samples = samples.filter("value IS NOT NULL")
    grids = materialize(_build_grids(samples, keys, num_points))
    grid_cols = ["bandwidth", "origin", "step"]
    bin_sql = (
        f"floor((value - origin) / bandwidth * {_BINS_PER_BANDWIDTH})"
        if binned
        else "value"
    )
    bins = (
        join_null_safe(samples, broadcast_if_small(grids), keys, "inner")
        .groupBy(*keys, *grid_cols, F.expr(f"{bin_sql} AS place"))
        .agg(F.expr("count(*) AS copies"), F.expr("avg(value - origin) AS position"))
    )
    radius_sql = f"{_KERNEL_CUTOFF} * bandwidth"
    grid_indices_sql = f"""sequence(int(greatest(0, (position - {radius_sql}) / step)),
                                int(least({num_points - 1}, (position + {radius_sql}) / step)))"""
    kernel_sums = (
        repartition_across_cores(bins)
        .withColumn("grid_index", F.explode(F.expr(grid_indices_sql)))
        .withColumn("z", F.expr("(grid_index * step - position) / bandwidth"))
        .groupBy(*keys, "grid_index")
        .agg(F.expr("sum(copies * exp(-z * z / 2)) AS kernel_sum"))
    )
    grid_rows = grids.withColumn(
        "grid_index", F.expr(f"explode(sequence(0, {num_points - 1}))")
    )
    return join_null_safe(grid_rows, kernel_sums, [*keys, "grid_index"], "left").select(
        *keys,
        "grid_index",
        "n_values",
        "bandwidth",
        F.expr("origin + grid_index * step AS x"),
        F.expr(
            "coalesce(kernel_sum, 0) / (n_values * bandwidth * sqrt(2 * pi())) AS density"
        ),
    )


def _build_grids(samples: DataFrame, keys: Sequence[str], num_points: int) -> DataFrame:
    return (
        samples.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2) AS bandwidth"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS greatest"),
        )
        .filter("least < greatest")
        .select(
            *keys,
            "n_values",
            "bandwidth",
            F.expr(f"least - {GRID_MARGIN} * bandwidth AS origin"),
            F.expr(
                f"(greatest - least + {2 * GRID_MARGIN} * bandwidth) / {num_points - 1} AS step"
            ),
        )
    )


def filter_by_segment_cap(
    samples: DataFrame, segment: str, caps: Mapping[str, float]
) -> DataFrame:
    """Keep values at or below their segment's cap. Larger values are dropped, not clipped."""
    cap = F.create_map(*(F.lit(item) for pair in caps.items() for item in pair))[
        F.col(segment)
    ]
    return samples.filter(F.col("value") <= cap)


def compare_distributions(
    units: DataFrame,
    segment: str = SEGMENT,
    metric: str = SPEND_METRIC,
    caps: Mapping[str, float] = SPEND_CAPS,
) -> DataFrame:
    """Return per-arm density curves of ``metric`` and a t-test for each segment in ``caps``.

    Values above the cap are excluded from the curves but included in ``arm_mean`` and the test.
    """
    selected_units = units.filter(F.col(segment).isin(*caps))
    samples = materialize(
        segment_samples(selected_units, segment, [metric]).drop("metric")
    )
    curves = density_curves(
        filter_by_segment_cap(samples, segment, caps), [segment, "is_target"]
    )
    ttest_results = student_ttest(arm_moments(samples, [segment]))
    return curves.join(ttest_results, segment).select(
        segment,
        "is_target",
        "grid_index",
        "x",
        "density",
        F.expr(f"if(is_target = '{TARGET}', mean_target, mean_control) AS arm_mean"),
        "t_stat",
        "p_value",
        F.when(
            F.expr("abs(t_stat) < double('inf')"),
            F.format_string("t = %.2f, p = %.4f", "t_stat", "p_value"),
        ).alias("caption"),
    )


def compare_curves(
    customer_metrics: DataFrame, specs: Sequence[CurveSpec]
) -> DataFrame:
    """Run ``compare_distributions`` per metric in ``specs`` and union the results with a ``metric`` column."""
    caps: dict[str, dict[str, float]] = {}
    for segment, metric, cap in specs:
        caps.setdefault(metric, {})[segment] = float(cap)
    if (
        not caps
        or not set(caps) <= set(METRICS)
        or sum(map(len, caps.values())) < len(specs)
    ):
        raise ValueError(
            f"Give one cap for each curve, of the metrics {', '.join(METRICS)}."
        )
    comparisons = (
        compare_distributions(customer_metrics, SEGMENT, name, caps[name]).withColumn(
            "metric", F.lit(name)
        )
        for name in caps
    )
    return reduce(DataFrame.union, comparisons)


def metric_densities(
    units: DataFrame, segment: str, metrics: Sequence[str]
) -> DataFrame:
    """Return uncapped density curves per segment, arm and metric, accurate to 1% of each peak."""
    units = materialize(units.select(segment, "is_target", *metrics))
    samples = segment_samples(units, segment, metrics)
    return density_curves(samples, [segment, "is_target", "metric"], binned=True)
