"""Minimum covariance determinant (MCD) estimation per cohort, using DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a cohort's points whose
covariance has the smallest determinant, which makes it robust to outliers. It is computed with
concentration steps (Rousseeuw and Van Driessen, 1999): select the points closest to the current
estimate, then re-estimate. Several initial estimates run for two steps each, and the best is
iterated to convergence. Every step scans all points.

Input rows have a ``cohort`` and a ``point``, an array of doubles. Every covariance is regularised
by adding the identity matrix, so scale each coordinate such that a difference of 1 is negligible.
This keeps the covariance invertible even if a coordinate is constant for most points in a cohort.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.llm.frames import checkpoint_and_cleanup
from liftlab.operators.joins import BROADCAST_BYTES

SUPPORT_FRACTION = 0.75
MIN_COHORT_SIZE = 30
NUM_STARTS = 8
MAX_STEPS = 30

# Distance bins (rings) per unit of log squared distance, for the trial and final steps.
_TRIAL_RINGS, _FINAL_RINGS = 6, 24
_INIT_SAMPLE_SIZE = 200
_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class RobustEstimates:
    """Per-cohort estimates, as a ``table`` of ``centre``, ``precision`` and ``log_determinant``.

    The precision is the upper triangle of the inverse covariance in row-major order. ``max_rows``
    is an upper bound on the table's row count.
    """

    table: DataFrame
    dimensions: int
    max_rows: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        dimensions: int,
        support: float = SUPPORT_FRACTION,
        min_cohort: int = MIN_COHORT_SIZE,
        starts: int = NUM_STARTS,
        max_steps: int = MAX_STEPS,
    ) -> RobustEstimates:
        """Fit an estimate for each cohort with at least ``min_cohort`` points, using all of them.

        Iterates until no determinant decreases by more than 2%. Warns if this does not happen
        within ``max_steps``.
        """
        if not 0.5 <= support < 1:
            raise ValueError("The support is a share from one half to below 1.")
        cohort_sizes = checkpoint_and_cleanup(
            points.groupBy("cohort").count().filter(F.col("count") >= min_cohort)
        )
        n_cohorts = cohort_sizes.count()
        sample = checkpoint_and_cleanup(
            _sample_initial_points(points, _with_join_hint(cohort_sizes, n_cohorts, 2))
        )
        estimates = checkpoint_and_cleanup(
            _median_initial_estimate(sample, dimensions).unionByName(
                _random_initial_estimates(sample, dimensions, starts)
            )
        )
        for _ in range(2):
            estimates = cls(estimates, dimensions, n_cohorts * starts)._step(
                points, support, _TRIAL_RINGS
            )
        estimates = _top_n_per_key(
            estimates, ["cohort"], [F.round("log_determinant", 6), F.col("start")], 1
        )
        for _ in range(max_steps):
            estimates = cls(estimates, dimensions, n_cohorts)._step(
                points, support, _FINAL_RINGS
            )
            if (
                estimates.filter(
                    f"earlier - log_determinant > {_CONVERGENCE_TOLERANCE}"
                ).count()
                == 0
            ):
                break
        else:
            warnings.warn(
                f"The covariances have not settled in {max_steps} steps.", stacklevel=2
            )
        return cls(estimates, dimensions, n_cohorts)

    def joinable(self) -> DataFrame:
        """Return the table with a broadcast or rebalance hint for joining to points."""
        return _with_join_hint(
            self.table,
            self.max_rows,
            self.dimensions + len(_upper_triangle_indices(self.dimensions)),
        )

    def distances(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join points to their cohorts' estimates, and add their squared Mahalanobis distance."""
        deviations = [f"(point[{i}] - centre[{i}])" for i in range(self.dimensions)]
        terms = [
            f"{1 if i == j else 2} * precision[{index}] * {deviations[i]} * {deviations[j]}"
            for index, (i, j) in enumerate(_upper_triangle_indices(self.dimensions))
        ]
        squared_distance = F.abs(F.expr(" + ".join(terms)))
        return points.join(self.joinable(), "cohort", how).withColumn(
            "squared_distance", squared_distance
        )

    def _step(self, points: DataFrame, support: float, bins_per_unit: int) -> DataFrame:
        """Run one concentration step in a single pass, without sorting the points.

        Moments are aggregated into narrow bins by distance from the centre. Inner bins get full
        weight, and the bin containing the support cutoff gets a fractional weight.
        """
        moments = _moment_expressions(self.dimensions)
        distance_bin = F.floor(F.log1p("squared_distance") * bins_per_unit).alias(
            "ring"
        )
        preceding_count = "sum(n) OVER (PARTITION BY cohort, start ORDER BY ring) - n"
        support_size = f"{support}D * sum(n) OVER (PARTITION BY cohort, start)"
        means = (
            self.distances(points)
            .groupBy(
                "cohort",
                "start",
                F.col("log_determinant").alias("earlier"),
                distance_bin,
            )
            .agg(
                F.count("*").alias("n"),
                *(F.expr(f"sum({v}) AS {k}") for k, v in moments.items()),
            )
            .withColumn(
                "part", F.expr(f"least(({support_size} - ({preceding_count})) / n, 1D)")
            )
            .filter("part > 0")
            .groupBy("cohort", "start", "earlier")
            .agg(
                *(
                    F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                    for name in moments
                )
            )
        )
        factor = _consistency_factor(self.dimensions, support)
        return checkpoint_and_cleanup(
            _estimate_from_moments(means, self.dimensions, factor)
        )


def _with_join_hint(df: DataFrame, n_rows: int, values_per_row: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, or a rebalance hint so skewed cohorts can be split."""
    estimated_bytes = n_rows * 8 * (16 + values_per_row)
    return df.hint("broadcast" if estimated_bytes <= BROADCAST_BYTES else "rebalance")


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_expressions(dimensions: int) -> dict[str, str]:
    first_moments = {f"m{i}": f"point[{i}]" for i in range(dimensions)}
    return first_moments | {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(dimensions)
    }


def _estimate_from_moments(
    means: DataFrame, dimensions: int, factor: float = 1.0
) -> DataFrame:
    """Convert means of ``_moment_expressions`` to estimates, scaling covariances by ``factor``."""
    key_cols = [
        name for name in means.columns if name not in _moment_expressions(dimensions)
    ]
    covariances = means.selectExpr(
        *key_cols,
        f"array({', '.join(f'm{i}' for i in range(dimensions))}) AS centre",
        *(
            f"{factor}D * (m{i}_{j} - m{i} * m{j}) + {int(i == j)} AS a{i}_{j}"
            for i, j in _upper_triangle_indices(dimensions)
        ),
    )
    inverted = _invert_matrices(covariances, dimensions)
    return inverted.select(*key_cols, "centre", "precision", "log_determinant")


def _top_n_per_key(
    df: DataFrame, key_cols: list[str], order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}").drop("place")


def _sample_initial_points(points: DataFrame, cohort_sizes: DataFrame) -> DataFrame:
    """Sample a few hundred points per cohort by row hash, for computing the initial estimates."""
    hash_bucket = F.pmod(F.xxhash64(*points.columns), "count")
    sample = points.join(cohort_sizes, "cohort").filter(hash_bucket < _INIT_SAMPLE_SIZE)
    return sample.select("cohort", "point").distinct()


def _random_initial_estimates(
    points: DataFrame, dimensions: int, starts: int
) -> DataFrame:
    """Compute starts 1 and up from random subsets small enough that some contain no outliers."""
    points_per_start = points.withColumn(
        "start", F.expr(f"explode(sequence(0, {starts - 1}))")
    )
    sort_key = F.xxhash64("start", "point")
    subsets = _top_n_per_key(
        points_per_start.filter("start > 0"),
        ["cohort", "start"],
        [sort_key],
        dimensions + 1,
    )
    means = (
        F.expr(f"avg({expr}) AS {name}")
        for name, expr in _moment_expressions(dimensions).items()
    )
    return _estimate_from_moments(
        subsets.groupBy("cohort", "start").agg(*means), dimensions
    )


def _median_initial_estimate(points: DataFrame, dimensions: int) -> DataFrame:
    """Compute start 0 from the medians, with a diagonal covariance based on the nearer quartile."""
    axes = range(dimensions)
    quartiles = [f"percentile(point[{i}], array(.25, .5, .75)) AS q{i}" for i in axes]
    scales = [f"least(q{i}[2] - q{i}[1], q{i}[1] - q{i}[0]) / 0.6745" for i in axes]
    precision = [
        f"1 / (1 + pow({scales[i]}, 2))" if i == j else "0"
        for i, j in _upper_triangle_indices(dimensions)
    ]
    return (
        points.groupBy("cohort")
        .agg(*map(F.expr, quartiles))
        .selectExpr(
            "cohort",
            "0 AS start",
            f"array({', '.join(f'q{i}[1]' for i in axes)}) AS centre",
            f"array({', '.join(precision)}) AS precision",
            "double('inf') AS log_determinant",
        )
    )


def _invert_matrices(matrices: DataFrame, dimensions: int) -> DataFrame:
    """Invert symmetric matrices stored in columns ``a<i>_<j>`` using the sweep operator."""

    def entry(i: int, j: int) -> str:
        return f"a{min(i, j)}_{max(i, j)}"

    def sweep_expr(i: int, j: int, k: int) -> str:
        if k not in (i, j):
            return f"{entry(i, j)} - {entry(i, k)} * {entry(j, k)} / {entry(k, k)}"
        return f"{-1 if i == j else entry(i, j)} / {entry(k, k)}"

    pairs = _upper_triangle_indices(dimensions)
    passthrough_cols = [
        name
        for name in matrices.columns
        if name not in {entry(*pair) for pair in pairs}
    ]
    for k in range(dimensions):
        matrices = matrices.selectExpr(
            *passthrough_cols,
            f"{'log_determinant' if k else 0} + ln({entry(k, k)}) AS log_determinant",
            *(f"{sweep_expr(i, j, k)} AS {entry(i, j)}" for i, j in pairs),
        )
    return matrices.withColumn(
        "precision", F.array(*(-F.col(entry(*pair)) for pair in pairs))
    )


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the covariance correction for a normal distribution trimmed to its central ``support``.

    Chi-squared distributions use the Wilson-Hilferty cube-root approximation.
    """

    def chi2_cube_root_dist(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5) * dof ** (1 / 3)

    return support / chi2_cube_root_dist(dimensions + 2).cdf(
        chi2_cube_root_dist(dimensions).inv_cdf(support)
    )
