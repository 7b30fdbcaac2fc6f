"""Bootstrap intervals and permutation tests for the difference in means between arms.

Each sample is reduced to a sampling pool (``urn``) of distinct values and their counts, which is
hash-partitioned into blocks. Each block computes a partial sum for every resample, and Spark
aggregates the partial sums. Rows are never replicated per resample, every resample has exactly
the original sample size, and the result depends only on the values and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.draws import resample_block_sums
from liftlab.operators.joins import broadcast_if_small
from liftlab.operators.samples import value_counts
from liftlab.operators.ttest import ALPHA
from liftlab.schemas import ARMS
from liftlab.session import materialize, repartition_across_cores

# Resampling is unreliable for arms smaller than this, so their results are null.
MIN_ARM_SIZE = 30

# A pool of d distinct values has sqrt(d) / 32 blocks, so block size and count both grow slowly.
_BLOCK_DIVISOR = 32


def bootstrap_interval(
    samples: DataFrame,
    keys: Sequence[str],
    resamples: int = 5000,
    alpha: float = ALPHA,
    seed: int = 1,
) -> DataFrame:
    """Return the percentile interval of the difference, resampling each arm with replacement."""
    counts_df, summary_df = _counts_and_summary(samples, keys)
    pools_df = counts_df.selectExpr(
        "* EXCEPT (copies)",
        """inline(array(struct(1 AS urn, copies_target AS copies, n_target AS draws),
                        struct(-1 AS urn, copies_control AS copies, n_control AS draws)))""",
    ).filter("copies > 0")
    bounds_df = (
        _resampled_sums(pools_df, keys, resamples, seed, replace=True)
        .groupBy(*keys, "resample")
        .agg(F.expr("sum(urn * drawn / draws) AS resampled"))
        .groupBy(*keys)
        .agg(
            F.expr(f"round(percentile(resampled, {alpha / 2}), 9) AS ci_low"),
            F.expr(f"round(percentile(resampled, {1 - alpha / 2}), 9) AS ci_high"),
        )
    )
    return summary_df.join(bounds_df, list(keys), "left").select(
        *keys, "n_target", "n_control", "difference", "ci_low", "ci_high"
    )


def permutation_test(
    samples: DataFrame, keys: Sequence[str], resamples: int = 2000, seed: int = 1
) -> DataFrame:
    """Run a two-sided permutation test on the difference in means, keeping the arm sizes fixed.

    The observed assignment counts as one of the permutations, so ``p_value`` is never 0.
    """
    counts_df, summary_df = _counts_and_summary(samples, keys)
    pools_df = counts_df.selectExpr("*", "0 AS urn", "n_target AS draws")
    permuted_sums_df = (
        _resampled_sums(pools_df, keys, resamples, seed, replace=False)
        .groupBy(*keys, "resample")
        .agg(F.sum("drawn").alias("drawn"))
    )
    # The tolerance lets ties with the observed difference count despite floating-point error.
    is_extreme_sql = """abs(drawn / n_target - (value_sum - drawn) / n_control)
                    >= abs(difference) - 1e-11 * magnitude"""
    return (
        summary_df.join(permuted_sums_df, list(keys), "left")
        .groupBy(*keys, "n_target", "n_control", "difference")
        .agg(F.expr(f"(1 + sum(int({is_extreme_sql}))) / {1 + resamples} AS p_value"))
    )


def _counts_and_summary(
    samples: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return value counts for keys large enough to resample, and a row per key with both arms."""
    counts_df = materialize(value_counts(samples, keys))
    mean_exprs = [
        f"try_divide(sum(value * copies_{arm}), sum(copies_{arm}))" for arm in ARMS
    ]
    summary_df = materialize(
        counts_df.groupBy(*keys)
        .agg(
            *(F.expr(f"sum(copies_{arm}) AS n_{arm}") for arm in ARMS),
            F.expr(f"{mean_exprs[0]} - {mean_exprs[1]} AS difference"),
            F.expr("sum(value * copies) AS value_sum"),
            F.expr("sum(abs(value) * copies) / sum(copies) AS magnitude"),
            F.expr(f"ceil(sqrt(count(*)) / {_BLOCK_DIVISOR}) AS blocks"),
        )
        .filter("least(n_target, n_control) > 0")
    )
    eligible_df = broadcast_if_small(summary_df).filter(
        f"least(n_target, n_control) >= {MIN_ARM_SIZE}"
    )
    return counts_df.join(eligible_df, list(keys)), summary_df


def _resampled_sums(
    pools_df: DataFrame, keys: Sequence[str], resamples: int, seed: int, replace: bool
) -> DataFrame:
    """Return one row per block and ``resample``, with the block's partial sum in ``drawn``."""
    pool_keys = [*keys, "urn"]
    bucketed_df = pools_df.withColumn("block", F.expr("pmod(xxhash64(value), blocks)"))
    blocks_df = bucketed_df.groupBy(*pool_keys, "draws", "block").agg(
        F.expr("sort_array(collect_list(struct(value, copies))) AS content")
    )
    block_sizes_df = (
        bucketed_df.groupBy(*pool_keys, "block")
        .agg(F.sum("copies").alias("size"))
        .groupBy(*pool_keys)
        .agg(F.expr("sort_array(collect_list(struct(block, size))) AS layout"))
    )

    @F.pandas_udf("array<double>")
    def resample_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [resample_block_sums(*block, resamples, replace) for block in zip(*columns)]
        )

    partial_sums = resample_udf(
        "content.value",
        "content.copies",
        "layout.size",
        F.expr("array_position(layout.block, block) - 1"),
        "draws",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *pool_keys), 1),
    )
    return repartition_across_cores(blocks_df.join(block_sizes_df, pool_keys)).select(
        *pool_keys, "draws", F.posexplode(partial_sums).alias("resample", "drawn")
    )
