"""Approximate aggregates from mergeable sketches, which shuffle kilobytes instead of raw IDs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.times import to_day, to_week_start
from liftlab.operators.orders import timed_orders

ACTIVE_WINDOWS = (1, 7, 28)
PERCENTILES = (5, 25, 50, 75, 95, 99)

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The rank error of a percentile sketch is at most the sample size divided by this.
_PERCENTILE_ACCURACY = 1000
# Frequent-item sketches of this size have a count error below 0.03% of all rows.
_MAX_ITEMS_TRACKED = 10_000
# Per-task sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def _customer_sketch() -> Column:
    # Hash first to support IDs of any type and to count the empty string, which the sketch skips.
    return F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)


def approx_weekly_frequency(orders: DataFrame) -> DataFrame:
    """Return weekly order counts, approximate distinct customers and their ratio.

    Expects cleaned orders, which need no distinct count.
    """
    return (
        orders.groupBy(to_week_start("ordered_at").alias("week"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("order_id").alias("orders"),
            F.hll_sketch_estimate(_customer_sketch()).alias("customers"),
        )
        .withColumn("freq", F.expr("orders / customers"))
    )


def rolling_active_customers(
    orders: DataFrame, arms: DataFrame, windows: Sequence[int] = ACTIVE_WINDOWS
) -> DataFrame:
    """Estimate each arm's distinct buyers over trailing calendar-day windows from daily sketches."""
    daily_df = (
        timed_orders(orders)
        .groupBy("customer_id", to_day("ordered_at").alias("order_date"))
        .count()
        .join(arms, "customer_id")
        .groupBy("is_target", "order_date")
        .agg(F.sum("count").alias("orders"), _customer_sketch().alias("buyers"))
    )
    date_window = Window.partitionBy("is_target").orderBy(F.unix_date("order_date"))
    estimates = {
        f"active_{num_days}d": F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(date_window.rangeBetween(1 - num_days, 0))
        )
        for num_days in windows
    }
    return daily_df.withColumns(estimates).drop("buyers")


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ``value`` for each key, with a rank error of at most 0.1%."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.percentile_approx("value", probabilities, _PERCENTILE_ACCURACY),
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count("value").alias("n_values"),
            F.explode(estimates).alias("pct", "estimate"),
        )
        .select(*keys, "pct", "n_values", "estimate")
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers and merchants on at least ``min_share`` of the raw rows, in a single scan.

    The threshold is lowered by more than the sketch's error bound, so there are no false negatives.
    """
    threshold = 0.9 * min_share
    max_items = max(_MAX_ITEMS_TRACKED, math.ceil(50 / min_share))
    ids_df = raw_df.selectExpr(
        "stack(2, 'customer', customer_id, 'merchant', merchant_id) AS (key_kind, id)",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    )
    return (
        ids_df.groupBy("key_kind", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {max_items}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("key_kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.sum("n").alias("total_rows"),
        )
        .selectExpr(
            "key_kind",
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (id, row_estimate)",
        )
        .filter(f"id IS NOT NULL AND row_estimate >= double({threshold}) * total_rows")
        .selectExpr("key_kind", "id AS key_value", "row_estimate", "total_rows")
    )
