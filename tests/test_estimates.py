"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from liftlab.operators.density import density_curves
from liftlab.operators.sketches import (
    approx_quantiles,
    approx_weekly_frequency,
    find_heavy_hitters,
)
from liftlab.plans import estimates
from liftlab.schemas import SEGMENT
from tests.support import connect_duckdb, run_reference_sql

SAMPLE_KEYS = [SEGMENT, "is_target", "metric"]


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def join_estimated_and_exact(estimated, exact, join_keys):
    estimated = estimated.toArrow().to_pandas()
    exact = exact.to_pandas()
    joined = estimated.merge(exact, on=join_keys, suffixes=("", "_exact"))
    assert len(joined) == len(estimated) == len(exact)
    return joined


def assert_close_counts(joined, column):
    exact = joined[f"{column}_exact"]
    assert ((joined[column] - exact).abs() <= np.maximum(2, 0.05 * exact)).all()


def test_weekly_frequency(spark, tables):
    weekly_df = estimates.approx_weekly_frequency(spark, tables)
    joined = join_estimated_and_exact(
        weekly_df, run_reference_sql("weekly_frequency", tables), "week"
    )
    assert (joined.orders == joined.orders_exact).all()
    assert (joined.freq == joined.orders / joined.customers).all()
    assert_close_counts(joined, "customers")


def test_weekly_customers_with_sketch_in_estimation_mode(spark):
    orders_df = spark.range(600_000).selectExpr(
        "id AS order_id",
        "string(id div 2) AS customer_id",
        "TIMESTAMP_NTZ '2024-01-02' ordered_at",
    )
    assert approx_weekly_frequency(orders_df).first().customers == pytest.approx(
        300_000, rel=0.03
    )


def test_rolling_active_customers(spark, tables):
    daily_df = estimates.approx_rolling_active_customers(spark, tables)
    exact = run_reference_sql("exact_rolling_active_customers", tables)
    joined = join_estimated_and_exact(daily_df, exact, ["is_target", "order_date"])
    assert (joined.orders == joined.orders_exact).all()
    for column in ("active_1d", "active_7d", "active_28d"):
        assert_close_counts(joined, column)


def test_metric_quantiles(spark, tables):
    samples = (
        run_reference_sql("tested_values", tables)
        .to_pandas()
        .groupby(SAMPLE_KEYS)
        .value
    )
    rows = estimates.approx_metric_quantiles(spark, tables).collect()
    assert len(rows) == 6 * samples.ngroups
    for row in rows:
        values = samples.get_group(row[:3])
        rank = row.pct * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= rank + tolerance
        assert (values <= row.estimate).sum() >= rank - tolerance


def test_quantiles_with_sketch_compression(spark):
    values_df = spark.range(200_000).selectExpr(
        "0 AS k", "double(id * 7919 % 200000) AS value"
    )
    for row in approx_quantiles(values_df, ["k"]).collect():
        assert row.estimate == pytest.approx(2000 * row.pct, abs=201)


def test_metric_densities(spark, tables):
    curves_df = estimates.approx_metric_densities(spark, tables)
    joined = join_estimated_and_exact(
        curves_df,
        run_reference_sql("exact_metric_densities", tables),
        [*SAMPLE_KEYS, "grid_index"],
    )
    peak_density = joined.groupby(SAMPLE_KEYS).density_exact.transform("max")
    assert ((joined.density - joined.density_exact).abs() <= 0.01 * peak_density).all()
    for column in ("n_values", "bandwidth", "x"):
        np.testing.assert_allclose(joined[column], joined[f"{column}_exact"], atol=1e-8)


def test_binned_density_with_extreme_outlier(spark):
    values_df = spark.range(100_000).selectExpr(
        "0 AS k", "if(id = 0, 1e6, id % 997 / 3) AS value"
    )
    exact, binned = (
        density_curves(values_df, ["k"], use_binning)
        .orderBy("grid_index")
        .toArrow()["density"]
        .to_numpy()
        for use_binning in (False, True)
    )
    assert np.abs(binned - exact).max() <= 0.003 * exact.max()


def test_dominant_accounts(spark, tables):
    feed = (
        connect_duckdb(tables)
        .sql("SELECT customer_id, merchant_id FROM order_feed")
        .fetchall()
    )
    exact_counts = Counter(
        pair for row in feed for pair in zip(("customer", "merchant"), row)
    )
    reported = {
        row[:2]: row
        for row in estimates.approx_dominant_accounts(spark, tables).collect()
    }
    required_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * len(feed) and key[1] is not None
    }
    assert required_keys <= reported.keys()
    for key, row in reported.items():
        assert (
            key[1] is not None
            and exact_counts[key] >= 0.004 * len(feed) == 0.004 * row.total_rows
        )
        assert abs(row.row_estimate - exact_counts[key]) <= 0.001 * len(feed)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    feed_df = spark.range(1_000_000).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 256 = 1 THEN 'too few'
                ELSE string(id) END AS customer_id""",
        "CASE id % 3 WHEN 0 THEN 'chain' WHEN 1 THEN string(id) END AS merchant_id",
    )
    estimated_counts = {
        row.key_value: row.row_estimate for row in find_heavy_hitters(feed_df).collect()
    }
    assert estimated_counts == pytest.approx(
        {"just enough": 5000, "chain": 333_334}, abs=300
    )
