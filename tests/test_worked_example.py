"""End-to-end tests of the worked example, from raw orders to lift verdicts."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from liftlab.operators.density import compare_distributions
from liftlab.operators.enrichment import enrich_orders
from liftlab.operators.lifecycle import lifecycle_segments, weekly_frequency
from liftlab.operators.orders import latest_orders
from liftlab.operators.ttest import lift_verdict, segmented_ttest
from liftlab.schemas import ASSIGNMENT, ORDER, RESTAURANT, SEGMENT
from tests.support import assert_same_rows, make_df
from tests.worked_example import (
    AB_ASSIGNMENTS,
    RAW_ORDERS,
    RESTAURANTS,
    compute_example_metrics,
)


@pytest.fixture
def orders(spark):
    return latest_orders(make_df(spark, RAW_ORDERS, ORDER))


def test_deduplication_keeps_older_version_when_latest_has_null_customer(orders):
    amounts = dict(orders.select("order_id", "order_total_amount").collect())
    assert (len(amounts), amounts["o1"], amounts["o9"]) == (12, 10.0, 40.0)


def test_weekly_frequency(orders):
    first_week = weekly_frequency(orders).filter("freq != 1")
    assert_same_rows(first_week, [(date(2024, 1, 1), 7, 5, 1.4)])


def test_customer_metrics(orders):
    assert_same_rows(
        compute_example_metrics(orders),
        [
            ("new", "target", "a", 60.0, 20.0, 3, 2.0, 1, 1),
            ("active engaged", "target", "a", 40.0, 40.0, 1, 1.0, 1, 0),
            ("active", "target", "a", 50.0, 50.0, 1, 1.0, 1, 0),
            ("early churn", "target", "a", 60.0, 60.0, 1, None, 0, 1),
            ("middle churn", "target", "a", 70.0, 70.0, 1, 1.0, 1, 0),
            ("late/lost churn", "target", "a", 80.0, 80.0, 1, 1.0, 1, 0),
            ("new", "target", "b", 40.0, 40.0, 1, 2.0, 0, 1),
            ("new", "control", "c", 10.0, 10.0, 1, 1.0, 1, 0),
            ("new", "control", "d", 20.0, 20.0, 1, 1.0, 1, 0),
            ("new", None, "e", 25.0, 25.0, 1, None, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    "typed_time",
    ["timestamp(order_created_at || 'Z')", "CAST(order_created_at AS timestamp_ntz)"],
)
def test_accepts_timestamp_columns_and_numeric_ids(spark, orders, typed_time):
    typed_orders = make_df(spark, RAW_ORDERS, ORDER).withColumns(
        {
            "order_created_at": F.expr(typed_time),
            "order_id": F.expr("int(substr(order_id, 2))"),
        }
    )
    assert_same_rows(
        compute_example_metrics(latest_orders(typed_orders)),
        compute_example_metrics(orders),
    )


def test_duplicate_restaurant_key_doubles_sums_but_not_counts(spark, orders):
    restaurants = [*RESTAURANTS, ("m2", "1"), ("m2", "1")]
    assert_same_rows(
        compute_example_metrics(orders, restaurants).filter("customer_id = 'b'"),
        [("new", "target", "b", 80.0, 80.0, 1, 4.0, 1, 1)],
    )
    dimensions = make_df(spark, AB_ASSIGNMENTS, ASSIGNMENT), make_df(
        spark, restaurants, RESTAURANT
    )
    assert (
        enrich_orders(orders, lifecycle_segments(orders), *dimensions).count() == 12 + 3
    )


def test_thresholds_and_price_bands_are_configurable(orders):
    metrics = compute_example_metrics(orders, low=["4"], high=["3"], engaged_min=4)
    assert_same_rows(
        metrics.filter(f"{SEGMENT} LIKE 'active%'"),
        [("active", "target", "a", 90.0, 45.0, 2, 1.0, 0, 2)],
    )


def test_lift_verdicts(orders):
    verdicts = lift_verdict(segmented_ttest(compute_example_metrics(orders))).collect()
    results = {
        row.metric: (row.t_stat, row.p_value, row.has_lift)
        for row in verdicts
        if row.dof
    }
    assert len(verdicts) == 36
    assert results == {
        "gmv_per_user": pytest.approx((3.130495, 0.088678, False), abs=1e-6),
        "aov": pytest.approx((1.341641, 0.311753, False), abs=1e-6),
        "freq": pytest.approx((1.0, 0.422650, False), abs=1e-6),
        "items_per_order": (math.inf, 0, True),
        "freq_low_price_range": pytest.approx((-1.0, 0.422650, False), abs=1e-6),
        "freq_high_price_range": (math.inf, 0, True),
    }


def test_values_above_cap_affect_mean_but_not_density(spark):
    units = make_df(
        spark,
        [
            ("new", "target", value)
            for value in (10.0, 20.0, 30.0, 40.0, 100.0, 160.0, None)
        ],
        f"{SEGMENT} string, is_target string, gmv_per_user double",
    )
    curve = compare_distributions(units).orderBy("grid_index").collect()
    assert [(curve[index].x, curve[index].density) for index in (0, 75, 199)] == [
        pytest.approx((-66.874492, 0.000047505), rel=1e-4),
        pytest.approx((24.990703, 0.011399812), rel=1e-6),
        pytest.approx((176.874492, 0.000034593), rel=1e-4),
    ]
    area = sum(point.density for point in curve) * (curve[1].x - curve[0].x)
    assert area == pytest.approx(0.999421, abs=1e-6)
    assert {(point.arm_mean, point.caption) for point in curve} == {(60.0, None)}
