"""Tests for the query plan properties that let queries scale to large tables."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest

from liftlab.operators.audits import enrichment_join_audit, order_version_audit
from liftlab.operators.coupons import audit_redemptions
from liftlab.operators.enrichment import enrich_orders
from liftlab.operators.joins import broadcast_if_small, bloom_prefilter
from liftlab.operators.lifecycle import lifecycle_segments
from liftlab.operators.metrics import customer_metrics
from liftlab.operators.running import SlicedWindow
from liftlab.operators.sketches import rolling_active_customers
from liftlab.operators.units import clean_arm_assignments
from liftlab.plans.catalog import QUERIES
from liftlab.session import get_shared_dir, repartition_if_underparallelized


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture
def skewed(spark, settings):
    """Build skewed tables and disable automatic broadcast joins.

    One customer and one merchant each account for a third of the orders.
    """
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    ids = spark.range(3000).selectExpr("string(id) AS id")
    orders = spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS order_id",
        "string(if(id % 3 = 0, 0, id % 2999)) AS customer_id",
        "string(if(id % 3 = 1, 0, id % 2999)) AS merchant_id",
        "timestampadd(SECOND, pmod(hash(id), 80000), TIMESTAMP_NTZ '2024-01-02') AS ordered_at",
        "string(ordered_at) AS order_created_at",
        "sqrt(id) AS order_total_amount",
        "'[]' AS items",
    )
    return SimpleNamespace(
        orders=orders,
        assignments=ids.selectExpr(
            "id AS customer_id", "if(id < '5', 'target', 'control') AS is_target"
        ),
        restaurants=ids.selectExpr("id", "right(id, 1) AS price_range"),
    )


def test_lift_verdict_scans_orders_once_without_python_udfs(spark, sample_tables):
    plan = get_final_plan(QUERIES["lift_verdict"](spark, sample_tables))
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|rangepartitioning", plan
    )


@pytest.mark.parametrize(
    "name", ["lifecycle_segments", "intent_to_treat_effect", "churn_watchlist"]
)
def test_prunes_items_column_and_pushes_down_null_filter(spark, sample_tables, name):
    plan = get_final_plan(QUERIES[name](spark, sample_tables))
    assert "items" not in plan and "PushedFilters: [IsNotNull(customer_id)]" in plan


@pytest.mark.parametrize(
    "name", ["enriched_orders", "favourite_restaurants", "pre_campaign_segment_effects"]
)
def test_reused_orders_are_scanned_once(spark, sample_tables, name):
    plan = get_final_plan(QUERIES[name](spark, sample_tables))
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1


def test_metrics_use_skew_join_for_hot_merchant(skewed):
    metrics = customer_metrics(skewed.orders, skewed.assignments, skewed.restaurants)
    assert get_final_plan(metrics).count("skew=true") == 1


def test_enrichment_uses_skew_joins_for_hot_customer_and_merchant(skewed):
    segments = lifecycle_segments(skewed.orders)
    enriched = enrich_orders(
        skewed.orders, segments, skewed.assignments, skewed.restaurants
    )
    assert get_final_plan(enriched).count("skew=true") == 2


def test_join_audit_uses_skew_join_for_hot_merchant(skewed):
    dimensions = skewed.assignments, skewed.restaurants, skewed.assignments
    assert (
        get_final_plan(enrichment_join_audit(skewed.orders, *dimensions)).count(
            "skew=true"
        )
        == 1
    )


def test_version_audit_uses_skew_join_for_heavily_duplicated_order(skewed):
    raw_orders = skewed.orders.withColumn("order_id", skewed.orders.customer_id)
    assert get_final_plan(order_version_audit(raw_orders)).count("skew=true") == 1


def test_coupon_audit_uses_skew_joins_for_heavily_retried_order(skewed):
    redemptions = skewed.orders.selectExpr(
        "xxhash64(order_id) AS redemption_id",
        "if(merchant_id = '0', md5('1'), order_id) AS order_id",
        "customer_id",
        "500 AS coupon_cents",
    )
    audited = audit_redemptions(
        redemptions, skewed.orders, skewed.assignments, date(2024, 1, 1)
    )
    assert get_final_plan(audited).count("skew=true") == 2


def test_repartitions_only_underparallelized_input(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    many_partitions_df, single_partition_df = (
        spark.range(500, numPartitions=n) for n in (500, 1)
    )
    assert (
        repartition_if_underparallelized(many_partitions_df) is many_partitions_df
        and repartition_if_underparallelized(single_partition_df).rdd.getNumPartitions()
        == 8
    )


def test_orders_are_aggregated_by_customer_day_before_joining_arms(skewed):
    plan = get_final_plan(
        rolling_active_customers(
            skewed.orders, clean_arm_assignments(skewed.assignments)
        )
    )
    assert re.search(
        r"Join .*HashAggregate\(keys=\[customer_id#\d+, \w+#\d+\]", plan, re.DOTALL
    )
    assert "skew=true" not in plan


def test_sliced_window_splits_skewed_group_evenly(skewed):
    window = SlicedWindow.of(skewed.orders, ["customer_id"], ["order_id"])
    slice_sizes = [
        row["count"] for row in window.sliced.groupBy("_slice").count().collect()
    ]
    assert max(slice_sizes) < 0.1 * sum(slice_sizes)


def test_broadcasts_only_tables_within_byte_limit(spark, skewed):
    small_df = spark.range(10).selectExpr("string(id) AS customer_id", "'x' AS note")
    large_df = small_df.selectExpr("customer_id", "repeat('x', 2000) AS note")
    plans = [
        get_final_plan(
            skewed.assignments.join(broadcast_if_small(df, 10_000), "customer_id")
        )
        for df in (small_df, large_df)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys = spark.range(0, 400_000, 2)
    filtered = bloom_prefilter(spark.range(400_000), keys, ["id"])
    matches, false_positives = filtered.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert matches == 200_000 and false_positives < 400


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
