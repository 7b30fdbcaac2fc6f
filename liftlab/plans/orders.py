"""Queries that deduplicate, segment and enrich the raw order feed and compute customer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import items, lifecycle, metrics
from liftlab.operators.orders import DEDUP_ORDER_COLUMNS
from liftlab.plans.marketplace import Marketplace
from liftlab.schemas import ORDER
from liftlab.sources.views import register_view, register_views

SEGMENT_REPORT_SQL = """
    SELECT m.customer_categorization,
           m.is_target,
           count(*) AS customers,
           count(known.customer_id) AS known_customers,
           sum(m.freq) AS orders,
           sum(m.gmv_per_user) AS gmv
    FROM customer_metrics m
    LEFT JOIN (SELECT DISTINCT customer_id FROM consumer) known
      ON known.customer_id = m.customer_id
    GROUP BY m.customer_categorization, m.is_target
"""


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order with a customer; register view ``latest_orders``."""
    orders = Marketplace(spark, data_dir).orders(*DEDUP_ORDER_COLUMNS)
    return register_view(orders.select(*ORDER.names), "latest_orders")


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items in each order."""
    orders = Marketplace(spark, data_dir).orders("items")
    return items.with_item_totals(orders).select("order_id", "items_tt")


def order_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one row per item, with its name, quantity and price."""
    return items.explode_order_items(Marketplace(spark, data_dir).orders("items"))


def weekly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders per active customer for each week."""
    return lifecycle.weekly_frequency(Marketplace(spark, data_dir).orders())


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each active customer week with its segment; register view ``lifecycle_segments``."""
    segments = lifecycle.lifecycle_segments(Marketplace(spark, data_dir).orders())
    return register_view(segments, "lifecycle_segments")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add segment, arm, item total and price range to orders; register view ``enriched_orders``."""
    return register_view(
        Marketplace(spark, data_dir).enriched_orders(), "enriched_orders"
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six metrics per segment, arm and customer; register view ``customer_metrics``."""
    return register_view(Marketplace(spark, data_dir).metrics(), "customer_metrics")


def segment_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and spend by week, segment and arm, with all subtotals."""
    data = Marketplace(spark, data_dir)
    return metrics.segment_kpi_cube(
        data.orders("items"), data.assignments, data.restaurants
    )


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the four cleaned source views and three derived views, then run ``statement``."""
    data = Marketplace(spark, data_dir)
    table_names = ("consumer", "restaurant", "ab_test_ref")
    register_views({name: data.table(name).distinct() for name in table_names})
    for create_view in (
        latest_orders,
        lifecycle_segments,
        enriched_orders,
        customer_metrics,
    ):
        create_view(spark, data_dir)
    return spark.sql(statement)


def sql_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, orders and spend by segment and arm using SQL on the registered views."""
    return run_sql(spark, data_dir, SEGMENT_REPORT_SQL)
