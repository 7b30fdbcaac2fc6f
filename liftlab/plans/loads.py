"""Queries that ingest file drops and merge them into tables stored under ``output``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlab.jobs import ingest
from liftlab.jobs.backfill import backfill_orders
from liftlab.jobs.lifecycle_table import LifecycleTable
from liftlab.jobs.order_table import OrderTable, read_with_changes
from liftlab.jobs.restaurant_table import RestaurantTable, upsert_restaurant_export
from liftlab.jobs.verdict_table import VerdictTable
from liftlab.operators.items import with_item_totals
from liftlab.operators.metrics import customer_metrics
from liftlab.operators.orders import (
    DEDUP_ORDER_COLUMNS,
    SPEND_COLUMNS,
    merge_order_feed,
)
from liftlab.operators.ttest import segment_moments
from liftlab.plans.marketplace import Marketplace, resolve_output_dir
from liftlab.schemas import ORDER, RESTAURANT
from liftlab.sources.store import VersionedTable

# Table version of the initial load. Reruns skip the load if this version already exists.
_INITIAL_VERSION = 0


def order_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the valid lines of a JSON order drop into a table and quarantine the rest."""
    lines = Marketplace(spark, data_dir).table("order_drop_lines")
    return ingest.ingest_order_lines(lines, resolve_output_dir(spark, output)).rows


def restaurant_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the restaurant CSV exports into a deduplicated table of string columns."""
    lines = Marketplace(spark, data_dir).table("restaurant_drop_lines")
    return ingest.ingest_restaurant_lines(lines, resolve_output_dir(spark, output))


def assignment_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate all archived assignments, recording corrupt archives separately."""
    archives = Marketplace(spark, data_dir).archives
    return ingest.ingest_assignment_archives(
        archives, resolve_output_dir(spark, output)
    ).rows


def order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert an incremental batch and return the order table with each row's change type."""
    order_table, version = _merge_orders(
        Marketplace(spark, data_dir), resolve_output_dir(spark, output)
    )
    return read_with_changes(order_table.table, version).select(*ORDER.names, "change")


def restaurant_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a new export and return the restaurant table with each row's change type."""
    data = Marketplace(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    restaurant_table = RestaurantTable(spark, f"{output_dir}/restaurant")
    if not restaurant_table.table.exists():
        restaurant_table.load(data.restaurants)
    version = restaurant_table.apply_export(data.table("restaurant_drop_lines"))
    return read_with_changes(restaurant_table.table, version).select(
        *RESTAURANT.names, "change"
    )


def resumable_order_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill one month of orders, resume with the remaining months, and return the load log."""
    feed = Marketplace(spark, data_dir).feed
    output_dir = resolve_output_dir(spark, output)
    backfill_orders(feed, output_dir, max_batches=1)
    return backfill_orders(feed, output_dir)


def lifecycle_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge an incremental batch and return the customer weeks whose lifecycle rows changed."""
    output_dir = resolve_output_dir(spark, output)
    order_table, _ = _merge_orders(
        Marketplace(spark, data_dir), output_dir, SPEND_COLUMNS
    )
    lifecycle_table = LifecycleTable(order_table, f"{output_dir}/lifecycle_segments")
    lifecycle_table.refresh(up_to=_INITIAL_VERSION)
    return lifecycle_table.differences(lifecycle_table.refresh())


def lift_verdict_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare verdicts before and after order and restaurant updates, flagging any that flipped."""
    data = Marketplace(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    verdict_table = VerdictTable(spark, f"{output_dir}/lift_verdict")
    # Clean the raw feed and compute item totals once, so later passes can skip the item lists.
    staging_table = VersionedTable(spark, f"{output_dir}/counted_orders")
    orders = staging_table.read(
        staging_table.replace(with_item_totals(data.orders("items")), _INITIAL_VERSION)
    )

    def publish_verdicts(
        orders_with_totals: DataFrame,
        restaurants: DataFrame,
        version: int | None = None,
    ) -> int:
        metrics = customer_metrics(orders_with_totals, data.assignments, restaurants)
        return verdict_table.publish(segment_moments(metrics), version)

    old_version = publish_verdicts(orders, data.restaurants, _INITIAL_VERSION)
    batch = ingest.ingest_order_lines(data.table("order_drop_lines"), output_dir)
    unchanged_orders, upserted_orders = merge_order_feed(orders, batch.rows, ["items"])
    restaurants = upsert_restaurant_export(
        data.restaurants, data.table("restaurant_drop_lines")
    )
    new_version = publish_verdicts(
        unchanged_orders.unionByName(with_item_totals(upserted_orders)), restaurants
    )
    return verdict_table.compare(old_version, new_version)


def _merge_orders(
    data: Marketplace, output_dir: str, columns: Sequence[str] = DEDUP_ORDER_COLUMNS
) -> tuple[OrderTable, int]:
    order_table = OrderTable(data.spark, f"{output_dir}/orders", columns)
    order_table.merge(data.feed, _INITIAL_VERSION)
    batch = ingest.ingest_order_lines(data.table("order_drop_lines"), output_dir)
    return order_table, order_table.merge(batch.rows)
