"""Deduplication of the order feed to the latest version of each order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.times import column_as_utc_timestamp
from liftlab.operators.joins import KeyBloomFilter, join_null_safe, bloom_prefilter

# Deduplication keeps the first version of an order, sorted by these columns descending, nulls last.
DEDUP_ORDER_COLUMNS = (
    "ordered_at",
    "order_total_amount",
    "customer_id",
    "merchant_id",
    "items",
    "order_created_at",
)
# The only order columns that most analyses need.
SPEND_COLUMNS = ("ordered_at", "order_total_amount", "customer_id")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` descending. Null keys form one group.

    Spark applies the limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def get_dedup_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest prefix of ``DEDUP_ORDER_COLUMNS`` that includes all of ``columns``.

    Later columns only break ties between versions that are equal on this prefix.
    """
    return DEDUP_ORDER_COLUMNS[: 1 + max(map(DEDUP_ORDER_COLUMNS.index, columns))]


def select_order_versions(
    feed: DataFrame, columns: Sequence[str] = DEDUP_ORDER_COLUMNS
) -> DataFrame:
    """Select ``order_id`` and the deduplication columns from feed rows that have a customer."""
    return (
        feed.filter("customer_id IS NOT NULL")
        .withColumn("ordered_at", column_as_utc_timestamp(feed, "order_created_at"))
        .select("order_id", *get_dedup_columns(columns))
    )


def latest_orders(
    feed: DataFrame, columns: Sequence[str] = DEDUP_ORDER_COLUMNS, rescan: bool = False
) -> DataFrame:
    """Return the latest version of each order, ignoring rows without a customer.

    Passing the required ``columns`` prunes all later ones, notably the item lists, from the scan
    and shuffle. With ``rescan``, only likely duplicates are shuffled, which suits a feed that is
    cheap to read three times. Neither option changes the values returned.
    """
    versions = select_order_versions(feed, columns)
    on = ["order_id"]
    order_by = get_dedup_columns(columns)
    if not rescan:
        return latest_per_key(versions, on, order_by)
    duplicates = KeyBloomFilter.of(versions, on, "count(*) > 1")
    return duplicates.misses(versions).union(
        latest_per_key(duplicates.hits(versions), on, order_by)
    )


def merge_order_feed(
    orders: DataFrame, feed: DataFrame, columns: Sequence[str] = DEDUP_ORDER_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Upsert a later ``feed`` into deduplicated ``orders``, returning (unchanged, upserted) rows."""
    incoming = select_order_versions(feed, columns)
    incoming_ids = incoming.select("order_id").distinct()
    on = ["order_id"]
    candidates = bloom_prefilter(orders.select(*incoming.columns), incoming_ids, on)
    versions = join_null_safe(candidates, incoming_ids, on, "left_semi").union(incoming)
    upserts = latest_per_key(versions, on, get_dedup_columns(columns))
    return join_null_safe(orders, incoming_ids, on, "left_anti"), upserts


def filter_orders_before(orders: DataFrame, day: date) -> DataFrame:
    """Return orders placed before 00:00 UTC on ``day``."""
    return orders.filter(f"ordered_at < TIMESTAMP_NTZ '{day}'")


def filter_orders_since(orders: DataFrame, day: date) -> DataFrame:
    """Return orders placed at or after 00:00 UTC on ``day``."""
    return orders.filter(f"ordered_at >= TIMESTAMP_NTZ '{day}'")


def timed_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``ordered_at``."""
    return orders.filter("ordered_at IS NOT NULL")
