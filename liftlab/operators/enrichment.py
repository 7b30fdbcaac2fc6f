"""Order enrichment with lifecycle segments, experiment arms and restaurant attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import to_week_start
from liftlab.operators.items import with_item_totals
from liftlab.operators.joins import join_null_safe, join_dimension
from liftlab.operators.lifecycle import to_order_segments
from liftlab.schemas import HIGH_PRICE_RANGES, LOW_PRICE_RANGES, ORDER, SEGMENT


def distinct_arm_labels(assignments: DataFrame) -> DataFrame:
    """Return each customer's distinct arm labels, including invalid and null ones."""
    return assignments.select("customer_id", "is_target").distinct()


def price_listings(restaurants: DataFrame) -> DataFrame:
    """Deduplicate restaurants on all columns, then select ``merchant_id`` and ``price_range``."""
    return restaurants.distinct().selectExpr("id AS merchant_id", "price_range")


def merchant_profiles(
    restaurants: DataFrame,
    low_price_ranges: Sequence[str] = LOW_PRICE_RANGES,
    high_price_ranges: Sequence[str] = HIGH_PRICE_RANGES,
) -> DataFrame:
    """Return one row per merchant with its ``listings`` count and low and high price flags."""
    price_range = F.expr("string(price_range)")
    return (
        price_listings(restaurants)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("listings"),
            F.bool_or(price_range.isin(*low_price_ranges)).alias("is_low_price"),
            F.bool_or(price_range.isin(*high_price_ranges)).alias("is_high_price"),
        )
    )


def enrich_orders(
    orders: DataFrame,
    segments: DataFrame,
    assignments: DataFrame,
    restaurants: DataFrame,
) -> DataFrame:
    """Add the weekly segment, customer arm, item total and price range to each order.

    No orders are dropped. If a customer has multiple arm labels or a merchant has multiple
    listings, the order fans out to one row per combination. Arms are joined to the customer weeks
    first to avoid an extra shuffle of the orders.
    """
    labels = to_order_segments(segments).select("customer_id", "week", SEGMENT)
    weeks = labels.join(distinct_arm_labels(assignments), "customer_id", "left")
    with_week = with_item_totals(orders).withColumn("week", to_week_start("ordered_at"))
    labelled = join_null_safe(with_week, weeks, ["customer_id", "week"], "left")
    enriched = join_dimension(labelled, price_listings(restaurants), ["merchant_id"])
    return enriched.select(
        *ORDER.names, SEGMENT, "is_target", "items_tt", "price_range"
    )
