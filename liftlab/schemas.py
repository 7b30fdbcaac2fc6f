"""Input table schemas and shared column labels."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

TARGET = "target"
CONTROL = "control"
ARMS = (TARGET, CONTROL)

SEGMENT = "customer_categorization"

# Restaurant price ranges run from 1 (cheapest) to 5 and are grouped into two bands.
LOW_PRICE_RANGES = ("1", "2", "3")
HIGH_PRICE_RANGES = ("4", "5")


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


ORDER = (
    string_schema("order_id", "customer_id", "merchant_id", "order_created_at")
    .add("order_total_amount", "double")
    .add("items", "string")
)
ORDER_FEED = (
    StructType(list(ORDER))
    .add("origin_platform", "string")
    .add("received_at", "timestamp_ntz")
)
CONSUMER = string_schema(
    "customer_id", "created_at", "customer_name", "lang", "city", "active"
)
RESTAURANT = string_schema(
    "id", "price_range", "restaurant_name", "city", "cuisine", "enabled"
)
ASSIGNMENT = string_schema("customer_id", "is_target")
COUPON_ASSIGNMENT = string_schema("customer_id", "is_target", "coupon_value", "city")
FILE_LINES = string_schema("file_name").add("line_no", "long").add("raw_line", "string")
ARCHIVES = string_schema("file_name").add("content", "binary")
REDEMPTIONS = (
    StructType()
    .add("redemption_id", "long")
    .add("order_id", "string")
    .add("customer_id", "string")
    .add("coupon_cents", "long")
    .add("redeemed_at", "timestamp_ntz")
)
MARGINS = (
    StructType()
    .add("entry_id", "long")
    .add("order_id", "string")
    .add("margin_cents", "long")
    .add("booked_at", "timestamp_ntz")
)
