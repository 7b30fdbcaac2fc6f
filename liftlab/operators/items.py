"""Parsing and aggregation of each order's JSON item list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.json_text import parse_object_array
from liftlab.functions.numbers import parse_number


def with_item_totals(
    orders: DataFrame, column: str = "items", field: str = "quantity"
) -> DataFrame:
    """Add ``items_tt``, the sum of a top-level ``field`` over the JSON array in ``column``.

    The total is null if no item has a quantity, the JSON is malformed or ``order_id`` is null.
    No shuffle is required.
    """
    quantities = F.transform(
        parse_object_array(column, f"`{field}`: string"),
        lambda item: parse_number(item[field]),
    )
    quantity_sum = F.aggregate(
        quantities,
        F.expr("double(NULL)"),
        lambda acc, quantity: F.coalesce(acc + quantity, acc, quantity),
    )
    return orders.withColumn("items_tt", F.when(F.isnotnull("order_id"), quantity_sum))


def explode_order_items(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each parseable item list into one row per item, keeping the order's ``extra_columns``.

    Elements that are not JSON objects produce a row with null item fields.
    """
    items = parse_object_array(
        "items", "name: variant, quantity: string, unit_price: string"
    )
    return orders.select("*", F.posexplode(items).alias("item_index", "item")).select(
        "order_id",
        *extra_columns,
        "item_index",
        F.expr(
            "if(schema_of_variant(item.name) = 'STRING', string(item.name), NULL) AS item_name"
        ),
        parse_number(F.col("item.quantity")).alias("quantity"),
        parse_number(F.col("item.unit_price")).alias("unit_price"),
    )
