"""A small synthetic orders dataset whose expected results can be computed by hand."""

from __future__ import annotations

from liftlab.operators.metrics import customer_metrics
from liftlab.schemas import ASSIGNMENT, RESTAURANT
from tests.support import make_df


def items(*quantities):
    return "[" + ",".join(f'{{"quantity":{quantity}}}' for quantity in quantities) + "]"


RAW_ORDERS = [
    ("o1", "a", "m1", "2024-01-01 10:00:00", 10.0, items(1, 2)),
    ("o1", "a", "m1", "2023-12-20 10:00:00", 99.0, items(9)),
    ("o2", "a", "m2", "2024-01-03 10:00:00", 20.0, items('"3"')),
    ("o3", "a", "m9", "2024-01-07 23:59:59", 30.0, items()),
    ("o4", "a", "m1", "2024-01-08 00:00:00", 40.0, items(1)),
    ("o5", "a", "m1", "2024-01-15 10:00:00", 50.0, items(1)),
    ("o6", "a", "m2", "2024-01-29 10:00:00", 60.0, "[{"),
    ("o7", "a", "m1", "2024-02-19 10:00:00", 70.0, items(1)),
    ("o8", "a", "m1", "2024-03-18 10:00:00", 80.0, items(1)),
    ("o9", "b", "m2", "2024-01-02 10:00:00", 40.0, items(2)),
    ("o9", None, "m2", "2024-01-09 10:00:00", 41.0, items(2)),
    ("o10", "c", "m1", "2024-01-02 10:00:00", 10.0, items(1)),
    ("o11", "d", "m1", "2024-01-02 10:00:00", 20.0, items(1)),
    ("o12", "e", "m1", "2024-01-02 10:00:00", 25.0, None),
    ("o13", None, "m1", "2024-01-02 10:00:00", 5.0, items(1)),
]
AB_ASSIGNMENTS = [
    ("a", "target"),
    ("b", "target"),
    ("c", "control"),
    ("d", "control"),
    ("z", "control"),
]
RESTAURANTS = [("m1", "3"), ("m2", "4")]


def compute_example_metrics(orders, restaurants=RESTAURANTS, **options):
    spark = orders.sparkSession
    dimensions = make_df(spark, AB_ASSIGNMENTS, ASSIGNMENT), make_df(
        spark, restaurants, RESTAURANT
    )
    return customer_metrics(orders, *dimensions, **options)
