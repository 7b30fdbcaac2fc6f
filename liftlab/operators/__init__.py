"""DataFrame-to-DataFrame transformations.

The operators share three common input schemas:

- *orders*: the result of ``orders.latest_orders``, one row per order with its ``ordered_at``.
- *units*: one row per customer (and segment), with ``is_target`` and a column for each metric.
- *samples*: one row per observation, with key columns, ``is_target`` and ``value``.
"""
