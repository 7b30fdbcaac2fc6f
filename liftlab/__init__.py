"""Experiment and customer-lifecycle analytics over order tables, on Apache Spark.

- ``functions``: column expressions for timestamps, JSON strings and probability distributions.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``sources``: readers, persisted tables and SQL views.
- ``jobs`` and ``streaming``: batch and streaming jobs that keep persisted tables up to date.
- ``plans``: named queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
