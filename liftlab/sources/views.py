"""Register DataFrames as temporary views for SQL users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Alternative view names that existing analyst queries depend on.
VIEW_ALIASES = {
    "latest_orders": "order",
    "lifecycle_segments": "db_customer_cat",
    "enriched_orders": "db_orders_cat",
    "customer_metrics": "db_t_test",
}


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view under ``name`` and its alias, if any, and return ``df``."""
    for view_name in {name, VIEW_ALIASES.get(name, name)}:
        df.createOrReplaceTempView(f"`{view_name}`")
    return df


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temp view under its name."""
    for name, df in tables.items():
        register_view(df, name)
