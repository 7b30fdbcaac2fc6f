"""Versioned table that holds the latest version of each order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.operators.joins import KeyBloomFilter
from liftlab.operators.orders import (
    DEDUP_ORDER_COLUMNS,
    get_dedup_columns,
    select_order_versions,
)
from liftlab.sources.store import VERSION_COLUMN, VersionedTable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Customer and merchant ids are long and repeat often, but by default Parquet falls back to plain
# encoding once a dictionary exceeds 1 MB. Raise that limit, and cap the row group size so that a
# new dictionary starts at about the point where the current one could fill up. Dictionary encoding
# is disabled for high-cardinality columns to reduce writer memory.
_PARQUET_WRITE_OPTIONS = {
    "parquet.dictionary.page.size": 32 << 20,
    "parquet.block.row.count.limit": 500_000,
    **{
        f"parquet.enable.dictionary#{prefix}{name}": False
        for prefix in ("", "replaced.")
        for name in ("ordered_at", "order_created_at", "items")
    },
}


def read_with_changes(table: VersionedTable, version: int) -> DataFrame:
    """Return the full snapshot at ``version``, with the ``change`` that merge made to each row."""
    change = F.expr(f"if({VERSION_COLUMN} = {version}, change, '{UNCHANGED}')")
    return (
        table.read(version, with_version=True)
        .withColumn("change", change)
        .drop(VERSION_COLUMN)
    )


class OrderTable:
    """Cleaned orders, incrementally maintained to equal ``latest_orders`` over all merged input.

    ``deliveries`` counts the rows received for each order. As in ``latest_orders``, passing
    ``required_columns`` prunes the other columns from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required_columns: Sequence[str] = DEDUP_ORDER_COLUMNS,
    ) -> None:
        self.table = VersionedTable(
            spark, path, key=["order_id"], encoding=_PARQUET_WRITE_OPTIONS
        )
        self.columns = get_dedup_columns(required_columns)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.table.read(as_of).select("order_id", *self.columns, "deliveries")

    def merge(self, raw_orders: DataFrame, version: int | None = None) -> int:
        """Upsert raw order rows as one table version; a no-op if that version is already committed.

        Only the orders in ``raw_orders`` are written, and only those that already exist or have
        duplicates are shuffled and compared. This requires scanning ``raw_orders`` several times.
        """
        next_version = self.table.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return version
        upserts = self._decided(
            select_order_versions(raw_orders, self.columns), version - 1
        ).selectExpr(
            "order_id",
            "winner.*",
            "deliveries",
            f"""CASE WHEN holder IS NULL THEN '{INSERTED}' WHEN holder = winner THEN '{UNCHANGED}'
                     ELSE '{UPDATED}' END AS change""",
            "if(holder != winner, holder, NULL) AS replaced",
        )
        return self.table.commit(upserts, version)

    def movements(self, version: int) -> DataFrame:
        """Return the order versions that a merge added (``sign`` 1) and retracted (``sign`` -1)."""
        changes = self.table.changes(version)
        added = changes.filter(f"change != '{UNCHANGED}'")
        retracted = changes.filter(f"change = '{UPDATED}'")
        return added.selectExpr("order_id", *self.columns, "1L AS sign").union(
            retracted.selectExpr("order_id", "replaced.*", "-1L")
        )

    def _decided(self, incoming: DataFrame, as_of: int) -> DataFrame:
        """Deduplicate incoming orders against each other and the stored table.

        Returns each order's latest version (``winner``), its currently stored version if any
        (``holder``), and its ``deliveries`` count.
        """
        struct_expr = f"struct({', '.join(self.columns)})"
        table_exists = self.table.exists(as_of)
        ids = incoming.select("order_id")
        if table_exists:
            ids = ids.union(self.table.keys_covering(ids, as_of))
        duplicate_filter = KeyBloomFilter.of(
            ids, ["order_id"], "count(*) > 1"
        ).materialized()
        maybe_duplicates = duplicate_filter.hits(incoming)
        unique_orders = duplicate_filter.misses(incoming)
        candidates = maybe_duplicates.selectExpr(
            "order_id", f"{struct_expr} AS rival", "0L AS earlier_deliveries"
        )
        if table_exists:
            # An order's stored versions never decrease, so the maximum is the current one.
            stored = self.table.history(as_of, keys=maybe_duplicates)
            candidates = candidates.union(
                stored.selectExpr("order_id", struct_expr, "deliveries")
            )
        deduplicated = candidates.groupBy("order_id").agg(
            F.expr("max(rival) AS winner"),
            F.expr("max(rival) FILTER (WHERE earlier_deliveries > 0) AS holder"),
            F.expr(
                "max(earlier_deliveries) + count_if(earlier_deliveries = 0) AS deliveries"
            ),
        )
        inserts = unique_orders.selectExpr(
            "order_id", f"{struct_expr} AS winner", "1L AS deliveries"
        )
        return deduplicated.unionByName(inserts, allowMissingColumns=True)
