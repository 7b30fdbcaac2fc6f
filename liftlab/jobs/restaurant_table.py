"""Versioned restaurant table, updated by upserting incremental exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.jobs.order_table import INSERTED, UPDATED
from liftlab.operators.joins import join_dimension
from liftlab.operators.orders import latest_per_key
from liftlab.schemas import RESTAURANT
from liftlab.sources.csv_lines import parse_csv_lines
from liftlab.sources.store import VersionedTable


def get_latest_listings(lines: DataFrame) -> DataFrame:
    """Return the latest record for each id in the CSV exports, by file name and line number."""
    exported = parse_csv_lines(lines, RESTAURANT).filter("id IS NOT NULL")
    return latest_per_key(exported, ["id"], ["file_name", "line_no"]).select(
        *RESTAURANT.names
    )


def upsert_restaurant_export(restaurants: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert into ``restaurants``, replacing all rows of each exported id with its latest listing."""
    latest = get_latest_listings(lines)
    return join_dimension(
        restaurants, latest.select("id"), ["id"], "left_anti"
    ).unionByName(latest)


class RestaurantTable:
    """Restaurant rows keyed by id. An id may have several rows until an export replaces them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, key=["id"])

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.table.read(as_of).select(*RESTAURANT.names)

    def load(self, restaurants: DataFrame) -> int:
        """Overwrite the table with the distinct rows of a full export."""
        deduplicated = restaurants.select(*RESTAURANT.names).distinct()
        return self.table.replace(deduplicated.withColumn("change", F.lit(INSERTED)))

    def apply_export(self, lines: DataFrame) -> int:
        """Upsert the latest listings that are new or differ from the stored rows for their id."""
        struct_expr = f"struct({', '.join(RESTAURANT.names)})"
        latest = get_latest_listings(lines)
        stored = (
            self.table.read(keys=latest) if self.table.exists() else latest.limit(0)
        )
        stored_by_id = stored.groupBy("id").agg(
            F.expr("count(*) AS holders"), F.expr(f"min({struct_expr}) AS holder")
        )
        changed = (
            latest.join(stored_by_id, "id", "left")
            .filter(f"(holders = 1 AND holder = {struct_expr}) IS NOT TRUE")
            .selectExpr(
                *RESTAURANT.names,
                f"if(holders > 0, '{UPDATED}', '{INSERTED}') AS change",
            )
        )
        return self.table.commit(changed)
