"""Weekly order frequency, finalized two days after the end of each week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.numbers import sum_or_zero
from liftlab.functions.times import parse_timestamp, to_week_start
from liftlab.sources.store import VersionedTable
from liftlab.streaming.job import ForeachBatchJob

GRACE_HOURS = 48


class WeeklyCloseStream(ForeachBatchJob):
    """Counts distinct orders and customers among the rows received before their week closes.

    Rows received later go to ``late_rows``. Lateness is based on each row's ``received_at``
    rather than a watermark, so it does not depend on batch boundaries. A batch's IDs are
    deduplicated only against the stored IDs of weeks that were still open at its earliest arrival.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace_hours: int = GRACE_HOURS
    ) -> None:
        super().__init__(spark, folder)
        self.open_for = timedelta(weeks=1, hours=grace_hours)
        self.close = F.col("week").cast("timestamp_ntz") + F.lit(self.open_for)
        self.counted_ids = VersionedTable(spark, f"{folder}/counted_ids")
        self.late_rows = VersionedTable(spark, f"{folder}/late_rows")
        self.figures = VersionedTable(spark, f"{folder}/weekly_figures")

    def process(self, batch: DataFrame, version: int) -> None:
        orders = (
            batch.withColumn("ordered_at", parse_timestamp("order_created_at"))
            .withColumn(
                "week", F.when(F.isnotnull("customer_id"), to_week_start("ordered_at"))
            )
            .withColumn("is_late", F.col("received_at") >= self.close)
        )
        self.late_rows.commit(
            orders.filter("is_late").select("week", *batch.columns), version
        )
        self.counted_ids.commit(self._first_seen(orders, version), version)
        self.figures.replace(self._figures(batch, version), version)

    def result(self) -> DataFrame:
        return (
            self.figures.read()
            .select(
                "week",
                "orders",
                "customers",
                F.expr("round(try_divide(orders, customers), 1) AS freq"),
                "late_rows",
                (F.expr("max(received_at) OVER ()") >= self.close).alias("closed"),
            )
            .filter("week IS NOT NULL")
        )

    def _first_seen(self, orders: DataFrame, version: int) -> DataFrame:
        """Return the order and customer IDs of on-time rows not yet counted for their week."""
        ids = (
            orders.filter("NOT is_late")
            .unpivot("week", ["order_id", "customer_id"], "kind", "id")
            .filter("id IS NOT NULL")
            .distinct()
        )
        if not self.counted_ids.exists(version - 1):
            return ids
        min_received_at = orders.agg(F.min("received_at")).first()[0] or datetime.max
        open_weeks_filter = f"week >= DATE '{(min_received_at - self.open_for).date()}'"
        existing_ids = self.counted_ids.covering(ids, version - 1).filter(
            open_weeks_filter
        )
        return ids.join(existing_ids, ids.columns, "left_anti")

    def _figures(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the weekly counts, plus a null-week row holding the latest ``received_at``."""
        new_id_counts = self.counted_ids.changes(version).selectExpr(
            "week",
            "int(kind = 'order_id') AS orders",
            "int(kind = 'customer_id') AS customers",
        )
        late_counts = self.late_rows.changes(version).selectExpr(
            "week", "1 AS late_rows"
        )
        combined = new_id_counts.unionByName(late_counts, allowMissingColumns=True)
        combined = combined.unionByName(
            batch.select("received_at"), allowMissingColumns=True
        )
        if self.figures.exists(version - 1):
            combined = combined.unionByName(self.figures.read(version - 1))
        return combined.groupBy("week").agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("orders", "customers", "late_rows")
            ),
            F.max("received_at").alias("received_at"),
        )
