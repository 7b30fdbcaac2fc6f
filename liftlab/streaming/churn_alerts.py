"""Churn alerts for customers who have been inactive for one, two or three full weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.times import to_week_start
from liftlab.operators.churn import churn_alerts
from liftlab.sources.store import VersionedTable
from liftlab.streaming.orders import LifecycleStream


class ChurnAlertStream(LifecycleStream):
    """Emits alerts once the latest ``received_at`` passes their date and retracts invalidated ones.

    Alerts are due on Mondays. A batch that advances the clock into a new week recomputes all
    customers; any other batch recomputes only the customers whose orders it changed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.clock = VersionedTable(spark, f"{folder}/clock")
        self.alerts = VersionedTable(
            spark, f"{folder}/churn_alerts", key=["customer_id"]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        super().process(batch, version)
        previous_week, current_week = self._advance_clock(batch, version)
        if current_week != previous_week:
            self.alerts.replace(
                churn_alerts(self.weeks.read(version), current_week), version
            )
        else:
            due_alerts = churn_alerts(
                self.weeks.rewritten(version), current_week or date.min
            )
            self.alerts.commit(
                due_alerts, version, cleared=self.orders.movements(version)
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _advance_clock(
        self, batch: DataFrame, version: int
    ) -> tuple[date | None, date | None]:
        """Persist and return the clock's week start (Monday) before and after the batch."""
        week_starts = batch.select(
            F.expr("date(NULL) AS last_monday"),
            to_week_start("received_at").alias("monday"),
        )
        if self.clock.exists(version - 1):
            week_starts = week_starts.union(
                self.clock.read(version - 1).select("monday", "monday")
            )
        latest = week_starts.selectExpr(
            "max(last_monday) AS last_monday", "max(monday) AS monday"
        )
        return tuple(self.clock.read(self.clock.replace(latest, version)).first())
