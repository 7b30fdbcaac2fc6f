"""Backfill the order table from a historical feed in resumable monthly batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.jobs.order_table import INSERTED, UPDATED, OrderTable
from liftlab.schemas import ORDER
from liftlab.sources.store import VersionedTable, listed_once

_LEDGER_SCHEMA = """batch_month date, rows_read long, rows_without_customer long, inserted long,
             updated long"""


class FeedChangedError(ValueError):
    """Raised when the feed's row count has changed for a month that is already loaded."""


def _month_index_sql(timestamp: str) -> str:
    return f"12 * year({timestamp}) + month({timestamp}) - 1 AS month_no"


@listed_once()
def backfill_orders(
    feed: DataFrame, folder: str, max_batches: int | None = None
) -> DataFrame:
    """Upsert a feed into the order table under ``folder`` by arrival month; return the ledger.

    A month is complete once its merge is committed, and the ledger counts only the rows that were
    merged. A rerun skips completed months and reads the rest from the current feed. If a completed
    month has gained or lost rows, ``FeedChangedError`` is raised before anything is merged.
    ``max_batches`` limits the number of months processed per run.
    """
    spark = feed.sparkSession
    order_table = OrderTable(spark, f"{folder}/orders")
    staging_table = VersionedTable(spark, f"{folder}/batches")
    ledger = VersionedTable(spark, f"{folder}/ledger")

    def read_batch(month_index: int) -> DataFrame:
        return staging_table.read().filter(f"month_no = {month_index}")

    def commit_ledger_entry(month_index: int) -> None:
        ledger.commit(
            _build_ledger_entry(
                month_index,
                read_batch(month_index),
                order_table.table.changes(month_index),
            ),
            month_index,
        )

    # Recover from a run interrupted between a merge and its ledger entry. That batch's rows are
    # available until the staging table is next overwritten.
    for month_index in order_table.table.versions():
        if month_index >= ledger.next_version():
            commit_ledger_entry(month_index)
    feed_df = feed.selectExpr(*ORDER.names, _month_index_sql("received_at"))
    pending_months = _get_pending_months(feed_df, ledger)[:max_batches]
    if pending_months:
        # Partition the feed in a single pass to avoid a full scan for every month.
        staging_table.replace(
            feed_df.filter(F.col("month_no").isin(pending_months)),
            partitionBy="month_no",
        )
    for month_index in pending_months:
        order_table.merge(read_batch(month_index), month_index)
        commit_ledger_entry(month_index)
    ledger_df = (
        ledger.read() if ledger.exists() else spark.createDataFrame([], _LEDGER_SCHEMA)
    )
    return ledger_df.selectExpr(
        "*", "sum(inserted) OVER (ORDER BY batch_month) AS table_rows"
    )


def _get_pending_months(feed_df: DataFrame, ledger: VersionedTable) -> list[int]:
    feed_counts, loaded_counts = dict(feed_df.groupBy("month_no").count().collect()), {}
    if None in feed_counts:
        raise ValueError(
            f"{feed_counts[None]} rows of the feed have no time of arrival."
        )
    if ledger.exists():
        loaded_counts = dict(
            ledger.read()
            .selectExpr(_month_index_sql("batch_month"), "rows_read")
            .collect()
        )
    last_loaded_month = max(loaded_counts, default=-1)
    mismatches = [
        f"{month // 12}-{month % 12 + 1:02} from {loaded_counts.get(month, 0)} to {feed_counts.get(month, 0)}"
        for month in sorted(feed_counts | loaded_counts)
        if month <= last_loaded_month
        and feed_counts.get(month) != loaded_counts.get(month)
    ]
    if mismatches:
        raise FeedChangedError(
            f"The rows of finished months have changed: {', '.join(mismatches)}. "
            "Load the feed into a new folder."
        )
    return sorted(month for month in feed_counts if month > last_loaded_month)


def _build_ledger_entry(
    month_index: int, batch_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    input_df = batch_df.select("customer_id")
    merged_df = changes_df.select("change")
    return input_df.unionByName(merged_df, allowMissingColumns=True).selectExpr(
        f"make_date({month_index // 12}, {month_index % 12 + 1}, 1) AS batch_month",
        "count_if(change IS NULL) AS rows_read",
        "count_if(change IS NULL AND customer_id IS NULL) AS rows_without_customer",
        f"count_if(change = '{INSERTED}') AS inserted",
        f"count_if(change = '{UPDATED}') AS updated",
    )
