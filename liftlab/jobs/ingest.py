"""Ingest raw files into tables and quarantine unreadable input."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from liftlab.schemas import COUPON_ASSIGNMENT, RESTAURANT
from liftlab.sources.archives import UnpackedArchives
from liftlab.sources.csv_lines import parse_csv_lines
from liftlab.sources.json_lines import (
    select_accepted_orders,
    classify_order_lines,
    rejected_lines,
)
from liftlab.sources.store import VersionedTable, publish

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The accepted and quarantined rows persisted for one ingestion batch."""

    rows: DataFrame
    set_aside: DataFrame


def ingest_order_lines(lines_df: DataFrame, output_dir: str) -> IngestResult:
    """Publish the accepted JSON lines as orders and quarantine the rejected ones.

    Both are partitions of one table, so the lines are parsed once and committed together. The next
    batch overwrites that table, but ``get_order_quarantine`` retains rejected lines from all batches.
    """
    published_df = publish(
        classify_order_lines(lines_df),
        f"{output_dir}/order_lines",
        partitionBy="status",
    )
    get_order_quarantine(lines_df.sparkSession, output_dir).commit(
        rejected_lines(published_df)
    )
    return IngestResult(
        select_accepted_orders(published_df), rejected_lines(published_df)
    )


def get_order_quarantine(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of rejected lines from all batches. Re-ingesting a file adds no duplicates."""
    return VersionedTable(
        spark, f"{output_dir}/quarantine", key=["file_name", "raw_line"]
    )


def ingest_restaurant_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse, deduplicate and publish restaurant CSV exports."""
    restaurants_df = (
        parse_csv_lines(lines_df, RESTAURANT).select(*RESTAURANT.names).distinct()
    )
    return publish(restaurants_df, f"{output_dir}/restaurant")


def quarantine_rows(rejected_df: DataFrame, description: str, path: str) -> DataFrame:
    """Publish rejected rows to ``path`` and log a warning with their count, if there are any."""
    published_df = publish(rejected_df, path)
    if count := published_df.count():
        log.warning("%s left out: %d, listed at %s", description, count, path)
    return published_df


def ingest_assignment_archives(archives_df: DataFrame, output_dir: str) -> IngestResult:
    """Publish deduplicated assignments from archives, along with the list of corrupt archives."""
    unpacked = UnpackedArchives.of(archives_df)
    quarantine_path = f"{output_dir}/unreadable_archives"
    corrupt_df = quarantine_rows(
        unpacked.damaged, "Unreadable archives", quarantine_path
    )
    return IngestResult(
        publish(unpacked.rows(COUPON_ASSIGNMENT.names), f"{output_dir}/assignments"),
        corrupt_df,
    )
