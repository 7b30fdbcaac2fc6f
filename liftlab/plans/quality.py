"""Data quality reports on the raw sources. Review these before relying on any result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import audits
from liftlab.plans.marketplace import Marketplace
from liftlab.sources.archives import audit_archive_members
from liftlab.sources.json_lines import profile_json_fields


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows in the four sources that fail each basic data quality check."""
    data = Marketplace(spark, data_dir)
    return audits.source_quality_report(
        data.feed, data.assignments, data.restaurants, data.consumers
    )


def order_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with conflicting versions, showing what deduplication discards."""
    return audits.order_version_audit(Marketplace(spark, data_dir).feed)


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers assigned to both arms or to an unknown label, along with their spend."""
    data = Marketplace(spark, data_dir)
    return audits.assignment_conflicts(data.assignments, data.orders())


def enrichment_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by week, the orders with no match or multiple matches in the enrichment joins."""
    data = Marketplace(spark, data_dir)
    return audits.enrichment_join_audit(
        data.orders("merchant_id"), data.assignments, data.restaurants, data.consumers
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of order rows by day."""
    return audits.late_arrival_profile(Marketplace(spark, data_dir).feed)


def order_json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the JSON order files to detect schema drift."""
    return profile_json_fields(Marketplace(spark, data_dir).table("order_drop_lines"))


def archive_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of each assignment archive member, and flag corrupt archives."""
    return audit_archive_members(Marketplace(spark, data_dir).archives)
