"""Replay historical data through the streaming jobs, writing their tables under ``output``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.plans.marketplace import CAMPAIGN_START, Marketplace, resolve_output_dir
from liftlab.streaming.churn_alerts import ChurnAlertStream
from liftlab.streaming.coupon_spend import (
    CouponSpendStream,
    union_redemptions_and_orders,
)
from liftlab.streaming.daily_totals import DailyTotalsStream
from liftlab.streaming.ingest import OrderIngestStream
from liftlab.streaming.orders import LatestOrdersStream, LifecycleStream
from liftlab.streaming.verdicts import LiftVerdictStream
from liftlab.streaming.weekly_close import WeeklyCloseStream


def stream_order_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest JSON orders as a stream and return a per-file summary of line statuses."""
    job = OrderIngestStream(spark, resolve_output_dir(spark, output))
    return Marketplace(spark, data_dir).replay("order_drop_lines", job)


def stream_latest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the latest version of each order."""
    job = LatestOrdersStream(spark, resolve_output_dir(spark, output))
    return Marketplace(spark, data_dir).replay("order_feed", job)


def stream_weekly_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each week's order frequency as of its close, and count the late-arriving rows."""
    job = WeeklyCloseStream(spark, resolve_output_dir(spark, output))
    return Marketplace(spark, data_dir).replay("order_feed", job)


def stream_lifecycle_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the weekly lifecycle segment labels."""
    job = LifecycleStream(spark, resolve_output_dir(spark, output))
    return Marketplace(spark, data_dir).replay("order_feed", job)


def stream_arm_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain daily order, customer and spend totals for each arm."""
    data = Marketplace(spark, data_dir)
    job = DailyTotalsStream(spark, resolve_output_dir(spark, output), data.assignments)
    return data.replay("order_feed", job)


def stream_lift_verdict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish updated lift verdicts after every micro-batch."""
    data = Marketplace(spark, data_dir)
    job = LiftVerdictStream(
        spark, resolve_output_dir(spark, output), data.assignments, data.restaurants
    )
    return data.replay("order_feed", job)


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the churn alerts for inactive customers that came due and were not invalidated."""
    job = ChurnAlertStream(spark, resolve_output_dir(spark, output))
    return Marketplace(spark, data_dir).replay("order_feed", job)


def stream_coupon_spend(
    spark: SparkSession,
    data_dir: str,
    start: date = CAMPAIGN_START,
    output: str | None = None,
) -> DataFrame:
    """Compute daily coupon cost and leakage. Redemptions and orders may arrive out of order."""
    data = Marketplace(spark, data_dir)
    job = CouponSpendStream(
        spark, resolve_output_dir(spark, output), data.assignments, start
    )
    streams = (data.stream(name, job) for name in ("coupon_redemptions", "order_feed"))
    return job.catch_up(union_redemptions_and_orders(*streams))
