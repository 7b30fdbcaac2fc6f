"""Crash recovery tests: a job interrupted between writes produces the same tables on rerun."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftlab.jobs.backfill import FeedChangedError, backfill_orders
from liftlab.jobs.ingest import ingest_order_lines, get_order_quarantine
from liftlab.jobs.lifecycle_table import LifecycleTable
from liftlab.jobs.order_table import OrderTable
from liftlab.operators.lifecycle import lifecycle_segments
from liftlab.plans import loads
from liftlab.plans.catalog import QUERIES
from liftlab.plans.marketplace import Marketplace
from liftlab.schemas import FILE_LINES, ORDER, ORDER_FEED
from liftlab.sources.store import VersionedTable
from liftlab.sources.text_files import read_lines_stream, read_lines
from liftlab.streaming.churn_alerts import ChurnAlertStream
from liftlab.streaming.ingest import OrderIngestStream
from liftlab.streaming.orders import LifecycleStream
from liftlab.streaming.replay import replay
from liftlab.streaming.verdicts import LiftVerdictStream
from tests import made_up
from tests.support import make_arrow_table, assert_same_rows, make_df, run_reference_sql


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole Spark application."""


@pytest.fixture
def stop_before_each_write(monkeypatch):
    """Fail the first attempt at each table's first two writes; return the list of failures."""
    original_write = VersionedTable._write
    failures = []

    def flaky_write(table, rows, first, last, **layout):
        if len(table.versions()) < 2 and (table.path, last) not in failures:
            failures.append((table.path, last))
            raise SimulatedCrash
        original_write(table, rows, first, last, **layout)

    monkeypatch.setattr(VersionedTable, "_write", flaky_write)
    return failures


@pytest.mark.parametrize(
    "name",
    [
        "order_upsert",
        "restaurant_upsert",
        "resumable_order_load",
        "lifecycle_incremental_refresh",
        "lift_verdict_refresh",
        "stream_latest_orders",
        "stream_weekly_close",
        "stream_lifecycle_segments",
        "stream_arm_daily_totals",
        "stream_lift_verdict",
        "stream_churn_alerts",
        "stream_coupon_spend",
    ],
)
def test_job_recovers_from_repeated_crashes(
    spark, odd_tables, tmp_path, stop_before_each_write, screened_lookups, name
):
    result, failed_attempts = None, 0
    while result is None:
        try:
            result = QUERIES[name](spark, odd_tables, output=str(tmp_path))
        except (SimulatedCrash, StreamingQueryException):
            failed_attempts += 1
            if failed_attempts != len(stop_before_each_write):
                raise
    assert failed_attempts >= 2
    assert_same_rows(result, run_reference_sql(name, odd_tables))


def test_merging_batch_again_file_by_file_is_idempotent(spark, odd_tables, tmp_path):
    merged_df = loads.order_upsert(spark, odd_tables, str(tmp_path)).select(
        *ORDER.names
    )
    order_table = OrderTable(spark, f"{tmp_path}/orders")
    batch_df = loads.order_json_ingest(spark, odd_tables)
    versions = [
        order_table.merge(batch_df.filter(f"file_name LIKE '%{n}%'")) for n in (2, 0)
    ]
    lifecycle_table = LifecycleTable(order_table, f"{tmp_path}/labels")
    assert (lifecycle_table.refresh(), lifecycle_table.refresh()) == (
        [0, 1, *versions],
        [],
    )
    assert_same_rows(order_table.read().select(*ORDER.names), merged_df)
    assert_same_rows(lifecycle_table.read(), lifecycle_segments(order_table.read()))
    assert lifecycle_table.differences(versions).isEmpty()
    empty_diff_df = lifecycle_table.differences(lifecycle_table.refresh())
    assert (
        empty_diff_df.isEmpty()
        and empty_diff_df.dtypes == lifecycle_table.differences(versions).dtypes
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_replay_processes_files_added_while_stopped(spark, tmp_path, files):
    rows = [("lines", i, "x") for i in range(900)]
    batches = []
    (partition_dir := tmp_path / "table/file_name=lines").mkdir(parents=True)

    def add_file(name, file_rows):
        table = make_arrow_table(file_rows, FILE_LINES).drop_columns("file_name")
        pq.write_table(table, partition_dir / f"{name}.parquet")

    def run_stream():
        stream = replay(spark, f"{tmp_path}/table", FILE_LINES, f"{tmp_path}/staging")
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    for i in range(files):
        add_file(i, rows[i:600:files])
    run_stream()
    assert len(batches) >= 3
    add_file("late", rows[600:])
    run_stream()
    assert sorted(tuple(row) for batch in batches for row in batch) == rows


def test_streaming_query_includes_file_added_between_runs(spark, odd_tables, tmp_path):
    feed = made_up.make_dirty_marketplace()["order_feed"]
    feed_dir = tmp_path / "order_feed.parquet"
    feed_dir.mkdir()
    for name, rows in (("first", feed[:900]), ("late", feed[900:])):
        pq.write_table(make_arrow_table(rows, ORDER_FEED), feed_dir / f"{name}.parquet")
        result = QUERIES["stream_latest_orders"](
            spark, str(tmp_path), output=f"{tmp_path}/job"
        )
    assert_same_rows(result, run_reference_sql("stream_latest_orders", odd_tables))


def test_resumed_backfill_merges_newly_arrived_rows(spark, odd_tables, tmp_path):
    feed = Marketplace(spark, odd_tables).feed
    output_dir = str(tmp_path)
    backfill_orders(
        feed.filter("received_at < '2024-04-10'"), output_dir, max_batches=1
    )
    assert_same_rows(
        backfill_orders(feed, output_dir),
        run_reference_sql("resumable_order_load", odd_tables),
    )
    orders = OrderTable(spark, f"{output_dir}/orders").read().select(*ORDER.names)
    assert_same_rows(orders, run_reference_sql("latest_orders", odd_tables))
    with pytest.raises(FeedChangedError, match="2024-02 from"):
        backfill_orders(feed.union(feed.filter("month(received_at) = 2")), output_dir)


def test_quarantine_stores_rejected_lines_once_per_batch(spark, tmp_path):
    for raw_lines in (["bad", "bad"], ["worse", "{}"], ["worse", "{}"]):
        lines_df = make_df(
            spark, [("order.json", 1, line) for line in raw_lines], FILE_LINES
        )
        ingest_order_lines(lines_df, str(tmp_path))
    quarantined_df = (
        get_order_quarantine(spark, str(tmp_path)).read().select("raw_line")
    )
    assert_same_rows(quarantined_df, [("bad",), ("bad",), ("worse",)])


def test_every_input_line_is_accepted_quarantined_or_blank(spark, odd_tables, tmp_path):
    lines_df = Marketplace(spark, odd_tables).table("order_drop_lines")
    result = ingest_order_lines(lines_df, str(tmp_path))
    reasons = {row.raw_line: row.reason for row in result.set_aside.collect()}
    assert set(reasons) == set(made_up.EDGE_CASE_JSON_LINES[2:-2]) - {"{}"}
    assert reasons["export interrupted"] == "not one JSON object"
    blank_df = lines_df.filter("trim(' \t' FROM raw_line) = ''")
    assert (
        result.rows.count() + result.set_aside.count() + blank_df.count()
        == lines_df.count()
    )


def test_order_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("order.1.json.gz", "order.2.json.gz"):
        (input_dir / name).write_bytes(
            gzip.compress("\n".join(made_up.EDGE_CASE_JSON_LINES).encode())
        )
        job = OrderIngestStream(spark, f"{tmp_path}/job")
        job.catch_up(read_lines_stream(spark, str(input_dir)))
    batch_result = ingest_order_lines(
        read_lines(spark, str(input_dir)), f"{tmp_path}/batch"
    )
    assert_same_rows(job.orders(), batch_result.rows)
    assert_same_rows(job.quarantine(), batch_result.set_aside)


def test_verdicts_match_reference_after_each_micro_batch(
    spark, odd_tables, tmp_path, screened_lookups
):
    marketplace = Marketplace(spark, odd_tables)
    tables = made_up.make_dirty_marketplace()
    job = LiftVerdictStream(
        spark, f"{tmp_path}/job", marketplace.assignments, marketplace.restaurants
    )
    feed = tables["order_feed"]
    # Mistyped amounts, corrected in the next batch, must leave no residual error in the stored sums.
    typos = [("typo 1", "c20", 1e17), ("typo 2", "c21", 1e40)]
    mistyped = [
        (o, c, "m1", "2024-04-16", amount, *feed[0][5:]) for o, c, amount in typos
    ]
    corrected = [(o, c, "m1", "2024-04-17", 10.01, *feed[0][5:]) for o, c, _ in typos]
    processed_rows = []
    for version, batch in enumerate([[], feed[:700] + mistyped, corrected]):
        job.process(make_df(spark, batch, ORDER_FEED), version)
        processed_rows += batch
        tables_dir = made_up.write_tables(
            tmp_path / str(version), **{**tables, "order_feed": processed_rows}
        )
        assert_same_rows(job.result(), run_reference_sql("lift_verdict", tables_dir))


def test_churn_alerts_fire_as_stream_time_advances(spark, tmp_path):
    feed = sorted(
        made_up.make_dirty_marketplace()["order_feed"], key=lambda row: row[-1]
    )
    heartbeat = (None,) * 7 + (feed[-1][-1],)
    job = ChurnAlertStream(spark, f"{tmp_path}/job")
    processed_rows = []
    for version, batch in enumerate([feed[:500], [heartbeat], feed[500:]]):
        job.process(make_df(spark, batch, ORDER_FEED), version)
        processed_rows += batch
        tables_dir = made_up.write_tables(
            tmp_path / str(version), order_feed=processed_rows
        )
        assert_same_rows(
            job.result(), run_reference_sql("stream_churn_alerts", tables_dir)
        )


def test_compaction_preserves_lifecycle_segments(spark, odd_tables, tmp_path):
    feed = made_up.make_dirty_marketplace()["order_feed"]
    job = LifecycleStream(spark, str(tmp_path))
    job.orders.table.max_parts = job.weeks.table.max_parts = 2
    for version in range(5):
        job.process(make_df(spark, feed[version::5], ORDER_FEED), version)
    assert len(job.weeks.table.folders()) <= 2
    assert_same_rows(job.result(), run_reference_sql("lifecycle_segments", odd_tables))
