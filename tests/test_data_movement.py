"""Tests that table jobs shuffle full rows only for duplicate order IDs. All data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liftlab.jobs.analysis import run_study
from liftlab.jobs.order_table import OrderTable, read_with_changes
from liftlab.operators.orders import latest_orders
from liftlab.schemas import ORDER
from liftlab.sources.filesystem import size_in_bytes
from liftlab.sources.store import VersionedTable, publish
from liftlab.streaming.orders import LatestOrdersStream
from liftlab.streaming.replay import replay
from tests.support import assert_same_rows

ROWS, ITEM_BYTES = 2000, 2000
FEED_BYTES = ROWS * ITEM_BYTES


def make_wide_feed(spark, start=0, end=ROWS, step=1):
    """Generate wide order rows. One in fifty updates the previous order; a few have a null ID."""
    return spark.range(start, end, step, 2).selectExpr(
        "if(id % 499 = 7, NULL, string(id - int(id % 50 = 1))) AS order_id",
        "string(id % 300) AS customer_id",
        "'m' AS merchant_id",
        "string(date_add(DATE '2024-01-01', int(id % 7))) AS order_created_at",
        "double(id) AS order_total_amount",
        f"rpad(concat('[', id, ']'), {ITEM_BYTES}) AS items",
    )


def measure_shuffle_bytes(df):
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


@pytest.fixture
def last_written(monkeypatch):
    """Capture the DataFrame most recently written to each table, keyed by table name."""
    original_write = VersionedTable._write
    written_dfs = {}

    def spy_write(table, df, first, last, **layout):
        written_dfs[table.path.rpartition("/")[2]] = df
        original_write(table, df, first, last, **layout)

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    return written_dfs


def test_merge_shuffles_only_duplicate_orders(
    spark, tmp_path, last_written, screened_lookups
):
    order_table = OrderTable(spark, f"{tmp_path}/orders")
    for batch_df in (
        make_wide_feed(spark, 0, step=2),
        make_wide_feed(spark, 1, step=2),
    ):
        order_table.merge(batch_df)
        assert 0 < measure_shuffle_bytes(last_written["orders"]) < FEED_BYTES / 5
    assert_same_rows(
        order_table.read().drop("deliveries"), latest_orders(make_wide_feed(spark))
    )


def test_saturated_key_filter_does_not_affect_merge_result(
    spark, tmp_path, monkeypatch, screened_lookups
):
    monkeypatch.setattr("liftlab.operators.joins._FILTER_WORDS", 1)
    order_table = OrderTable(spark, str(tmp_path))
    feed_df = make_wide_feed(spark)
    for start in range(2):
        order_table.merge(make_wide_feed(spark, start, step=2))
    assert_same_rows(order_table.read().drop("deliveries"), latest_orders(feed_df))
    delivery_counts_df = feed_df.groupBy("order_id").agg(
        F.count("*").alias("deliveries")
    )
    assert_same_rows(
        order_table.read().select(*delivery_counts_df.columns), delivery_counts_df
    )


def test_tables_and_replayed_files_are_compressed_with_zstd(spark, tmp_path):
    (source_path,) = publish(
        make_wide_feed(spark, end=24).coalesce(1), f"{tmp_path}/table"
    ).inputFiles()
    replay(spark, source_path, ORDER, f"{tmp_path}/staging")
    for subdir in ("table", "staging"):
        footers = map(pq.read_metadata, (tmp_path / subdir).rglob("*.parquet"))
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


@pytest.mark.parametrize("column", ["customer_id", "merchant_id"])
def test_order_table_size_grows_at_most_linearly(spark, tmp_path, column):
    bytes_per_row = []
    for num_rows in (40_000, 200_000):
        long_id_col = F.expr(
            f"sha2(string(pmod(hash(order_id), {num_rows // 5})), 256)"
        )
        feed_df = make_wide_feed(spark, end=num_rows).withColumns(
            {column: long_id_col, "items": F.lit("[]")}
        )
        order_table = OrderTable(spark, f"{tmp_path}/{num_rows}")
        order_table.merge(feed_df.coalesce(1))
        bytes_per_row.append(size_in_bytes(spark, order_table.table.path) / num_rows)
    assert bytes_per_row[1] < 1.05 * bytes_per_row[0]
    checksum_exprs = ("count(*) AS orders", "bit_xor(xxhash64(*)) AS digest")
    stored_df = order_table.read().drop("deliveries")
    assert_same_rows(
        stored_df.selectExpr(*checksum_exprs),
        latest_orders(feed_df).selectExpr(*checksum_exprs),
    )


def test_study_ingestion_shuffles_only_duplicate_orders(spark, tmp_path, last_written):
    feed_df = make_wide_feed(spark)
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    lines = feed_df.select(F.to_json(F.struct("*"))).collect()
    for name, text in {
        "order.json": "\n".join(line for (line,) in lines),
        "consumer.csv": "customer_id\n1",
        "restaurant.csv": "id,price_range\nm,1",
        "ab_test_ref.csv": "customer_id,is_target\n1,target\n2,control",
    }.items():
        (exports_dir / name).write_text(text)
    study = run_study(spark, str(exports_dir), f"{tmp_path}/study")
    assert 0 < measure_shuffle_bytes(last_written["order"]) < FEED_BYTES / 5
    assert_same_rows(
        study.relations["order"], latest_orders(feed_df).select(*ORDER.names)
    )


def test_reading_stream_result_avoids_full_shuffle(spark, tmp_path, screened_lookups):
    job = LatestOrdersStream(spark, str(tmp_path))
    for version in range(3):
        job.process(make_wide_feed(spark, version, step=3), version)
    assert 0 < measure_shuffle_bytes(job.result()) < FEED_BYTES / 5
    expected_df = latest_orders(make_wide_feed(spark)).select(*ORDER.names)
    assert_same_rows(job.result().drop("deliveries"), expected_df)


def test_read_with_changes_shuffle_is_independent_of_table_size(
    spark, tmp_path, settings, screened_lookups
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = make_wide_feed(spark, 10, 20).withColumn(
        "order_created_at", F.lit("2024-03-01")
    )
    shuffle_bytes = []
    for num_rows in (ROWS // 4, ROWS):
        order_table = OrderTable(spark, f"{tmp_path}/{num_rows}")
        order_table.merge(make_wide_feed(spark, end=num_rows))
        merged_df = read_with_changes(order_table.table, order_table.merge(batch_df))
        shuffle_bytes.append(measure_shuffle_bytes(merged_df))
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]
    assert_same_rows(
        merged_df.filter("change != 'unchanged'").select(*ORDER.names), batch_df
    )
