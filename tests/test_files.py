"""End-to-end tests from synthetic source files to named tables and persisted verdicts."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from liftlab.jobs.analysis import load_source_tables, run_analysis, run_study
from liftlab.operators.audits import profile_columns
from liftlab.operators.density import CurveSpec, compare_distributions
from liftlab.operators.lifecycle import lifecycle_segments, weekly_frequency
from liftlab.operators.orders import latest_orders
from liftlab.operators.ttest import lift_verdict, segmented_ttest
from liftlab.schemas import ORDER
from liftlab.sources import text_files
from liftlab.sources.files import (
    SourceError,
    load_tables,
    read_csv,
    read_json,
    write_table,
)
from liftlab.sources.store import VersionedTable
from tests.made_up import make_tar_gz
from tests.support import assert_same_rows, make_df
from tests.worked_example import RAW_ORDERS, compute_example_metrics


def make_order_file(columns=ORDER.names):
    lines = [json.dumps({**dict(zip(columns, row)), "unused": 1}) for row in RAW_ORDERS]
    return gzip.compress("\n".join(lines).encode())


@pytest.fixture
def sources(tmp_path):
    source_dir = tmp_path / "source files"
    (source_dir / "lists").mkdir(parents=True)
    files = {
        "order.json.gz": make_order_file(),
        "consumer.csv": b'customer_id,name\na,"Ann, ""A"""\na, ann\nb,\nb,\n',
        "restaurant.1.csv.gz": gzip.compress(b"id,price_range\nm1,3\n"),
        "restaurant.2.csv.gz": gzip.compress(b"id,price_range\nm1,3\nm2,4\n"),
        "ab_test_ref.csv.tar.gz": make_tar_gz(
            {"a": b"customer_id,is_target\na,target\nb,target"}
        ),
        "lists/ab_test_ref.2.tar.gz": make_tar_gz(
            {"b": b"is_target,city,customer_id\ntarget,X,b\ncontrol,X,c\ncontrol,X,d"}
        ),
        "lists/ab_test_ref.3.tar.gz": make_tar_gz(
            {"c": b"customer_id,is_target\ne,target"}
        )[:-9],
        "_SUCCESS": b"",
    }
    for name, content in files.items():
        (source_dir / name).write_bytes(content)
    return source_dir


def test_infers_table_and_format_from_file_name(spark, sources):
    tables = load_source_tables(spark, str(sources))
    counts = {
        name: spark.sql(f"SELECT count(*) FROM `{name}`").first()[0] for name in tables
    }
    assert counts == {"order": 12, "consumer": 3, "restaurant": 2, "ab_test_ref": 5}
    assert_same_rows(
        profile_columns({"consumer": tables["consumer"]}),
        [("consumer", "customer_id", 3, 3, 2), ("consumer", "name", 3, 2, 2)],
    )


def test_load_tables_accepts_files_and_globs_in_any_order(spark, sources):
    paths = [f"{sources}/restaurant.*", f"{sources}/order.json.gz"]
    for input_paths in (paths, paths[::-1] * 2):
        counts = {
            name: df.count() for name, df in load_tables(spark, input_paths).items()
        }
        assert counts == {"order": len(RAW_ORDERS), "restaurant": 2}


@pytest.fixture
def every_gzip_is_large(spark, monkeypatch):
    monkeypatch.setattr(text_files, "LARGE_GZIP_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)


def test_large_gzip_file_is_repartitioned(spark, tmp_path, every_gzip_is_large):
    (tmp_path / "order.json.gz").write_bytes(make_order_file())
    lines_df = text_files.read_lines(spark, str(tmp_path)).select("raw_line")
    assert lines_df.rdd.getNumPartitions() == 8
    assert_same_rows(lines_df, spark.read.text(str(tmp_path)).toDF("raw_line"))


def test_large_json_file_keeps_standard_reader_behavior(
    spark, tmp_path, every_gzip_is_large
):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1/order.json.gz").write_bytes(
        gzip.compress(b'[{"n":1},{"n":2}]\n{"n":03}')
    )
    df = read_json(spark, str(tmp_path), allowNumericLeadingZeros="true")
    assert_same_rows(df, [(1, 1), (2, 1), (3, 1)])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), mode="FAILFAST").collect()


def test_csv_columns_are_matched_by_name_across_files(spark, sources):
    (sources / "restaurant.third part.csv").write_bytes(
        b"price_range,city,id\n5,Alta,m3\n3,,m1\n"
    )
    df = read_csv(spark, f"{sources}/restaurant.*").select("id", "price_range", "city")
    assert_same_rows(df, [("m1", "3", None), ("m2", "4", None), ("m3", "5", "Alta")])


def test_schema_selects_and_casts_csv_columns_by_name(spark, sources):
    schema = StructType.fromDDL("price_range int, id string")
    assert_same_rows(
        read_csv(spark, f"{sources}/restaurant.*", schema), [(3, "m1"), (4, "m2")]
    )


@pytest.mark.parametrize("file_format, read", [("csv", read_csv), ("json", read_json)])
def test_write_read_round_trip(spark, tmp_path, file_format, read):
    df = make_df(spark, [(' "é", \\', None), ("two\nlines", "#")], "a string, b string")
    write_table(df, f"{tmp_path}/out", file_format, compression="gzip")
    assert_same_rows(read(spark, f"{tmp_path}/out"), df)


def test_run_analysis_is_idempotent(spark, sources, tmp_path):
    expected = lift_verdict(
        segmented_ttest(
            compute_example_metrics(latest_orders(make_df(spark, RAW_ORDERS, ORDER)))
        )
    )
    run_analysis(spark, str(sources), f"{tmp_path}/out")
    assert_same_rows(run_analysis(spark, str(sources), f"{tmp_path}/out"), expected)
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/out/lift_verdict").read(), expected
    )
    unreadable_df = VersionedTable(
        spark, f"{tmp_path}/out/unreadable_archives/ab_test_ref"
    ).read()
    assert [row.file_name for row in unreadable_df.collect()] == [
        "ab_test_ref.3.tar.gz"
    ]


def test_study_outputs_do_not_reread_source_files(spark, sources, tmp_path, caplog):
    (sources / "order.2.json").write_text('{"order_id":"cut off\n\nno JSON\nno JSON\n')
    study = run_study(
        spark, str(sources), f"{tmp_path}/out", [CurveSpec("new", "aov", 50)]
    )
    for file in filter(Path.is_file, sources.rglob("*")):
        file.write_bytes(b"")
    orders = latest_orders(make_df(spark, RAW_ORDERS, ORDER))
    metrics = compute_example_metrics(orders)
    assert_same_rows(spark.table("order"), orders.select(*ORDER.names))
    assert_same_rows(spark.table("lifecycle_segments"), lifecycle_segments(orders))
    assert_same_rows(spark.table("customer_metrics"), metrics)
    assert_same_rows(study.weekly_frequency, weekly_frequency(orders))
    assert_same_rows(study.lift_verdict, lift_verdict(segmented_ttest(metrics)))
    curves = compare_distributions(metrics, metric="aov", caps={"new": 50.0})
    assert_same_rows(study.curves.drop("metric"), curves)
    counts = dict(
        study.figures().filter("figure = 'rows'").select("output", "value").collect()
    )
    assert (
        counts.items()
        >= {"enriched_orders": 12, "ab_test_ref": 4, "rejected_lines": 3}.items()
    )
    assert "Order lines left out: 3" in caplog.text


def test_restaurants_differing_only_in_unused_column_are_not_deduplicated(
    spark, sources, tmp_path
):
    for file_number, name in ((1, b"Old"), (2, b"New")):
        content = gzip.compress(b"id,price_range,restaurant_name\nm2,4," + name)
        (sources / f"restaurant.{file_number}.csv.gz").write_bytes(content)
    orders = latest_orders(make_df(spark, RAW_ORDERS, ORDER))
    metrics = compute_example_metrics(orders, [("m2", "4", "Old"), ("m2", "4", "New")])
    verdicts = run_analysis(spark, str(sources), f"{tmp_path}/out")
    assert_same_rows(verdicts, lift_verdict(segmented_ttest(metrics)))


@pytest.mark.parametrize(
    "name, content, complaint",
    [
        ("notes.docx", b"", "notes.docx has an unknown format"),
        ("consumer.json", b"{}", "Table consumer has both"),
        ("consumer.csv", b"client\na", r"lacks? the columns \['customer_id'\]"),
        (
            "order.json.gz",
            make_order_file(ORDER.names[:-1]),
            r"lacks? the columns \['items'\]",
        ),
    ],
    ids=["unknown format", "mixed formats", "CSV column", "JSON field"],
)
def test_invalid_sources_raise_source_error(
    spark, sources, tmp_path, name, content, complaint
):
    (sources / name).write_bytes(content)
    with pytest.raises(SourceError, match=complaint):
        run_analysis(spark, str(sources), f"{tmp_path}/out")


def test_missing_sources_and_archive_columns_raise_source_error(
    spark, sources, tmp_path
):
    other_paths = [
        f"{sources}/{table}.*" for table in ("order", "consumer", "restaurant")
    ]
    archive = tmp_path / "ab_test_ref.tar.gz"
    with pytest.raises(
        SourceError, match=r"no files for the sources \['ab_test_ref'\]"
    ):
        run_analysis(spark, other_paths, f"{tmp_path}/out")
    with pytest.raises(SourceError, match="no files at"):
        run_analysis(spark, [*other_paths, str(archive)], f"{tmp_path}/out")
    archive.write_bytes(make_tar_gz({"a": b"customer_id,arm\na,target"}))
    with pytest.raises(SourceError, match=r"lacks the columns \['is_target'\]"):
        run_analysis(spark, [*other_paths, str(archive)], f"{tmp_path}/out")
