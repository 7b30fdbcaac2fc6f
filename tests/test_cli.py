"""Tests for the command-line interface."""

from __future__ import annotations

import json
import shutil

import pytest

from liftlab import cli
from liftlab.plans.catalog import QUERIES
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_query_with_description(run):
    lines = run("list").splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


def test_query_accepts_parameters_and_exports_result(spark, run, odd_tables, tmp_path):
    options = ["--data", odd_tables, "--set", "top=1", "--export", tmp_path / "out"]
    run("query", "favourite_restaurants", *options)
    assert {
        row.favourite_no for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {1}


def test_distribution_comparison_accepts_metric_and_caps(
    spark, run, odd_tables, tmp_path
):
    options = [
        "--set",
        "metric=aov",
        "--set",
        'caps={"active": 60}',
        "--export",
        tmp_path / "out",
    ]
    run("query", "gmv_distribution_comparison", "--data", odd_tables, *options)
    curves = spark.read.parquet(f"{tmp_path}/out").collect()
    assert len(curves) == 400 and {row.customer_categorization for row in curves} == {
        "active"
    }


@pytest.mark.parametrize(
    "assignment", ["colour=red", "as_of=tomorrow", "as_of=2024-04-23"]
)
def test_invalid_parameters_exit_with_usage_error(run, odd_tables, assignment):
    with pytest.raises(SystemExit):
        run("query", "churn_watchlist", "--data", odd_tables, "--set", assignment)


def test_sql_resolves_views_by_name_and_alias(run, odd_tables):
    statement = (
        "SELECT count(*) = (SELECT count(*) FROM latest_orders) AS same FROM order"
    )
    assert "true" in run("sql", statement, "--data", odd_tables)


def test_merge_orders_prints_relabelled_weeks(run, tmp_path):
    for order_id, day in enumerate(["2024-01-15", "2024-01-01"]):
        order = {"order_id": order_id, "customer_id": "a", "order_created_at": day}
        (tmp_path / f"{order_id}.json").write_text(json.dumps(order))
        output = run(
            "merge-orders",
            tmp_path / f"{order_id}.json",
            "--output",
            tmp_path / "tables",
        )
    assert "added" in output and "early churn" in output


def test_stream_processes_available_input_files(spark, run, odd_tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_tables}/order_feed.parquet", tmp_path / "inbox")
    options = [
        "--data",
        odd_tables,
        "--output",
        tmp_path / "job",
        "--export",
        tmp_path / "out",
    ]
    run("stream", "daily-totals", tmp_path / "inbox", *options)
    totals_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        totals_df, run_reference_sql("stream_arm_daily_totals", odd_tables)
    )
