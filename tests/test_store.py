"""Tests for VersionedTable: versioning, upserts, compaction and incomplete writes."""

from __future__ import annotations

import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from liftlab.sources import store
from liftlab.sources.store import VersionedTable
from tests.support import assert_same_rows, make_df

SCHEMA = "k string, v int"


def test_keyed_table_matches_dict_model_across_commits_and_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["k"], max_parts=2)
    rng = random.Random(3)
    keys = [None, "", "a", "b", "c"]
    model = {f"bulk {rng.random()}": [n] for n in range(1500)} | dict.fromkeys(
        keys, [0]
    )
    table.replace(
        make_df(spark, [(k, vs[0]) for k, vs in model.items()], SCHEMA).coalesce(1)
    )
    snapshots = {}
    for version in range(1, 7):
        key_a, key_b, deleted_key = rng.sample(keys, 3)
        updates = make_df(
            spark, [(key_a, version), (key_b, version), (key_b, -version)], SCHEMA
        )
        table.commit(
            updates.coalesce(1),
            cleared=make_df(spark, [(deleted_key,), (key_a,)], "k string"),
        )
        model |= {key_a: [version], key_b: [version, -version], deleted_key: []}
        snapshots[version] = [(k, v) for k, values in model.items() for v in values]
    reopened = VersionedTable(spark, str(tmp_path), key=["k"])
    assert [folder.rpartition("/v")[2][:19] for folder in reopened.folders()] == [
        "000000000-000000000",
        "000000001-000000006",
    ]
    for version, expected in snapshots.items():
        assert_same_rows(reopened.read(version), expected)
    assert not set(reopened.superseded_folders(keep_from=6)) & set(reopened.folders())


def test_table_without_key_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), max_parts=2)
    for _ in range(4):
        table.commit(make_df(spark, [("a", 1)], SCHEMA))
    assert len(table.folders()) <= 2
    assert_same_rows(table.read(), [("a", 1)] * 4)


def test_commit_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(make_df(spark, [("first", 1)], SCHEMA), version=5)
    table.commit(make_df(spark, [("again", 1)], SCHEMA), version=5)
    assert_same_rows(table.read(), [("first", 1)])
    with pytest.raises(FileNotFoundError):
        table.read(as_of=4)


def test_read_ignores_files_from_incomplete_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [("kept", 1)], SCHEMA))
    writer_without_marker = make_df(spark, [("partial", 2)], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/v000000000-000000001-stopped")
    assert_same_rows(table.read(), [("kept", 1)])
    assert table.replace(make_df(spark, [("redone", 3)], SCHEMA)) == 1
    assert_same_rows(table.read(), [("redone", 3)])


def test_prefiltered_lookup_returns_exactly_the_requested_keys(
    spark, tmp_path, screened_lookups
):
    df = spark.range(5000).selectExpr("nullif(string(id), '0') AS k", "id AS v")
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    table.replace(df)
    table.commit(df.filter("v < 500").withColumn("v", F.expr("-v")))
    lookup_df = df.filter("v % 7 = 0")
    assert_same_rows(
        table.read(keys=lookup_df),
        lookup_df.withColumn("v", F.expr("if(v < 500, -v, v)")),
    )


def test_lookup_reads_full_rows_only_from_matching_files(
    spark, tmp_path, screened_lookups
):
    table = VersionedTable(spark, str(tmp_path), key=["id"])
    table.replace(spark.range(400, numPartitions=4).withColumn("items", F.lit("wide")))

    def get_scan_stats(*ids):
        matches = table.history(0, make_df(spark, [(id_,) for id_ in ids], "id long"))
        assert len(matches.collect()) == sum(id_ < 400 for id_ in ids)
        plan = matches._jdf.queryExecution().optimizedPlan().toString()
        return len(set(re.findall(r"part-\d+", plan))), "parquet" in plan

    assert get_scan_stats(500, 600) == (0, False)
    assert get_scan_stats(7, 8, 399, 500) == (2, True)


def test_batch_caches_file_listing_and_reads_its_own_writes(
    spark, tmp_path, monkeypatch
):
    listing_spy = Mock(wraps=store.matching_paths)
    monkeypatch.setattr(store, "matching_paths", listing_spy)
    with store.listed_once():
        for _ in range(2):
            VersionedTable(spark, str(tmp_path)).commit(
                make_df(spark, [("a", 1)], SCHEMA)
            )
        assert VersionedTable(spark, str(tmp_path)).read().count() == 2
    assert listing_spy.call_count == 1
