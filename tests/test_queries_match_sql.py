"""Tests that each query expressible in SQL matches its unoptimized reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from liftlab.plans.catalog import QUERIES
from liftlab.plans.sql import has_sql_file
from tests.support import assert_same_rows, make_df, run_reference_sql

# Spark session config overrides to use when querying each dataset fixture.
SPARK_CONF_BY_FIXTURE = {
    "sample_tables": {},
    "odd_tables": {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    "uniform_tables": {},
    "empty_tables": {},
}


def compare(spark, name, folder, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_same_rows(QUERIES[name](session, folder), run_reference_sql(name, folder))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""
    selected = [item for item in request.session.items if item.function is test_query]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in selected:
        name = item.callspec.params["name"]
        tables = item.callspec.params["tables"]
        folder = request.getfixturevalue(tables)
        futures[name, tables] = pool.submit(
            compare, spark, name, folder, SPARK_CONF_BY_FIXTURE[tables]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONF_BY_FIXTURE)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_file(name)])
def test_query(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "other",
    [[], [("a", 1.0)] * 2, [("a", 1.00001)], [("a", None)], [("A", 1.0)], [("a",)]],
)
def test_assert_same_rows_detects_mismatches(spark, other):
    with pytest.raises(AssertionError):
        assert_same_rows(make_df(spark, [("a", 1.0)], "k string, v double"), other)
