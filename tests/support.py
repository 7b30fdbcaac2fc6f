"""Test helpers for building small DataFrames and comparing results with expected rows."""

from __future__ import annotations

import csv
import gzip
import io
import math
import tarfile
from collections.abc import Iterator, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftlab.plans.marketplace import TABLE_SCHEMAS
from liftlab.plans.sql import statement
from liftlab.schemas import COUPON_ASSIGNMENT


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(statement(name)).to_arrow_table()


def _sort_key(row: tuple) -> list:
    values = [
        float(f"{value:.5g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is None, 0 if value is None else value) for value in values]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert sorted(actual.columns) == sorted(expected.schema.names)
        expected = to_sorted_tuples(expected.select(actual.columns))
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    if mismatches or len(actual_rows) != len(expected_rows):
        raise AssertionError(
            f"{len(actual_rows)} rows of {actual.columns} where {len(expected_rows)} are expected; "
            f"{len(mismatches)} differ, first (found, expected): {mismatches[:2]}"
        )


def iter_archive_members(data_dir: str) -> Iterator[tuple[str, list | None]]:
    """Yield each archive's name with its (member, CSV records) pairs, or None if truncated."""
    for archive in pq.read_table(f"{data_dir}/assignment_archives.parquet").to_pylist():
        try:
            tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(archive["content"])))
        except EOFError:
            yield archive["file_name"], None
            continue
        texts = [
            tar.extractfile(m).read().decode("latin-1") if m.isreg() else ""
            for m in tar
        ]
        records = [list(csv.DictReader(io.StringIO(text))) for text in texts]
        yield archive["file_name"], list(zip(tar.getmembers(), records))


def read_archived_assignments(data_dir: str) -> list[tuple]:
    """Return the distinct assignment rows from the readable archives in ``data_dir``."""
    rows = {
        tuple(record.get(name) or None for name in COUPON_ASSIGNMENT.names)
        for _, members in iter_archive_members(data_dir)
        for _, records in members or ()
        for record in records
    }
    return list(rows)
