"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftlab.llm.arrays import slices_by_cost
from liftlab.session import materialize

CHUNK_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 256
_SAMPLE_HASH_RANGE = 1 << 52
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def with_arrow_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute(texts, *extra_cols)`` on Arrow arrays.

    ``compute`` receives whole texts in chunks of about ``chunk_bytes``. Its working memory is thus
    bounded by the longest document, regardless of Spark's batch and partition sizes.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch.field(0)).to_numpy() + _ROW_OVERHEAD_BYTES
            for chunk in slices_by_cost(sizes, chunk_bytes):
                columns = compute(*batch[chunk].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    udf_result = F.arrow_udf(compute_in_chunks, output_schema)(
        F.struct(sanitize_text(), *extra_cols)
    )
    # Wrap the UDF in a generator so that filtering on its output does not evaluate it twice.
    with_result = docs.withColumn(
        tmp_col := unused_column_name(docs), F.explode(F.array(udf_result))
    )
    return with_result.withColumns(
        {name: F.col(tmp_col)[name] for name in output_schema.names}
    ).drop(tmp_col)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def row_key_columns() -> dict[str, Column]:
    """Return join keys that link results to rows without carrying the text.

    Including the text hash keeps the join correct when IDs are null or duplicated.
    """
    return {"doc_id": F.col("doc_id"), "digest": F.xxhash64("text")}


def join_results(
    docs: DataFrame, results: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs``, which may have any schema, and add their non-key columns.

    ``on`` maps the join keys of ``results`` to expressions over ``docs``. The join is null-safe
    and is structured so that Spark can split skewed keys.
    """
    key_col, result_col = (
        unused_column_name(docs) + suffix for suffix in ("key", "result")
    )
    # Compute keys before the join to avoid shuffling text that is only needed to derive a key.
    keyed = docs.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in on.items()))
    )
    packed = results.select(F.struct("*").alias(result_col)).hint("rebalance")
    join_condition = [
        F.col(key_col)[name].eqNullSafe(F.col(result_col)[name]) for name in on
    ]
    value_cols = {
        name: F.col(result_col)[name] for name in results.columns if name not in on
    }
    return (
        keyed.join(packed, join_condition, how)
        .withColumns(value_cols)
        .drop(key_col, result_col)
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and immediately delete its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(df: DataFrame, limit: int) -> list[Row]:
    """Collect a deterministic sample of at most ``limit`` rows, selected by row hash."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    # Without this prefilter, every task would return its own top ``limit`` rows.
    prefilter = row_hash < _SAMPLE_HASH_RANGE * min(
        1.0, (2 * limit + 100) / max(df.count(), 1)
    )
    return df.filter(prefilter).orderBy(row_hash).take(limit)
