"""Schema validation and field profiling for orders delivered as JSON Lines.

Both take ``lines_df``, a batch or streaming DataFrame with ``file_name`` and ``raw_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlab.functions.json_text import field_types, parse_object
from liftlab.schemas import ORDER, string_schema
from liftlab.session import materialize

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

CLASSIFIED_LINES_SCHEMA = StructType(
    [*string_schema("file_name", "status", "raw_line", "reason"), *ORDER]
)

_AMOUNT_COLUMN = "order_total_amount"


def classify_order_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``status``, with order columns if accepted and raw text if rejected.

    Blank lines are skipped. A line is accepted if it is a single JSON object and its amount is a
    number, null or absent. For rejected lines, ``reason`` records which of the two checks failed.
    """
    # Parse the amount as a variant to keep its JSON type, so that quoted numbers are rejected.
    fields_ddl = ", ".join(
        f"{n}: {'variant' if n == _AMOUNT_COLUMN else 'string'}" for n in ORDER.names
    )
    string_cols = [name for name in ORDER.names if name != _AMOUNT_COLUMN]
    classified_df = (
        lines_df.withColumn(
            "parsed", parse_object("raw_line", fields_ddl, verbatim=string_cols)
        )
        .selectExpr(
            "*",
            r"raw_line RLIKE r'^\s*\z' AS is_blank",
            f"""CASE
                  WHEN parsed IS NULL THEN 'not one JSON object'
                  WHEN to_json(parsed.{_AMOUNT_COLUMN}) NOT RLIKE '^(-?[0-9]|null)'
                    THEN 'amount is not a number'
                END AS fault""",
        )
        .selectExpr(
            "file_name",
            f"""CASE WHEN is_blank THEN '{SKIPPED}' WHEN fault IS NULL THEN '{ACCEPTED}'
                     ELSE '{REJECTED}' END AS status""",
            *(
                f"if(fault IS NULL, parsed.{name}, NULL) AS {name}"
                for name in ORDER.names
            ),
            "if(is_blank OR fault IS NULL, NULL, raw_line) AS raw_line",
            "if(is_blank, NULL, fault) AS reason",
        )
    )
    return classified_df.withColumn(
        _AMOUNT_COLUMN, F.expr(f"try_cast({_AMOUNT_COLUMN} AS double)")
    )


def select_accepted_orders(classified_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the order columns for the accepted lines."""
    return classified_df.filter(f"status = '{ACCEPTED}'").select(
        "file_name", *ORDER.names
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``raw_line`` and ``reason`` for the rejected lines."""
    return classified_df.filter(f"status = '{REJECTED}'").select(
        "file_name", "raw_line", "reason"
    )


def summarize_ingest_by_file(classified_df: DataFrame) -> DataFrame:
    """Count each file's lines by status and sum the amounts of its accepted orders."""
    return classified_df.groupBy("file_name").agg(
        F.expr("count(*) AS line_count"),
        *(
            F.expr(f"count_if(status = '{s}') AS {s}")
            for s in (ACCEPTED, REJECTED, SKIPPED)
        ),
        F.expr(
            f"count_if(status = '{ACCEPTED}' AND customer_id IS NULL) AS without_customer"
        ),
        F.expr(f"coalesce(sum({_AMOUNT_COLUMN}), 0) AS amount"),
    )


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Profile the names, types and frequencies of the JSON objects' top-level fields."""
    # Prepend a null sentinel to each object's fields to count the objects in the same pass.
    entries = F.array_prepend(field_types("raw_line"), F.lit(None))
    counts_df = materialize(
        lines_df.select("file_name", F.inline(entries))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.countDistinct("file_name").alias("file_count"),
        )
    )
    object_count = counts_df.filter("field_name IS NULL").select("line_count").scalar()
    has_mixed_types = F.expr(
        "count_if(json_type != 'null') OVER (PARTITION BY field_name) > 1"
    )
    return counts_df.filter("field_name IS NOT NULL").withColumns(
        {
            "share": F.try_divide("line_count", object_count),
            "mixed_types": has_mixed_types,
        }
    )
