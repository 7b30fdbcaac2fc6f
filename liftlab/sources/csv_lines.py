"""Parse CSV exports delivered as a table of ``file_name``, ``line_no`` and ``raw_line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Comma-delimited, with double quotes escaped by doubling and no whitespace trimming.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the parsed fields, skipping headers and blank lines.

    Empty and missing fields are null, and extra fields are dropped.
    """
    return (
        lines_df.filter(r"line_no > 1 AND raw_line RLIKE r'\S'")
        .withColumn("fields", F.from_csv("raw_line", schema.toDDL(), CSV_DIALECT))
        .select("file_name", "line_no", "fields.*")
    )
