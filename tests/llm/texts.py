"""Synthetic text generators, edge-case rows and shared helpers for the corpus tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with the operators' intermediate columns or are awkward to reference.
COLLIDING_COLUMNS = (
    "digest",
    "anchor",
    "count",
    "size",
    "left",
    "point",
    "_",
    "_slice",
    "a.b",
    "odd name",
)

_SYLLABLES = "ba de ki lo mu ne pa ri so tu ven dor".split()


def prose(num_words: int, seed: object, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows(long_words: int = 200_000) -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, blanks, duplicate rows and IDs, and a very long text."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, "one"),
        (-5, "Ünï cödé 😀 \x00 \x1c 汉字 İ"),
        *[(-6, prose(60, "repeated row"))] * 2,
        (-7, prose(60, "repeated row")),
        (-7, prose(60, "shared id")),
        (None, prose(60, "shared id")),
        (None, None),
        (2**62, prose(long_words, "long")),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that operators must pass through unchanged."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(F.lit(n).alias(n) for n in COLLIDING_COLUMNS)
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
