"""End-to-end tests that the final mix reflects every pipeline stage. The test credential is fake."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
)


@pytest.fixture
def mix_of(spark, sample_tables, tmp_path):
    def run_pipeline(rows):
        for table_name in ("labels", "benchmark"):
            shutil.copy(f"{sample_tables}/{table_name}.parquet", tmp_path)
        docs_df = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        mix_df = corpus_pipeline.run(spark, str(tmp_path))
        assert mix_df.dtypes == [*docs_df.dtypes, ("position", "bigint")]
        return mix_df.collect()

    return run_pipeline


def test_pipeline_filters_and_redacts_injected_documents(sample_tables, mix_of):
    benchmark_text = stored(sample_tables, "benchmark")[0]["text"]
    secret = "3fa9" * 10
    injected_texts = {
        "clean": prose(300, "clean"),
        "junk": prose(300, "junk").replace(" ", "$$$ "),
        "copy": prose(300, "clean").capitalize() + "\n",
        "leak": f"{prose(150, 1)} {benchmark_text} {prose(150, 2)}",
        "secret": f'{prose(150, 3)} token = "{secret}" {prose(150, 4)}',
    }
    # Give each injected document its own source, small enough to be sampled in full.
    rows = [
        (10**6 + i, text, "xx", source)
        for i, (source, text) in enumerate(injected_texts.items())
    ]
    rows += [tuple(doc.values())[:4] for doc in stored(sample_tables, "documents")]
    mix = mix_of(rows + make_edge_case_rows())
    assert {row.source: row.text for row in mix if row.source in injected_texts} == {
        "clean": injected_texts["clean"],
        "secret": injected_texts["secret"].replace(secret, "[SECRET]"),
    }
    assert sorted(row.position for row in mix) == list(range(1, len(mix) + 1))
    assert all(row.n_chars == len(row.text) for row in mix)
    assert_extra_columns_preserved(mix)


def test_empty_corpus_returns_empty_mix(mix_of):
    assert mix_of([]) == []
