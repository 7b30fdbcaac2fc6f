"""Tests for per-source token budget allocation and proportional interleaving of sources."""

from __future__ import annotations

from collections import Counter

import pytest

from liftlab.llm import queries
from liftlab.llm.mixing import apply_mix, plan_mix
from tests.llm.brute_force import allocate_token_budget, split_words
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
)
from tests.support import assert_same_rows, make_df

SOURCES = ["hot"] * 6 + ["B", "a", "é", "😀", "￿", "", None]
ROWS = [(i, prose(i % 37, i), None, SOURCES[i % len(SOURCES)]) for i in range(900)]


def assign_cyclic_weights(sources):
    sorted_sources = sorted(set(sources), key=lambda name: (name is None, name or ""))
    return {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)}


def assert_near_targets(
    plan, source_by_doc_id, weights, budget_share=1.5, max_epochs=2
):
    source_sizes = Counter()
    sampled_tokens = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source = source_by_doc_id[row.doc_id]
        source_sizes[source] += row.size
        sampled_tokens[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = allocate_token_budget(source_sizes, weights, budget_share, max_epochs)
    for row in plan:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= max_epochs * row.size
        assert abs(sampled_tokens[source] - targets[source]) < max_doc_sizes[source]
    assert sum(sampled_tokens.values()) <= budget_share * sum(source_sizes.values())
    return targets


def test_mix_interleaves_sources_proportionally_and_deterministically(
    spark, many_partitions
):
    plan = plan_mix(make_documents_df(spark, ROWS)).collect()
    targets = assert_near_targets(
        plan, {row[0]: row[3] for row in ROWS}, assign_cyclic_weights(SOURCES)
    )
    samples = sorted((position, row) for row in plan for position in row.positions)
    assert [position for position, _ in samples] == list(range(1, len(samples) + 1))
    cumulative_tokens = Counter()
    virtual_finish_times = []
    for _, row in samples:
        cumulative_tokens[row.source] += row.size
        virtual_finish_times.append(cumulative_tokens[row.source] / targets[row.source])
    assert virtual_finish_times == pytest.approx(sorted(virtual_finish_times))
    rerun_plan = plan_mix(make_documents_df(spark, ROWS[::-1]).repartition(5)).collect()
    assert sorted(rerun_plan) == sorted(plan)


def test_accepts_weights_dataframe_and_fractional_budget(spark):
    weights = Counter({"hot": 1.0, None: 0.5, "a": 9.0})
    weights_df = make_df(spark, list(weights.items()), "source string, weight double")
    plan = plan_mix(
        make_documents_df(spark, ROWS), weights_df, budget_share=0.2, max_epochs=1
    ).collect()
    assert_near_targets(plan, {row[0]: row[3] for row in ROWS}, weights, 0.2, 1)


def test_edge_case_rows_are_sampled_once_per_epoch(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    mix = apply_mix(docs_df, plan_mix(docs_df, budget_share=5)).collect()
    sample_counts = Counter((row.doc_id, row.text) for row in mix)
    assert sample_counts == {
        row: 2 for row in make_edge_case_rows() if split_words(row[1])
    }
    assert_extra_columns_preserved(mix)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    plan_df = plan_mix(make_documents_df(spark, rows)).select(
        "doc_id", "target", "taken"
    )
    assert_same_rows(plan_df, [(doc_id, 0.0, 0) for doc_id, _ in rows])


def test_report_token_counts_are_near_targets(spark, sample_tables):
    docs = stored(sample_tables, "documents")
    report_df = queries.source_mix(spark, sample_tables)
    plan = report_df.collect()
    source_by_doc_id = {doc["doc_id"]: doc["source"] for doc in docs}
    assert {r.doc_id: r.size for r in plan} == {
        d["doc_id"]: len(split_words(d["text"])) for d in docs
    }
    assert_near_targets(
        plan, source_by_doc_id, assign_cyclic_weights(source_by_doc_id.values())
    )
