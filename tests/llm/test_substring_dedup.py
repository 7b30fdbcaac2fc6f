"""Tests for the FM-index and substring deduplication against a brute-force reference."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftlab.llm import queries
from liftlab.llm.fm_index import FMIndex, WaveletTree
from liftlab.llm.statements import REPEATED_PASSAGES_SQL
from liftlab.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import deduplicate_words, split_words
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows

PASSAGES = st.lists(
    st.tuples(st.integers(0, 3), st.lists(st.integers(1, 3), min_size=1, max_size=14)),
    min_size=1,
)


@given(st.lists(st.integers(0, 40), min_size=1, max_size=130))
@settings(deadline=None, database=None)
def test_wavelet_tree_ranks_match_brute_force(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in range(43):
        num_smaller = sum(other < symbol for other in symbols)
        actual = tree.sorted_places(np.full(len(positions), symbol), positions)
        assert actual.tolist() == [
            num_smaller + symbols[:position].count(symbol) for position in positions
        ]


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.5, 100_000) % 4096
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    total_bits = sum(32 * len(level.blocks) for level in WaveletTree(symbols).levels)
    assert total_bits / len(symbols) < -probabilities @ np.log2(probabilities) + 1 < 6


@given(PASSAGES)
@settings(deadline=None, database=None, max_examples=200)
def test_matching_statistics_return_longest_match_in_earlier_documents(passages):
    def longest_match_length(doc_id, suffix):
        earlier_texts = [
            bytes(symbols) for other_id, symbols in passages if other_id < doc_id
        ]
        return sum(
            any(suffix[: end + 1] in text for text in earlier_texts)
            for end in range(len(suffix))
        )

    doc_ids, texts = zip(*passages)
    shard = np.concatenate(texts), np.array(list(map(len, texts))), np.array(doc_ids)
    expected = [
        longest_match_length(doc_id, bytes(text[i:]))
        for doc_id, text in passages
        for i in range(len(text))
    ]
    assert FMIndex(*shard).matching_statistics(*shard).tolist() == expected


@pytest.mark.parametrize("length", [2, 127, 128, 300])
def test_finds_earliest_document_among_many_duplicates(length):
    doc_ids = np.random.default_rng(length).permutation(700)
    shard = (
        np.tile(np.arange(length) + 1, len(doc_ids)),
        np.full(len(doc_ids), length),
        doc_ids,
    )
    expected = np.outer(doc_ids > 0, np.arange(length, 0, -1)).ravel()
    assert np.array_equal(FMIndex(*shard).matching_statistics(*shard), expected)


def assert_matches_brute_force(result_rows, window):
    expected = deduplicate_words(
        [(row.doc_id, row.text) for row in result_rows], window
    )
    for row, expected_words in zip(result_rows, expected):
        words = split_words(row.text)
        removed_indices = {i for start, end in row.removed for i in range(start, end)}
        assert (
            split_words(row.kept_text)
            == expected_words
            == [w for i, w in enumerate(words) if i not in removed_indices]
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))


@pytest.mark.parametrize("window, copies_per_shard", [(13, 256), (13, 4), (3, 30)])
def test_matches_brute_force_with_salting_and_edge_case_rows(
    spark, window, copies_per_shard
):
    rng = random.Random(1)
    shared_words = prose(700, "shared").split()
    rows = make_edge_case_rows(200_000 if copies_per_shard == 256 else 100)
    for doc_id in rng.sample(range(1000), 40):
        start = rng.randrange(300)
        words = [
            *prose(9, doc_id).split(),
            *shared_words[start : start + rng.choice([12, 13, 14, 400])],
        ]
        words += [*rng.choices("ab", k=60), *["again"] * rng.choice([12, 13, 14, 150])]
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words),
            )
        )
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window, copies_per_shard
    ).collect()
    assert len(result_rows) == len(rows) and any(
        row.n_removed > 300 for row in result_rows
    )
    assert_matches_brute_force(result_rows, window)
    assert_extra_columns_preserved(result_rows)


def test_periodic_text_is_deduplicated_only_against_earlier_documents(spark):
    rows = []
    for period in (2, 3, 12, 13, 14, 20):
        phrase = [f"{period}-{i}" for i in range(period)]
        for length in (13, 900, 700):
            rows.append((len(rows), " ".join((phrase * length)[:length])))
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), copies_per_shard=4
    ).collect()
    assert_matches_brute_force(result_rows, 13)
    assert any(100 < row.n_removed < row.n_words - 100 for row in result_rows)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_report_matches_duckdb_reference_query(spark, sample_tables):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
    )
    expected = connection.sql(REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.substring_dedup(spark, sample_tables), expected)
