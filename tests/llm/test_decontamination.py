"""Tests for benchmark decontamination using verbatim and edited copies of synthetic items."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftlab.llm import queries
from liftlab.llm.decontamination import (
    MatchCriteria,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    local_alignment,
)
from tests.llm.brute_force import local_alignment_score
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
    read_stored_texts,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"
TEMPLATE = "which of the following is the best answer to this question"
WORD_ID_LISTS = st.lists(st.integers(0, 3), max_size=25)


@given(WORD_ID_LISTS, WORD_ID_LISTS)
@settings(deadline=None, database=None, max_examples=300)
def test_local_alignment_returns_optimal_score_and_span(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert score == local_alignment_score(item, passage)
    assert score == local_alignment_score(item, passage[start:end])


@pytest.mark.parametrize("criteria", [MatchCriteria(), MatchCriteria(block_bytes=4000)])
def test_detects_edited_copies_regardless_of_frequency(spark, criteria):
    items = [(item_id, f"{TEMPLATE} {prose(40, item_id)}") for item_id in range(20)]
    words = [text.split()[11:] for _, text in items]
    contaminated_texts = [
        items[0][1],
        "“" + ",\n".join(words[1]).upper() + "”",
        " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words[2])),
        " ".join(words[3][:12] + ["so", "to", "say"] + words[3][12:25] + words[3][28:]),
        " ".join(words[4][20:] + words[4][:20]),
        " ".join(words[5][10:24]),
    ]
    clean_texts = [TEMPLATE, " ".join(words[6][:6]), " ".join(sorted(words[7])), ""]
    texts = contaminated_texts + clean_texts + [contaminated_texts[2]] * 300
    rows = [
        (i, f"{prose(30, -i - 1)} {text} {prose(30, i / 2)}")
        for i, text in enumerate(texts)
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA), criteria
    ).collect()
    expected = [(i, i) for i in range(6)] + [(i, 2) for i in range(10, 310)]
    assert sorted((row.doc_id, row.item_id) for row in matches) == expected
    assert [(r.similarity, r.start, r.end) for r in matches if r.doc_id == 0] == [
        (1.0, 30, 81)
    ]


@pytest.mark.parametrize("criteria", [MatchCriteria(), MatchCriteria(block_bytes=4000)])
def test_shared_text_matches_every_item_containing_it(spark, criteria):
    passage = prose(100, "passage")
    prefix = prose(15, "head")
    suffix = prose(15, "tail")
    questions = [(item_id, f"{passage} {prose(10, item_id)}") for item_id in range(12)]
    variants = [(item_id, f"{prefix} {item_id} {suffix}") for item_id in range(12, 60)]
    docs_df = make_documents_df(
        spark, [(1, passage), (2, f"{prefix} other {suffix}"), (3, prose(100, "clean"))]
    )
    items_df = make_df(spark, questions + variants, ITEMS_SCHEMA)
    flagged_rows = flag_contaminated(docs_df, items_df, criteria).collect()
    actual = {row.doc_id: (row.n_items, row.similarity) for row in flagged_rows}
    assert actual == {1: (12, 200 / 220), 2: (48, 59 / 62), 3: (0, 0)}
    assert [
        row.doc_id for row in drop_contaminated(docs_df, items_df, criteria).collect()
    ] == [3]


def test_match_does_not_require_exact_ngram_overlap(spark):
    words = [f"word{i}" for i in range(1, 16)]
    edited_words = [
        "other" if i in (4, 7, 10, 13) else word for i, word in enumerate(words, 1)
    ]
    docs_df = make_documents_df(
        spark, [(1, " ".join(edited_words)), (2, " and ".join(words))]
    )
    matches = find_benchmark_matches(
        docs_df, make_df(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    ).collect()
    assert {row.doc_id: row.score for row in matches} == {1: 18, 2: 16}


@pytest.mark.parametrize("criteria", [MatchCriteria(), MatchCriteria(block_bytes=1000)])
def test_matches_equal_brute_force_pairwise_alignment(spark, criteria):
    rng = random.Random(1)
    items = [prose(rng.randint(5, 90), seed).split() for seed in range(12)]
    items += [rng.choices("abcdef", k=length) for length in (7, 14, 30)]
    # Generate synthetic item excerpts with random word substitutions, deletions and insertions.
    texts = []
    for item in items * 12:
        edit_rate, text = (
            rng.uniform(0, 0.6),
            prose(rng.randint(0, 20), rng.random()).split(),
        )
        for word in item[rng.randint(0, len(item) // 3) :][: rng.randint(13, 40)]:
            text += (
                rng.choice([["x"], [], [word, "x"]])
                if rng.random() < edit_rate
                else [word]
            )
        texts.append(text)
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := local_alignment_score(item, text))
        >= criteria.score_needed(len(item))
    ]
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    matches_df = find_benchmark_matches(
        docs_df,
        make_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA),
        criteria,
    )
    assert (
        sorted((row.doc_id, row.item_id, row.score) for row in matches_df.collect())
        == expected
    )
    assert len(expected) > len(texts) / 3


def test_match_criteria_rejects_min_words_of_one():
    with pytest.raises(ValueError, match="min_words"):
        MatchCriteria(min_words=1)


def test_items_exceeding_one_block_are_not_collected_to_driver(spark, monkeypatch):
    rows = make_edge_case_rows(long_words=2000)
    items = [(item_id, prose(40, item_id)) for item_id in range(20)]
    items += [
        (20, None),
        (21, ""),
        *[(None, prose(60, "shared id"))] * 2,
        (22, prose(40, "long")),
    ]
    docs_df, items = make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    criteria = MatchCriteria(block_bytes=2000)
    monkeypatch.setattr(
        type(items), "toArrow", lambda _: pytest.fail("The items were collected.")
    )
    matches = [
        (row.doc_id, row.item_id)
        for row in find_benchmark_matches(docs_df, items, criteria).collect()
    ]
    assert sorted(matches, key=str) == [(-7, None), (2**62, 22), (None, None)]
    assert find_benchmark_matches(docs_df.limit(0), items, criteria).isEmpty()


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    suffix = rows[-1][1][-300:].partition(" ")[2]
    items = [(1, None), (2, ""), (3, "one"), (None, prose(60, "shared id"))]
    items = make_df(
        spark, [*items, (5, suffix), (4, suffix), (4, suffix)], ITEMS_SCHEMA
    )
    flagged_rows = flag_contaminated(make_documents_df(spark, rows), items).collect()
    contaminated = {
        (row.doc_id, row.n_items, row.item_id)
        for row in flagged_rows
        if row.contaminated
    }
    assert contaminated == {(-7, 1, None), (None, 1, None), (2**62, 2, 4)}
    clean_rows = drop_contaminated(make_documents_df(spark, rows), items).collect()
    assert (len(flagged_rows), len(clean_rows)) == (len(rows), len(rows) - 3)
    assert_extra_columns_preserved(flagged_rows + clean_rows)


def test_handles_empty_documents_or_items(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_df(spark, [(1, TEMPLATE)], ITEMS_SCHEMA)
    ).isEmpty()
    clean_df = drop_contaminated(
        make_documents_df(spark, [(1, TEMPLATE)]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert clean_df.count() == 1


def test_report_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        " ".join(item["text"].split()) for item in stored(sample_tables, "benchmark")
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_stored_texts(sample_tables).items()
    }
    report = queries.benchmark_contamination(spark, sample_tables).collect()
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.contaminated for row in report} == expected
