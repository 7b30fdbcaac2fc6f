"""Tests for exact and fuzzy license notice matching against a brute-force reference."""

from __future__ import annotations

import random
import re

from liftlab.llm import queries
from liftlab.llm.licenses import CORE_NOTICES, LicenseNotice, find_notices
from tests.llm.brute_force import edit_distance
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_stored_texts,
)
from tests.support import assert_same_rows


def test_span_offsets_refer_to_original_text(spark):
    text = "Café 😀 ALL  rihgts\nreserved! See CC_BY-SA; not acc by, cc byé or the MIT licence."
    (row,) = find_notices(make_documents_df(spark, [(1, text)])).collect()
    assert [
        (n.label, n.first_word, n.edits, text[n.start : n.end]) for n in row.notices
    ] == [
        ("reserved", 2, 2, "ALL  rihgts\nreserved"),
        ("cc-by", 6, 0, "CC_BY"),
        ("cc-by-sa", 6, 0, "CC_BY-SA"),
        ("mit", 16, 1, "MIT licence"),
    ]


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(3)
    notice = LicenseNotice("general public license", "gpl", 2)
    rows = []
    for doc_id in range(1500):
        edited = notice.phrase
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(edited) + 1)
            edited = (
                edited[:offset]
                + rng.choice(["", " ", "x", "é"])
                + edited[offset + rng.randrange(2) :]
            )
        rows.append(
            (doc_id, rng.choice(["", "under the "]) + edited + rng.choice(["", " v 3"]))
        )
    for row in find_notices(make_documents_df(spark, rows), [notice]).collect():
        words = row.text.split()
        ngrams = {
            " ".join(words[start : end + 1])
            for end in range(len(words))
            for start in range(end + 1)
        }
        candidates = (
            text for text in ngrams if abs(len(text) - len(notice.phrase)) <= 2
        )
        min_edits = min(
            (edit_distance(text, notice.phrase) for text in candidates), default=3
        )
        assert [match.edits for match in row.notices] == [min_edits] * (
            min_edits <= 2
        ), row.text


def test_handles_edge_case_rows_and_scans_long_text_to_end(spark):
    *rows, (doc_id, long_text) = make_edge_case_rows()
    scanned_rows = find_notices(
        make_documents_df(spark, [*rows, (doc_id, long_text + " cc by cc by")])
    ).collect()
    assert [n.first_word for row in scanned_rows for n in row.notices] == [
        200_000,
        200_002,
    ]
    assert len(scanned_rows) == len(rows) + 1
    assert_extra_columns_preserved(scanned_rows)
    assert find_notices(make_documents_df(spark, [])).isEmpty()


def test_report_counts_exact_matches_of_core_notices(spark, sample_tables):
    expected = []
    for doc_id, text in read_stored_texts(sample_tables).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        label_by_position = {
            i: notice.label
            for notice in CORE_NOTICES
            for i in range(len(words))
            if " ".join(words[i : i + notice.phrase.count(" ") + 1]) == notice.phrase
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (doc_id, len(words), len(label_by_position), *position_bounds, labels)
        )
    report_df = queries.license_scan(spark, sample_tables)
    assert_same_rows(report_df.drop("labels", "score"), expected)
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0
