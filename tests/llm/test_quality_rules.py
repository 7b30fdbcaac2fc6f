"""Tests for text statistics against brute force and robust estimation with injected outliers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from liftlab.llm import queries
from liftlab.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_outliers,
    evaluate_document_quality,
    compute_text_statistics,
)
from liftlab.llm.robust_covariance import RobustEstimates
from tests.llm.brute_force import text_counts
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
    read_stored_texts,
)
from tests.support import assert_same_rows, make_df


def test_text_statistics_match_brute_force(spark):
    rng, fragments = random.Random(6), [
        "a",
        "b",
        "a b",
        "😀",
        "#|",
        " ",
        " ",
        "\n",
        "\r",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1000)]
    stats_df = compute_text_statistics(
        make_df(spark, list(enumerate(texts)), "id long, text string")
    )
    expected = [(i, *text_counts(text)) for i, text in enumerate(texts)]
    assert_same_rows(stats_df.select("id", *COUNT_COLUMNS), expected)


def test_estimates_are_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = 100 * np.array([[4, 3.8, 0], [3.8, 4, 0.5], [0, 0.5, 2]])
    inliers = rng.multivariate_normal([5, -5, 100], covariance, 4000)
    # Multivariate outliers: each coordinate is in the typical range, but the combination is not.
    outliers = rng.normal([35, -35, 100], 3, (1000, 3))
    rows = [(1, point.tolist()) for point in np.vstack([inliers, outliers])]
    rows += [(2, [7.0, 7.0, 7.0])] * 40 + [(3, [0.0, 0.0, 0.0])] * 5
    points_df = make_df(spark, rows, "cohort long, point array<double>")
    estimates = RobustEstimates.fit(points_df, 3)
    mixed_cohort, constant_cohort = sorted(estimates.table.collect())
    assert mixed_cohort.centre == pytest.approx([5, -5, 100], abs=1.5)
    assert (constant_cohort.centre, constant_cohort.log_determinant) == (
        [7, 7, 7],
        pytest.approx(0),
    )
    precision = np.zeros((3, 3))
    precision[np.triu_indices(3)] = mixed_cohort.precision
    fitted_covariance = np.linalg.inv(precision + np.triu(precision, 1).T)
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance / covariance[0, 0], abs=0.06
    )
    assert estimates.distances(points_df).filter(
        "squared_distance > 36"
    ).count() == len(outliers)


def test_outliers_are_detected_per_cohort(spark):
    def make_uppercase_text(seed):
        return prose(80, seed).upper()

    rows = [(i, prose(80, i), "xx", "books") for i in range(200)]
    rows += [(i, make_uppercase_text(i), "xx", None) for i in range(200, 240)]
    rows += [
        (300, make_uppercase_text(1), "xx", "books"),
        (301, prose(80, 1), "xx", None),
    ]
    rows += [
        (302, make_uppercase_text(2), "xx", "tiny"),
        (303, prose(80, 2), "xx", "tiny"),
    ]
    rows += [
        (304, "buy it now " * 30, "xx", "books"),
        (305, prose(49, 3), "xx", "books"),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows(3000))
    quality_df = evaluate_document_quality(docs_df)
    rejected_ids = [row.doc_id or 0 for row in quality_df.filter("NOT kept").collect()]
    assert sorted(rejected_ids) == [-5, -4, -3, -2, -1, 0, 300, 301, 302, 304, 305]
    retained_rows = drop_outliers(docs_df, quality_df).collect()
    assert len(retained_rows) == docs_df.count() - len(rejected_ids)
    assert_extra_columns_preserved(retained_rows)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()[-1:]], ids=["empty", "one long text"]
)
def test_falls_back_to_base_rules_when_cohort_is_too_small(spark, rows):
    quality_df = evaluate_document_quality(make_documents_df(spark, rows)).select(
        *COUNT_COLUMNS, "distance", "kept"
    )
    expected_counts = [text_counts(text) for _, text in rows]
    assert_same_rows(
        quality_df,
        [(*counts, None, 2 * counts[-1] <= counts[0]) for counts in expected_counts],
    )


def test_report_agrees_with_unseen_quality_labels(spark, sample_tables):
    texts = read_stored_texts(sample_tables)
    report = {
        row.doc_id: row
        for row in queries.quality_outliers(spark, sample_tables).collect()
    }
    assert {i: row[1:6] for i, row in report.items()} == {
        i: text_counts(texts[i]) for i in texts
    }
    labeled_rows = [
        (report[row["doc_id"]], row["quality"])
        for row in stored(sample_tables, "labels")
    ]
    assert (
        np.mean(
            [row.kept == label for row, label in labeled_rows if not row.base_failed]
        )
        > 0.99
    )
