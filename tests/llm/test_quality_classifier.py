"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from liftlab.llm import queries
from liftlab.llm.attention import GatedAttention
from liftlab.llm.quality_classifier import QualityModel
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def with_spam(doc_id):
    """Return a 12-passage document row. For odd IDs, passage ``doc_id % 12`` is synthetic spam."""
    passages = [prose(64, (doc_id, i)) for i in range(12)]
    if doc_id % 2:
        passages[doc_id % 12] = passages[doc_id % 12].replace(" ", "$$ ")
    return doc_id, " ".join(passages)


def test_log_loss_gradient_matches_finite_difference():
    rng = np.random.default_rng(4)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    shapes = [
        param.shape
        for param in GatedAttention.fit(instances, bag_sizes[:0], labels[:0])
    ]
    model = GatedAttention(*(rng.normal(0, 0.4, shape) for shape in shapes))

    def log_loss(model):
        return -np.log(
            np.abs(1 - labels - model.forward(instances, bag_sizes).scores)
        ).mean()

    for name, gradient in (
        model.gradients(instances, bag_sizes, labels)._asdict().items()
    ):
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = log_loss(
            model._replace(**{name: getattr(model, name) + perturbation})
        ) - log_loss(model)
        assert loss_delta == pytest.approx(np.vdot(gradient, perturbation), rel=1e-3)


def test_attention_locates_spam_passage_using_only_document_labels(spark):
    labels_df = make_df(spark, [(i, 1 - i % 2) for i in range(200)], LABELS_SCHEMA)
    model = QualityModel.fit(
        make_documents_df(spark, list(map(with_spam, range(200)))), labels_df
    )
    for row in model.score(
        make_documents_df(spark, list(map(with_spam, range(200, 240))))
    ).collect():
        assert (row.score < 0.5) == row.doc_id % 2
        if row.doc_id % 2:
            assert (
                max(row.passages, key=lambda p: p.attention).first_word
                == row.doc_id % 12 * 64
            )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    labels = [(-1, 0), (-2, None), (None, 1), (-6, 1), (-6, 0), (5, 1), (-7, 1)]
    model = QualityModel.fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    scored_rows = model.score(docs_df).collect()
    filtered_df = model.keep(docs_df, 0.5)
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert np.ptp([row.score for row in scored_rows if not row.text]) < 1e-9
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        r.score >= 0.5 for r in scored_rows
    )
    assert_extra_columns_preserved(scored_rows)
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_bytes": 100}])
def test_score_is_one_half_when_training_sample_is_empty(spark, bound):
    docs_df = make_documents_df(spark, [with_spam(1)])
    model = QualityModel.fit(docs_df, make_df(spark, [(1, 0)], LABELS_SCHEMA), **bound)
    assert model.score(docs_df).first().score == 0.5


def test_report_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_tables
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(sample_tables, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    report = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_tables).collect()
    }
    assert {doc_id for doc_id in true_labels if report[doc_id].held_out} == held_out_ids
    assert (
        np.mean(
            [report[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )
    docs_df = queries.table(spark, sample_tables, "documents")
    flipped_labels_df = make_df(
        spark,
        [(i, label ^ (i in held_out_ids)) for i, label in true_labels.items()],
        LABELS_SCHEMA,
    )
    for row in (
        queries.train_quality_model(docs_df, flipped_labels_df).score(docs_df).collect()
    ):
        assert row.score == pytest.approx(report[row.doc_id].score)
