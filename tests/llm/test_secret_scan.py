"""Tests for the linear-chain CRF and the secret scanner. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string
from itertools import product

import numpy as np
import pytest

from liftlab.llm import queries
from liftlab.llm.crf import LinearChainCRF, viterbi
from liftlab.llm.secret_scan import CRF_KIND, SecretScanner
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        make_documents_df(
            spark, make_edge_case_rows(9) + [(i, prose(80, i)) for i in range(50)]
        )
    )


def path_score(scores, transitions, tags):
    padded_tags = [0, *tags, 0]
    return (
        scores[tags, np.arange(len(tags))].sum()
        + transitions[padded_tags[:-1], padded_tags[1:]].sum()
    )


@pytest.mark.parametrize("length", [1, 2, 7, 16, 100, 3000])
def test_viterbi_matches_sequential_recurrence(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=(3, length))
    transitions = 2 * rng.normal(size=(3, 3))
    best_scores = transitions[0] + scores[:, 0]
    for emission_scores in scores.T[1:]:
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + emission_scores
    actual = path_score(scores, transitions, viterbi(scores, transitions))
    assert actual == pytest.approx((best_scores + transitions[:, 0]).max())


def test_crf_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=(3, 5)), rng.normal(size=(3, 3)))
    features = rng.integers(5, size=(2, 6))
    tags = np.array([0, 1, 2, 0, 1, 0])
    boundary_mask = np.arange(6) % 5 == 0

    def nll_loss(model):
        scores = model.scores(features, boundary_mask)[:, 1:-1]
        all_path_scores = [
            path_score(scores, model.transitions, [*t])
            for t in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(all_path_scores) - path_score(
            scores, model.transitions, tags[1:-1]
        )

    perturbations = [1e-6 * rng.normal(size=param.shape) for param in model]
    gradients = model.gradients(
        features[..., None], boundary_mask[:, None], tags[:, None]
    )
    loss_delta = nll_loss(
        LinearChainCRF(*map(np.add, model, perturbations))
    ) - nll_loss(model)
    assert loss_delta == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-3
    )


def test_crf_detects_unseen_secrets_and_ignores_hard_negatives(spark, scanner):
    rng = random.Random(8)

    def random_string(length, alphabet=string.ascii_letters + string.digits):
        return "".join(rng.choices(alphabet, k=length))

    cases = []
    for _ in range(30):
        cases += [
            ("{}", f"ghp_{random_string(36)}"),
            ("curl -H 'Authorization: Bearer {}'", random_string(32)),
            (
                "PWD={}",
                f"{random_string(6, string.ascii_lowercase)}{random_string(3, string.digits)}",
            ),
            ("mysql://admin:{}@localhost/shop", random_string(12)),
            (f"commit {random_string(40, '0123456789abcdef')}", None),
            (
                f"order {random_string(16, string.digits)} from 10.0.0.{random_string(2, string.digits)}",
                None,
            ),
            ("the secret of a good password is its length", None),
            ("call parseHttpResponse, then write to ann42@example.com", None),
        ]
    rows = [
        (i, f"é😀 {prose(200, i)} {template.format(secret)} {prose(20, -i)}")
        for i, (template, secret) in enumerate(cases)
    ]
    detected = {
        (row.doc_id, row.text[start:end])
        for row in scanner.scan(make_documents_df(spark, rows)).collect()
        for kind, start, end in row.secrets
        if kind == CRF_KIND
    }
    expected = {(i, secret) for i, (_, secret) in enumerate(cases) if secret}
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected)), (
        detected ^ expected
    )


def test_regex_spans_use_code_point_offsets_and_redaction_merges_overlaps(
    spark, scanner
):
    access_key, digest = "AKIA" + "X7" * 8, "0a1b" * 5
    text = f"😀 API_KEY\": '{digest}' and {access_key} or AKIA12\nſecret=abcdefghijklm"
    (row,) = scanner.scan(make_documents_df(spark, [(1, text)])).collect()
    regex_matches = [
        (kind, text[start:end]) for kind, start, end in row.secrets if kind != CRF_KIND
    ]
    assert regex_matches == [
        ("assign", digest),
        ("hex", digest),
        ("access", access_key),
    ]
    (row,) = scanner.redact(make_documents_df(spark, [(1, text)])).collect()
    assert row.text.startswith("😀 API_KEY\": '[SECRET]' and [SECRET] or ")


def test_redaction_preserves_edge_case_rows(spark, scanner):
    *rows, (doc_id, long_text) = make_edge_case_rows()
    redacted_df = scanner.redact(
        make_documents_df(spark, [*rows, (doc_id, f"{long_text} {'5e' * 10}")])
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [*rows, (doc_id, f"{long_text} [SECRET]")]
    )
    assert_extra_columns_preserved(redacted_df.collect())
    assert scanner.scan(make_documents_df(spark, [(1, None)])).first().secrets == []
    assert (
        SecretScanner.fit(make_documents_df(spark, []))
        .scan(make_documents_df(spark, []))
        .isEmpty()
    )


def test_report_includes_all_regex_matches(spark, sample_tables):
    key_name_pattern = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ia)(?:{key_name_pattern})["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    texts = read_stored_texts(sample_tables)
    report = queries.secret_scan(spark, sample_tables).collect()
    for row in report:
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        spans = [(kind, *match.span()) for kind, match in matches]
        serialized_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in rules
        )
        crf_spans = {
            f"{CRF_KIND}:{m.start(1)}:{m.end(1)}"
            for kind, m in matches
            if kind == "assign"
        }
        assert set(row.spans.split(",")) - {""} == {*serialized_spans, *crf_spans}
    assert len(report) == len(texts)


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        "😀 Api_Key\" : '0123456789abcdef'": "assign:2:30,hex:14:30",
        f"my_token=AKIA{'X7' * 7}": "assign:3:27,access:9:27",
        "secret=token=abcdef passwd:abcdefghijk": "assign:0:19",
        "secret=token: abcdefghijkl": "",
        None: "",
    }
    make_documents_df(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(report, expected.values(), strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith(CRF_KIND))
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
