"""Tests for hyperdimensional language profile encoding and held-out accuracy."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from liftlab.llm import queries
from liftlab.llm.language_id import LanguageModel, ProfileEncoder
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "open": ["ta", "ko", "mi", "su"],
    "shut": ["att", "okk", "imm", "uss"],
    "cyrillic": ["да", "не", "ли", "бы"],
}


def encode_trigram(encoder, trigram):
    code = sum(
        ord(letter) << 21 * position
        for position, letter in enumerate(reversed(trigram))
    )
    return 1 - 2 * encoder.bind(np.array([code]))[0].astype(int)


def test_profile_is_weighted_sum_of_document_trigram_vectors():
    encoder = ProfileEncoder()
    normalized = " ah é ahahah ".replace(" ", "\0")
    counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    expected = sum(
        math.ceil(count**0.5) * encode_trigram(encoder, trigram)
        for trigram, count in counts.items()
    )
    profiles = encoder.bundle(
        *encoder.gram_weights(pa.array(["x", "Ah, É 7 ahaHAH!", "12", "y"]))
    )
    assert (profiles[1] == expected).all() and not profiles[2].any()


def test_binding_is_multiplicative_and_order_sensitive():
    abc, cba, abd, xyc, xyd = (
        encode_trigram(ProfileEncoder(), g) for g in "abc cba abd xyc xyd".split()
    )
    assert (abc * abd == xyc * xyd).all()
    assert abs((abc * cba).mean()) < 0.1 and abs((abc * abd).mean()) < 0.1


def test_predict_handles_unseen_and_edge_case_texts(spark):
    def make_labeled_rows(seeds):
        return [
            (i, prose(12, i, SYLLABLES[lang]), lang)
            for lang in SYLLABLES
            for i in seeds
        ]

    training_rows = (
        make_labeled_rows(range(20))
        + make_edge_case_rows(9)
        + [(1, None, "mute"), (2, "42", "mute")]
    )
    relabeled_rows = [
        (i, text, "twin")
        for i, text, lang in make_labeled_rows(range(20))
        if lang == "shut"
    ]
    model = LanguageModel.fit(make_documents_df(spark, training_rows + relabeled_rows))
    assert model.languages == ("cyrillic", "open", "shut", "twin")
    predictions = model.predict(
        make_documents_df(
            spark, make_labeled_rows(range(20, 60)) + make_edge_case_rows()
        )
    ).collect()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang in (None, row.lang_pred) and 0 <= row.score <= 1
        assert (
            row.lang_pred in model.languages if has_letter else row[-2:] == ("und", 0)
        )
    assert_extra_columns_preserved(predictions)
    assert model.predict(make_documents_df(spark, [])).isEmpty()


def test_fit_accepts_empty_input_and_enforces_max_languages(spark):
    docs_df = make_documents_df(spark, [(1, "one", "a"), (2, "two", "b")])
    assert (
        LanguageModel.fit(make_documents_df(spark, []))
        .predict(docs_df)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(docs_df, max_languages=1)


def test_report_is_accurate_on_held_out_documents(spark, sample_tables):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in stored(sample_tables, "documents")
    }
    report = queries.language_id(spark, sample_tables).collect()
    expected_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert {row.doc_id: row.held_out for row in report} == expected_held_out
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        > 0.98
    )
