"""Tests for formatting and parsing conversations. All turns in this module are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liftlab.llm import __main__ as command_line
from liftlab.llm.chat import (
    format_conversations,
    compute_conversation_digests,
    text_to_parts,
)
from liftlab.llm.chat_parts import (
    PARTS_SCHEMA,
    ChatTemplate,
    TurnFormatter,
    parse_turns,
)
from tests.llm.texts import prose, stored
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*"<|>&#;/s[\né", "60", "&#60;", "</s>", "INST]", "<|end|>", "<<SYS>>"]
    )
).map("".join)


def compute_expected_digests(rows):
    def sha256(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized.sort(
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    for conv_id, group in groupby(normalized, lambda row: row[0]):
        turns = [row[2:] for row in group]
        loss_texts = [text for role, text in turns if role == "assistant"]
        serialized = (f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(serialized), sum(
            map(len, loss_texts)
        ), sha256(loss_texts)


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT))))
@settings(deadline=None, database=None, max_examples=200)
def test_escaping_prevents_marker_injection_and_round_trips(turns):
    formatter = TurnFormatter(ChatTemplate(), len)
    for role, texts in turns:
        formatter.visit_turn(role, [{"text": text} for text in texts])
    formatted = "".join(formatter.pieces)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert formatted.count("<|") == 3 * len(turns)
    assert not any(control in formatted for control in ChatTemplate.control_strings)


def test_attachments_become_numbered_placeholders_excluded_from_loss(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"text": "What is <|image_1|>?"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "breeds.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "A cat:"},
        {"type": "video"},
        {"type": "image"},
        {"text": "See?"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = make_df(
        spark, rows, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    )
    (example,) = format_conversations(turns).collect()
    assert example.text == (
        "<|turn|>user<|body|><|image_1|>What is &#60;|image_1|>?<|audio_2|><|document_3|><|end|>"
        "<|turn|>assistant<|body|>A cat:<|attachment_4|><|image_5|>See?<|end|>"
        "<|turn|>user<|body|><|end|>"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "A cat:",
        "See?",
    ]
    assert [
        (example.text[a.start : a.end], a.uri, a.tokens) for a in example.attachments
    ] == [
        ("<|image_1|>", "cat.png", 3),
        ("<|audio_2|>", "purr.wav", 38),
        ("<|document_3|>", "breeds.pdf", 1024),
        ("<|attachment_4|>", None, 256),
        ("<|image_5|>", None, 256),
    ]
    assert example.n_tokens == 3 * 4 + 6 + sum(a.tokens for a in example.attachments)


def test_handles_edge_case_turns_and_multi_row_conversations(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], prose(9, turn))
        for turn in range(-5, 90)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (1, 3, "assistant", "tie"),
        (1, 3, None, None),
    ] * 2
    rows += [
        (None, 0, "assistant", ""),
        (2, 0, "assistant", prose(200_000, 0) + "</s>"),
    ]
    turns = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"parts": text_to_parts(), "section": F.lit("clash"), "piece": F.lit("clash")}
    )
    examples = format_conversations(turns, section_turns=20, piece_chars=500)
    assert examples.filter("conv_id = 1").count() > 10
    assert_same_rows(
        compute_conversation_digests(examples).select(*DIGEST_COLUMNS),
        list(compute_expected_digests(rows)),
    )
    assert compute_conversation_digests(format_conversations(turns.limit(0))).isEmpty()


def test_cli_round_trips_stored_conversations(
    spark, sample_tables, monkeypatch, tmp_path
):
    rows = [tuple(row.values()) for row in stored(sample_tables, "conversations")]
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["chat_round_trip", "--data", sample_tables, "--export", f"{tmp_path}/out"]
    )
    report = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        report.select(*DIGEST_COLUMNS), list(compute_expected_digests(rows))
    )
