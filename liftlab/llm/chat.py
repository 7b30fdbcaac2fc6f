"""Format conversations as training examples, with loss masks and attachment placeholders."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from liftlab.llm.chat_parts import ChatTemplate, TurnFormatter, parse_turns, unescape
from liftlab.llm.frames import sanitize_text

SECTION_TURNS = 512
MAX_PIECE_CHARS = 1 << 20

_BATCH_ROWS = 64
_EXAMPLES_SCHEMA = (
    "conv_id long, section long, piece long, text string, "
    "loss_spans array<struct<start long, end long>>, "
    "attachments array<struct<type string, uri string, start long, end long, tokens long>>, "
    "n_turns long, n_tokens long"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_attachments long"
)


def text_to_parts(text_col: str = "text") -> Column:
    """Convert a plain text column to a single-element ``parts`` array."""
    return F.array(
        F.struct(F.lit("text").alias("type"), sanitize_text(text_col).alias("text"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | None = None,
    section_turns: int = SECTION_TURNS,
    piece_chars: int = MAX_PIECE_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as one text per conversation.

    Each part needs only the ``chat_parts.PARTS_SCHEMA`` fields that apply to its type. An example
    contains the ``text``, the ``loss_spans`` to train on and the ``attachments`` (both with offsets
    in code points), ``n_turns``, and ``n_tokens`` after placeholder expansion. Text is tokenized
    with the SentencePiece model in ``tokenizer_file``, or split on whitespace if none is given.

    Long conversations are chunked so that they need not fit in one task. A new ``section`` starts
    every ``section_turns`` turn numbers, and a new ``piece`` starts at the next turn once
    ``piece_chars`` characters are reached. Each piece is a separate output row.

    Turns are sorted by number, nulls last, with ties broken by role and content. Duplicate rows are
    kept as separate turns. A null role, text or parts array is treated as empty, a part without a
    type as text, and a part of unknown type as a generic attachment. Rows with a null id form one
    conversation. A turn is never split, regardless of length, and empty input gives empty output.
    """
    model = Path(tokenizer_file).read_bytes() if tokenizer_file else None
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("long"),
            F.expr(f"turn div {section_turns} AS section"),
            "turn",
            sanitize_text("role").alias("role"),
            "parts",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    )
    format_partition = partial(
        _generate_examples, template=template, model=model, piece_chars=piece_chars
    )
    return _map_partitions(sorted_turns, format_partition, _EXAMPLES_SCHEMA)


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Parse formatted examples and compute digests for verifying each conversation's content.

    ``turns_sha256`` covers the role and content of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so a conversation's examples are streamed through a single task, one at a time.
    """
    sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "piece"
    )
    return _map_partitions(sorted_examples, _generate_digests, _DIGESTS_SCHEMA)


def _map_partitions(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition, streaming small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for record in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        for _, chunk in groupby(
            enumerate(transform(records)), lambda x: x[0] // _BATCH_ROWS
        ):
            yield pa.record_batch(
                list(zip(*map(itemgetter(1), chunk))), schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)


def _make_token_counter(model: bytes | None) -> Callable[[str], int]:
    tokenize = SentencePieceProcessor(model_proto=model).encode if model else str.split
    return lambda text: len(tokenize(text))


def _generate_examples(
    turns: Iterator[dict], template: ChatTemplate, model: bytes | None, piece_chars: int
) -> Iterator[tuple]:
    count_tokens = _make_token_counter(model)
    for key, section in groupby(turns, itemgetter("conv_id", "section")):
        for piece in count():
            formatter = TurnFormatter(template, count_tokens)
            for turn in section:
                formatter.visit_turn(turn["role"], turn["parts"] or ())
                if formatter.n_chars >= piece_chars:
                    break
            if not formatter.n_turns:
                break
            text = "".join(formatter.pieces)
            yield *key, piece, text, formatter.loss_spans, formatter.attachments, formatter.n_turns, formatter.n_tokens


def _generate_digests(examples: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(examples, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
        for example in pieces:
            for role, content in parse_turns(example["text"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in example["loss_spans"]:
                loss_text = unescape(example["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(example["text"])
            n_tokens += example["n_tokens"]
            n_attachments += len(example["attachments"])
        counts = formatted_chars, n_tokens, n_attachments
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *counts
