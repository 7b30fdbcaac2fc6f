"""Detect and redact credentials using a conditional random field (CRF) and three regex patterns.

Tokens are runs of letters and digits. The CRF assigns each token a BIO tag (begin, inside, outside)
based on its shape, the surrounding separators and keywords, and the file type. It detects
unlabelled keys and short passwords, which the regex patterns cannot.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.arrays import lengths_to_offsets, find_run_bounds
from liftlab.llm.crf import LinearChainCRF
from liftlab.llm.frames import bounded_sample, sanitize_text, with_arrow_columns
from liftlab.llm.secret_examples import generate_labelled_files
from liftlab.llm.words import ALPHANUMERIC, TokenizedTexts

PROSE_SAMPLES = 1_000
TRAINING_FILES = 6_000
REDACTED = "[SECRET]"
CRF_KIND = "crf"


class SecretPattern(NamedTuple):
    """A regex whose single capture group is a secret if at least ``min_length`` characters long."""

    kind: str
    expression: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 18),
    SecretPattern("hex", "([0-9a-f]{16,})", 16),
)

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_PROSE_CHARACTERS = 400
# Context keywords for classifying neighbouring tokens. Each group shares one feature value.
_KEYWORD_GROUPS = (
    "password passwd pwd passphrase",
    "secret token apikey credential",
    "key",
    "api access auth client private db",
    "bearer basic",
    "ghp glpat sk live xoxb",
    "postgres mysql https",
    "commit sha1 sha256 md5 checksum digest etag hash id uuid revision",
    "version order name host path url user",
    "none null true required os getpass self",
    "is",
)
# Byte classes for tokens and for separators. Each class maps to one bit of a bitmask.
_ALPHANUMERIC_CLASSES = (rb"[a-f]", rb"[g-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xff]")
_SEPARATOR_CLASSES = (
    rb"[ \t]",
    rb"[\n\r]",
    rb"[\"'`]",
    rb"[=:>]",
    rb"[-_+/]",
    rb"[.]",
    rb"@",
    rb".",
)
_DIGIT, _NEW_LINE, _ASSIGNS = 8, 2, 8
_CLASS_BITS = bytes(
    next(
        1 << bit
        for bit, pattern in enumerate(
            _ALPHANUMERIC_CLASSES if ALPHANUMERIC[byte] else _SEPARATOR_CLASSES
        )
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_CASE_OR_DIGIT = bytes(
    bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)
)
_LENGTH_BUCKETS = np.digitize(np.arange(41), [3, 6, 8, 12, 16, 24, 40])
_TRANSITION_BUCKETS = np.digitize(np.arange(21), [1, 2, 3, 5, 8, 13, 20])
_FEATURE_KINDS, _FEATURE_VALUES = 11, 256


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """A fitted scanner. Rows are scanned in full and independently, so ids may be null or repeat."""

    tagger: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        prose_samples: int = PROSE_SAMPLES,
        files: int = TRAINING_FILES,
    ) -> SecretScanner:
        """Train on ``files`` synthetic examples using excerpts of up to ``prose_samples`` documents.

        The excerpts provide negative examples from the corpus. With an empty DataFrame, the
        tagger is trained on only a small amount of English prose.
        """
        excerpts = docs.select(
            "doc_id", sanitize_text().substr(1, _PROSE_CHARACTERS).alias("text")
        )
        prose = [
            _redact_secrets(
                text,
                sorted(_find_pattern_secrets(text), key=lambda secret: secret.start),
                "",
            )
            for _, text in bounded_sample(excerpts, prose_samples)
        ]
        texts, secrets = zip(*generate_labelled_files(prose, files))
        sequence = _TokenSequence.of(pa.array(texts))
        tags = np.full(len(sequence.breaks), _OUTSIDE)
        for text_start, spans in zip(sequence.tokens.text_starts, secrets):
            for span in spans:
                first, end = np.searchsorted(sequence.tokens.starts, text_start + span)
                tags[sequence.places[first:end]] = _INSIDE
                tags[sequence.places[first]] = _BEGIN
        shape = 3, _FEATURE_KINDS * _FEATURE_VALUES
        return cls(LinearChainCRF.fit(sequence.features, sequence.breaks, tags, shape))

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

        Secrets are sorted by start, then in ``SECRET_PATTERNS`` order with CRF matches last.
        Secrets of different kinds may overlap. Null and empty texts have no secrets, and empty
        input returns an empty result. For an assignment, the span covers only the value unless
        ``whole_matches`` is set, in which case it starts at the preceding key name.
        """
        schema = "secrets array<struct<kind string, start long, end long>>"
        return with_arrow_columns(
            docs, schema, lambda texts: [self._secrets(texts, whole_matches)]
        )

    def redact(self, docs: DataFrame, replacement: str = REDACTED) -> DataFrame:
        """Replace every secret that ``scan`` detects in ``text``, merging overlapping spans.

        Null texts remain null.
        """

        def redact_batch(texts: pa.Array, null_mask: pa.Array) -> list[pa.Array]:
            pairs = zip(texts.to_pylist(), self._secrets(texts))
            redacted = [
                _redact_secrets(text, secrets, replacement) for text, secrets in pairs
            ]
            return [pa.array(redacted, pa.string(), mask=null_mask)]

        return with_arrow_columns(
            docs, "text string", redact_batch, F.col("text").isNull()
        )

    def _secrets(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> list[list[Secret]]:
        secrets_by_row: list[list[Secret]] = [[] for _ in range(len(texts))]
        any_pattern = "|".join(pattern.expression for pattern in SECRET_PATTERNS)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, any_pattern)
        ).to_pylist():
            secrets_by_row[row].extend(
                _find_pattern_secrets(texts[row].as_py(), whole_matches)
            )
        sequence = _TokenSequence.of(texts)
        tags = self.tagger.decode(sequence.features, sequence.breaks)[sequence.places]
        for row, secret in _extract_tagged_spans(sequence.tokens, tags):
            secrets_by_row[row].append(secret)
        return [
            sorted(secrets, key=lambda secret: secret.start)
            for secrets in secrets_by_row
        ]


def _find_pattern_secrets(text: str, whole_matches: bool = False) -> Iterator[Secret]:
    for kind, expression, min_length in SECRET_PATTERNS:
        for match in re.finditer(expression, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield Secret(kind, *match.span(0 if whole_matches else 1))


def _redact_secrets(text: str, secrets: list[Secret], replacement: str) -> str:
    segments, cursor = [], 0
    for _, start, end in secrets:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])


def _extract_tagged_spans(
    tokens: TokenizedTexts, tags: np.ndarray
) -> Iterator[tuple[int, Secret]]:
    """Yield ``(row, secret)`` for each tagged span, converting byte offsets to code points."""
    tagged_idx = np.flatnonzero(tags)
    rows = np.searchsorted(tokens.bounds, tagged_idx, "right") - 1
    first, last = find_run_bounds(
        rows,
        tagged_idx - np.arange(len(tagged_idx)),
        np.cumsum(tags[tagged_idx] == _BEGIN),
    )
    byte_offset = char_offset = 0
    for row, start, end in zip(
        rows[first], tokens.starts[tagged_idx[first]], tokens.ends[tagged_idx[last]]
    ):
        if byte_offset < tokens.text_starts[row]:
            byte_offset = tokens.text_starts[row]
            char_offset = 0
        char_start = char_offset + len(tokens.data[byte_offset:start].decode())
        byte_offset = end
        char_offset = char_start + len(tokens.data[start:end].decode())
        yield row, Secret(CRF_KIND, char_start, char_offset)


@dataclass(frozen=True)
class _TokenSequence:
    """A batch of tokenized texts concatenated into one CRF input sequence.

    ``places`` holds each token's position in the sequence, and ``breaks`` marks the two padding
    positions before and after each text.
    """

    tokens: TokenizedTexts
    places: np.ndarray
    breaks: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenSequence:
        tokens = TokenizedTexts.of(texts, ALPHANUMERIC)
        rows = np.repeat(np.arange(len(texts)), tokens.counts)
        positions = np.arange(len(rows)) + 2 * rows + 2
        length = len(rows) + 2 * len(texts) + 2

        def pad(values: np.ndarray | int, fill_value: int = 0) -> np.ndarray:
            padded = np.full(length, fill_value, np.uint8)
            padded[positions] = values
            return padded

        boundaries = np.column_stack([tokens.starts, tokens.ends]).ravel()
        class_bits = np.frombuffer(tokens.data.translate(_CLASS_BITS), np.uint8)
        token_bits, separator_bits = (
            np.bitwise_or.reduceat(class_bits, boundaries).reshape(-1, 2).T
        )
        separator_bits[tokens.bounds[1:][tokens.counts > 0] - 1] = _NEW_LINE
        length_buckets = _LENGTH_BUCKETS.take(tokens.ends - tokens.starts, mode="clip")
        transition_buckets = _TRANSITION_BUCKETS.take(
            _count_class_transitions(tokens), mode="clip"
        )

        shape = pad(token_bits + 32 * length_buckets)
        randomness = pad(transition_buckets + (token_bits & _DIGIT))
        keyword_group = pad(_keyword_group_ids(tokens))
        next_separator = pad(separator_bits, _NEW_LINE)
        prev_separator = np.roll(next_separator, 1)
        file_type = pad(_file_type_flags(tokens, token_bits, separator_bits)[rows])
        features = np.array(
            [
                shape,
                np.roll(shape, 1),
                np.roll(shape, -1),
                randomness,
                randomness + 16 * file_type,
                prev_separator,
                next_separator,
                keyword_group,
                np.roll(keyword_group, 1) + 2 * (prev_separator & _ASSIGNS),
                np.roll(keyword_group, 2),
                np.roll(keyword_group, -1),
            ],
            np.intp,
        )
        features += _FEATURE_VALUES * np.arange(_FEATURE_KINDS)[:, None]
        return cls(tokens, positions, pad(0, 1).view(bool), features)


def _count_class_transitions(tokens: TokenizedTexts) -> np.ndarray:
    """Count the transitions between lowercase, uppercase and digits within each token."""
    char_classes = np.frombuffer(tokens.data.translate(_CASE_OR_DIGIT), np.uint8)
    cumulative_counts = np.cumsum(char_classes[1:] != char_classes[:-1], dtype=np.int32)
    return cumulative_counts[tokens.ends - 2] - cumulative_counts[tokens.starts - 1]


def _keyword_group_ids(tokens: TokenizedTexts) -> np.ndarray:
    """Return each token's 1-based keyword group id, or 0 if it is not a keyword."""
    keywords = TokenizedTexts.of(pa.array(_KEYWORD_GROUPS))
    group_ids = np.append(
        np.repeat(np.arange(len(_KEYWORD_GROUPS)) + 1, keywords.counts), 0
    )
    keyword_idx = pc.index_in(tokens.lower().hashes(), pa.array(keywords.hashes()))
    return group_ids[keyword_idx.fill_null(-1).to_numpy()]


def _file_type_flags(
    tokens: TokenizedTexts, token_bits: np.ndarray, separator_bits: np.ndarray
) -> np.ndarray:
    """Return a 3-bit mask per text, flagging a high density of assignments, newlines and digits."""
    indicators = (
        separator_bits & _ASSIGNS,
        separator_bits & _NEW_LINE,
        token_bits & _DIGIT,
    )
    return sum(
        (
            np.diff(lengths_to_offsets(indicator != 0)[tokens.bounds])
            > 0.15 * tokens.counts
        )
        << bit
        for bit, indicator in enumerate(indicators)
    )
