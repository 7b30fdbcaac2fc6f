"""Detect short license notices in text with fuzzy matching.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, any
match contains at least one seed exactly, so a single Aho-Corasick pass finds all candidate
positions. The slower fuzzy matcher of the ``regex`` library runs only at those positions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from liftlab.llm.frames import with_arrow_columns
from liftlab.llm.words import ALPHANUMERIC, to_utf8_bytes


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    phrase: str
    label: str
    max_edits: int = 0


CORE_NOTICES = (
    LicenseNotice("cc by", "cc-by"),
    LicenseNotice("general public license", "gpl", 2),
    LicenseNotice("all rights reserved", "reserved", 2),
)
NOTICES = (
    *CORE_NOTICES,
    LicenseNotice("affero general public license", "agpl", 2),
    LicenseNotice("apache license", "apache", 1),
    LicenseNotice("bsd license", "bsd", 1),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 3),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("attribution noncommercial", "cc-by-nc", 2),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("attribution noderivatives", "cc-by-nd", 2),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("attribution sharealike", "cc-by-sa", 2),
    LicenseNotice("cc0", "cc0"),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("gnu gpl", "gpl"),
    LicenseNotice("lesser general public license", "lgpl", 2),
    LicenseNotice("mit license", "mit", 1),
    LicenseNotice("permission is hereby granted free of charge", "mit", 3),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("released into the public domain", "public-domain", 3),
    LicenseNotice("alle rechte vorbehalten", "reserved", 2),
    LicenseNotice("todos los derechos reservados", "reserved", 2),
    LicenseNotice("tous droits réservés", "reserved", 2),
)

_NOTICES_SCHEMA = (
    "n_words long, notices array<struct<label string, phrase string, first_word long, "
    "start long, end long, edits int, similarity double>>"
)
_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else 32 for byte in range(256)
).lower()


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in each text, ordered by position.

    Words are runs of digits, letters and non-ASCII characters; ASCII case and word separators are
    ignored. A match covers whole words. It contains the notice's ``label`` and ``phrase``, the
    zero-based ``first_word`` index, ``start`` and exclusive ``end`` as code point offsets, the edit
    distance ``edits``, and ``similarity``, which is 1 for an exact match.

    Null and empty texts have no words and no notices. Each row is scanned independently and in
    full, so IDs may be null or duplicated. An empty input gives an empty result.
    """
    if not notices or any(
        not 0 <= n.max_edits < len(_normalize_phrase(n.phrase)) for n in notices
    ):
        raise ValueError(
            "Notices are needed, each longer than the edits that it allows."
        )
    return with_arrow_columns(
        docs, _NOTICES_SCHEMA, partial(_scan, notices=tuple(notices))
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _normalize_phrase(phrase: str) -> str:
    return b" ".join(_tokenize(phrase.encode())).decode()


class _Match(NamedTuple):
    edits: int
    start: int
    end: int


class _NoticeMatcher:
    """Matches one notice in normalized text, where each word has a single space on both sides."""

    def __init__(self, notice: LicenseNotice) -> None:
        self.notice = notice
        self.phrase = _normalize_phrase(notice.phrase)
        self.patterns = [
            regex.compile(f" (?:{regex.escape(self.phrase)}){{e<={edits}}} ")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed and the offset of its last character in the space-padded phrase."""
        num_seeds = self.notice.max_edits + 1
        starts = [
            0,
            *(1 + len(self.phrase) * i // num_seeds for i in range(1, num_seeds)),
        ]
        for start, end in zip(starts, [*starts[1:], len(self.phrase) + 2]):
            yield f" {self.phrase} "[start:end], end - 1

    def matches(self, text: str, positions: set[int]) -> list[_Match]:
        """Return all exact matches near ``positions``, plus the best non-overlapping fuzzy ones."""
        max_edits = self.notice.max_edits
        verified = {
            _Match(edits, hit.start() + 1, hit.end() - 1)
            for pos in positions
            for edits, pattern in enumerate(self.patterns)
            for hit in pattern.finditer(
                text,
                max(pos - max_edits, 0),
                pos + len(self.phrase) + 2 + max_edits,
                overlapped=True,
            )
        }
        selected, covered = [], set()
        for match in sorted(verified):
            if match.edits == 0 or covered.isdisjoint(range(match.start, match.end)):
                selected.append(match)
                covered.update(range(match.start, match.end))
        return selected


def _scan(texts: pa.Array, notices: Sequence[LicenseNotice]) -> tuple[list, list]:
    automaton = ahocorasick.Automaton()
    for matcher in map(_NoticeMatcher, notices):
        for seed, end_offset in matcher.seeds():
            automaton.add_word(seed, [*automaton.get(seed, []), (matcher, end_offset)])
    automaton.make_automaton()

    word_counts, notices_per_text = [], []
    for text in to_utf8_bytes(texts):
        words = _tokenize(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates: dict[_NoticeMatcher, set[int]] = {}
        for end, seed_entries in automaton.iter(normalized):
            for matcher, end_offset in seed_entries:
                candidates.setdefault(matcher, set()).add(end - end_offset)
        matches = [
            (matcher, match)
            for matcher, positions in candidates.items()
            for match in matcher.matches(normalized, positions)
        ]
        word_counts.append(len(words))
        notices_per_text.append(
            _map_to_original_offsets(text.decode(), matches) if matches else []
        )
    return word_counts, notices_per_text


def _map_to_original_offsets(
    text: str, matches: list[tuple[_NoticeMatcher, _Match]]
) -> list[dict]:
    """Map match offsets in the normalized text back to offsets in the original text."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    normalized_starts = list(
        accumulate((end - start + 1 for start, end in spans), initial=1)
    )
    records = [
        {
            "label": matcher.notice.label,
            "phrase": matcher.notice.phrase,
            "first_word": (first_word := bisect_left(normalized_starts, match.start)),
            "start": spans[first_word][0],
            "end": spans[bisect_left(normalized_starts, match.end) - 1][1],
            "edits": match.edits,
            "similarity": 1 - match.edits / len(matcher.phrase),
        }
        for matcher, match in matches
    ]
    return sorted(records, key=lambda record: (record["start"], record["phrase"]))
