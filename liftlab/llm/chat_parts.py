"""Schema for the typed parts of a chat turn, and the chat template for formatting and parsing."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

PARTS_SCHEMA = (
    "array<struct<type string, text string, uri string, width int, height int, seconds double, "
    "pages int>>"
)
PART_TYPES = ("text", "image", "audio", "document")
TURN_START = "<|turn|>"
TURN_BODY = "<|body|>"
TURN_END = "<|end|>"

_ESCAPE_PATTERN = re.compile(r"&#(\d+);")
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, TURN_BODY, TURN_END))), re.DOTALL
)


@dataclass(frozen=True)
class ChatTemplate:
    """Configures the roles to train on, the control strings to escape, and attachment token counts.

    A turn is formatted as ``<|turn|>role<|body|>content<|end|>``. Images use one token per square
    patch, audio is counted per second, and documents per page. An attachment of unknown size uses
    ``default_tokens``.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    control_strings: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 512
    default_tokens: int = 256

    def escape(self, text: str) -> str:
        """Encode the first character of each marker, control string or escape as ``&#<code>;``."""
        reserved_pattern = "|".join(map(re.escape, ("<|", "&#", *self.control_strings)))
        if not re.search(reserved_pattern, text):
            return text
        return re.sub(
            f"(?s)(?={reserved_pattern}).", lambda match: f"&#{ord(match[0])};", text
        )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each formatted turn; attachments remain as placeholders."""
    return (
        (unescape(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(formatted)
    )


class Attachment(NamedTuple):
    type: str
    uri: str | None
    start: int
    end: int
    tokens: int


class TurnFormatter:
    """Visitor that renders the parts of one example's turns, in order, as a single text."""

    def __init__(
        self, template: ChatTemplate, count_tokens: Callable[[str], int]
    ) -> None:
        self.template = template
        self.count_tokens = count_tokens
        self.pieces: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self.n_turns = self.n_tokens = self.n_chars = 0
        self.learned = False

    def visit_turn(self, role: str, parts: Iterable[Mapping | None]) -> None:
        self.n_turns += 1
        self.learned = role in self.template.loss_roles
        self._write(TURN_START, 1)
        self._write_text(role)
        self._write(TURN_BODY, 1)
        for part_type, group in groupby(
            filter(None, parts), lambda part: part.get("type") or "text"
        ):
            if part_type == "text":
                # Merge adjacent text parts before escaping, as a control string could span them.
                group = [{"text": "".join(part.get("text") or "" for part in group)}]
            visit = (
                getattr(self, f"visit_{part_type}")
                if part_type in PART_TYPES
                else self.visit_unknown
            )
            for part in group:
                visit(part)
        self._write(TURN_END, 1)

    def visit_text(self, part: Mapping) -> None:
        span = self._write_text(part["text"])
        if self.learned and part["text"]:
            self.loss_spans.append(span)

    def visit_image(self, part: Mapping) -> None:
        patch_cols, patch_rows = (
            math.ceil(_get_part_dimension(part, dimension) / self.template.patch_pixels)
            for dimension in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Mapping) -> None:
        self._attach(
            "audio",
            part,
            _get_part_dimension(part, "seconds") * self.template.tokens_per_second,
        )

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            "document",
            part,
            _get_part_dimension(part, "pages") * self.template.tokens_per_page,
        )

    def visit_unknown(self, part: Mapping) -> None:
        self._attach("attachment", part, 0)

    def _attach(self, part_type: str, part: Mapping, n_tokens: float) -> None:
        n_tokens = math.ceil(n_tokens) or self.template.default_tokens
        span = self._write(f"<|{part_type}_{len(self.attachments) + 1}|>", n_tokens)
        self.attachments.append(Attachment(part_type, part.get("uri"), *span, n_tokens))

    def _write_text(self, text: str) -> tuple[int, int]:
        escaped = self.template.escape(text)
        return self._write(escaped, self.count_tokens(escaped))

    def _write(self, text: str, n_tokens: int) -> tuple[int, int]:
        self.pieces.append(text)
        self.n_tokens += n_tokens
        self.n_chars += len(text)
        return self.n_chars - len(text), self.n_chars


def _get_part_dimension(part: Mapping, field: str) -> float:
    """Return a part's width, height, duration or page count, or 0 if missing or out of range."""
    value = part.get(field) or 0
    return value if 0 < value < 2**24 else 0
