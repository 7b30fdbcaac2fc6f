"""Vectorized tokenization and word hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash

from liftlab.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

# Words are delimited by ASCII whitespace unless an operator specifies otherwise.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables indexed by byte value, where 1 marks bytes that belong to a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges into the space-joined texts.

    Words are indexed consecutively across the batch. Text ``i`` starts at byte ``text_starts[i]``
    and contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
        encoded = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lower(self) -> TokenizedTexts:
        """Return a copy with ASCII letters lowercased."""
        return replace(self, data=self.data.lower())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the substring from each ``first`` word through its ``last`` word, inclusive."""
        byte_ranges = zip(self.starts[first].tolist(), self.ends[last].tolist())
        return pa.array(
            [self.data[start:end] for start, end in byte_ranges], pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        remaining = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            block = uint64_view[self.starts[remaining] + offset] & mask
            hashes[remaining] = splitmix64(hashes[remaining] ^ block)
            remaining = np.flatnonzero(lengths > offset + 8)
        for word_idx in remaining:
            hashes[word_idx] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return hashes
