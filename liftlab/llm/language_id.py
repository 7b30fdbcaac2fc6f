"""Language identification with hyperdimensional n-gram profiles (Joshi et al., 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram's vector is the elementwise product
of its letter vectors, each rotated by its position, and a text's profile is the sum of its n-gram
vectors. A language's prototype is the sum of its texts' profiles, so model size is independent of
the alphabet and the amount of training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slices_by_cost,
)
from liftlab.llm.frames import sanitize_text, with_arrow_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_CODE_POINT_BITS = 21
_CHUNK_BYTES = 1 << 19
_TEXTS_AT_ONCE = 128
_GRAMS_AT_ONCE = 256


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as vectors of size ``dimensions``, using n-grams of ``order`` letters."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or self.dimensions < 192 or not 1 <= self.order <= 3:
            raise ValueError(
                "Dimensions are a multiple of 64 from 192 on; the order is 1 to 3."
            )

    def gram_weights(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and a weight matrix with one row per text.

        Case is ignored, and each run of non-letters collapses to one boundary. A weight is the
        square root of the count, rounded up, so repeated words cannot dominate and sums stay exact.
        """
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        alphabet = np.arange(code_points.max() + 1, dtype="<u4")
        letters = (alphabet * np.strings.isalpha(alphabet.view("<U1")))[code_points]
        starts = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))[:-1]
        keep_mask = (letters | np.roll(letters, 1)) != 0
        keep_mask[starts] = True
        lengths = np.add.reduceat(keep_mask, starts)
        grams = letters = letters[keep_mask].astype(np.int64)
        for offset in range(1, self.order):
            grams = grams[:-1] << _CODE_POINT_BITS | letters[offset:]
        grams_per_text = np.where(lengths > 1, lengths - self.order + 1, 0)
        encoded = pa.array(
            grams[concat_ranges(lengths_to_offsets(lengths)[:-1], grams_per_text)]
        ).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        flat_idx = (
            np.repeat(np.arange(len(texts)) * vocab_size, grams_per_text)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_idx, minlength=len(texts) * vocab_size).reshape(
            len(texts), vocab_size
        )
        return encoded.dictionary.to_numpy(), np.ceil(np.sqrt(counts, dtype=np.float32))

    def bind(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's vector as bits. A set bit encodes -1, so multiplication is XOR."""
        lane_seeds = splitmix64(
            np.arange(1, self.dimensions // 64 + 1, dtype="u8") + (self.seed << 32)
        )
        vectors = np.zeros((len(grams), len(lane_seeds)), np.uint64)
        for offset in range(self.order):
            letters = (
                grams >> _CODE_POINT_BITS * offset & (1 << _CODE_POINT_BITS) - 1
            ).astype(np.uint64)
            vectors ^= np.roll(
                splitmix64(letters[:, None] + lane_seeds), offset, axis=1
            )
        return np.unpackbits(vectors.view(np.uint8), axis=1)

    def bundle(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of ``weights``."""
        negative_weights = np.zeros((len(weights), self.dimensions))
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            chunk = slice(start, start + _GRAMS_AT_ONCE)
            negative_weights += weights[:, chunk] @ self.bind(grams[chunk]).astype(
                np.float32
            )
        return (
            weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_weights
        )

    def language_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partition's partial sum of profiles for each language."""
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in _chunk_slices(batch["text"]):
                languages = batch["lang"][chunk].dictionary_encode()
                labels = languages.dictionary.to_pylist()
                one_hot = (
                    np.arange(len(labels))[:, None] == languages.indices.to_numpy()
                )
                grams, weights = self.gram_weights(batch["text"][chunk])
                for label, profile in zip(
                    labels, self.bundle(grams, one_hot @ weights)
                ):
                    sums[label] = sums.get(label, 0) + profile
        for label, profile in sums.items():
            yield pa.record_batch(
                {"lang": [label], "profile": [profile.astype(np.int64)]}
            )


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, sorted by code point, and their L2-normalized prototypes."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        encoder: ProfileEncoder = ProfileEncoder(),
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageModel:
        """Fit on all rows with a non-null ``lang`` and at least one letter, including duplicates.

        The prototypes are sent to every task, so more than ``max_languages`` distinct labels
        raises ``ValueError``.
        """
        labelled = docs.filter("lang IS NOT NULL").select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        if labelled.select("lang").distinct().count() > max_languages:
            raise ValueError(f"There are more than {max_languages} languages.")
        totals = (
            labelled.mapInArrow(
                encoder.language_sums, "lang string, profile array<long>"
            )
            .select("lang", F.posexplode("profile"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("pos", "ascending")])
        )
        labels = totals["lang"].to_numpy()[:: encoder.dimensions]
        sums = (
            totals["total"]
            .to_numpy()
            .reshape(-1, encoder.dimensions)
            .astype(np.float64)
        )
        is_nonzero = sums.any(axis=1)
        return cls(encoder, tuple(labels[is_nonzero]), _l2_normalize(sums[is_nonzero]))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the nearest prototype's label as ``lang_pred`` and its cosine as ``score`` (0 to 1).

        Only the text is used, and it is not truncated. A null text, a text without letters, or a
        model without languages gives ``und`` and 0. Ties go to the first language. Rows are scored
        independently, so IDs may be null or duplicated. An empty input gives an empty result.
        """
        return with_arrow_columns(docs, "lang_pred string, score double", self._nearest)

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in _chunk_slices(texts) if self.languages else ():
            profiles = self.encoder.bundle(*self.encoder.gram_weights(texts[chunk]))
            similarities = _l2_normalize(profiles) @ self.prototypes.T
            nearest = np.array(self.languages, object)[similarities.argmax(axis=1)]
            labels[chunk] = np.where(profiles.any(axis=1), nearest, UNDETERMINED)
            scores[chunk] = similarities.max(axis=1).clip(0, 1)
        return labels, scores


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split texts into chunks that keep the n-gram weight matrix small for any writing system."""
    sizes = pc.binary_length(texts).to_numpy() + _CHUNK_BYTES // _TEXTS_AT_ONCE
    return slices_by_cost(sizes, _CHUNK_BYTES)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
