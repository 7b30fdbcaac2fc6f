"""Score document quality from passages, using only document-level labels.

Passage features cover character classes, word lengths, repetition and hashed words. A network
encodes the passages, weights them with gated attention and scores their weighted mean. A spam
passage can therefore lower the score of a long, otherwise clean document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.arrays import lengths_to_offsets, concat_ranges, build_struct_lists
from liftlab.llm.attention import GatedAttention
from liftlab.llm.frames import (
    bounded_sample,
    unused_column_name,
    sanitize_text,
    with_arrow_columns,
)
from liftlab.llm.words import TokenizedTexts, ngram_hashes

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_BYTES = 20 << 20

_WORD_LENGTHS, _WORD_BUCKETS = 16, 96
# Each punctuation mark has its own class; other bytes map to these groups or a catch-all class.
_BYTE_GROUPS = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b" ",
    b"\n",
)
_BYTE_CLASSES = (
    *_BYTE_GROUPS,
    *([code] for code in range(33, 127) if not chr(code).isalnum()),
)
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, group in enumerate(_BYTE_CLASSES) if byte in group),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, holding the mean training feature vector and the attention network."""

    centre: np.ndarray
    network: GatedAttention

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> QualityModel:
        """Train on the binary column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

        Uses a hash-based sample of at most ``max_documents`` whole documents and ``max_bytes``
        of text. Null ids and labels are ignored, and conflicting labels for an id are averaged.
        If there are no labelled documents, every text scores 0.5.
        """
        sampled_labels = _sample_training_labels(
            docs, labels, label, max_documents, max_bytes
        )
        features_df = with_arrow_columns(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
            "features binary",
            _extract_packed_features,
        )
        table = features_df.select("doc_id", "label", "features").toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("features", "ascending")])
        packed = table["features"].to_pylist()
        features = np.frombuffer(b"".join(packed), np.float16).reshape(
            -1, _NUM_FEATURES
        )
        passage_counts = np.fromiter(map(len, packed), np.int64) // (
            _NUM_FEATURES * features.itemsize
        )
        mean = (features.sum(axis=0, dtype=np.float64) / max(len(features), 1)).astype(
            np.float32
        )
        return cls(
            mean,
            GatedAttention.fit(
                features - mean, passage_counts, table["label"].to_numpy()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``passages`` with their attention weights.

        Only the text column is used, and it is never truncated. A null or empty text is treated as
        one empty passage. Rows are scored independently, so ids may be null or duplicated. Empty
        input returns an empty result.
        """
        schema = (
            "score double, passages array<struct<first_word long, attention double>>"
        )
        return with_arrow_columns(docs, schema, self._scores)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving the input schema."""
        keep_col = unused_column_name(docs)
        flagged_df = with_arrow_columns(
            docs,
            f"{keep_col} boolean",
            lambda texts: [self._scores(texts)[0] >= threshold],
        )
        return flagged_df.filter(F.col(keep_col)).drop(keep_col)

    def _scores(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = TokenizedTexts.of(texts)
        passage_counts, text_ids, first_words = _split_passages(words)
        result = self.network.forward(
            _extract_features(words) - self.centre, passage_counts
        )
        return result.scores, build_struct_lists(
            text_ids, len(texts), first_word=first_words, attention=result.attention
        )


def _sample_training_labels(
    docs: DataFrame, labels: DataFrame, label: str, max_documents: int, max_bytes: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).dropna()
    # Even an empty text yields a passage, so pad each size by the minimum size of a full passage.
    size = F.sum(F.octet_length(sanitize_text()) + 2 * PASSAGE_WORDS).alias("size")
    doc_sizes = docs.groupBy("doc_id").agg(size)
    candidates = doc_sizes.join(valid_labels.groupBy("doc_id").avg("label"), "doc_id")
    doc_ids, mean_labels = [], []
    for doc_id, size, mean_label in bounded_sample(candidates, max_documents):
        if size <= max_bytes:
            max_bytes -= size
            doc_ids.append(doc_id)
            mean_labels.append(mean_label)
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "label": pa.array(mean_labels, pa.float64()),
    }
    return docs.sparkSession.createDataFrame(pa.table(columns))


def _split_passages(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into evenly sized passages.

    Returns the passage count of each text, and the text index and first word index of each passage.
    """
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
    return (
        passage_counts,
        text_ids,
        concat_ranges(0, passage_counts)
        * words.counts[text_ids]
        // passage_counts[text_ids],
    )


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return one feature row per passage, square-rooting frequencies to stabilise variance."""
    _, text_ids, first_words = _split_passages(words)
    n_passages = len(text_ids)
    word_offsets = words.bounds[text_ids] + first_words
    n_words = np.diff(word_offsets, append=len(words.starts))
    passage_ids = np.repeat(np.arange(n_passages), n_words)
    byte_offsets = np.where(
        first_words,
        np.append(words.starts, 0)[word_offsets],
        words.text_starts[text_ids],
    )
    n_bytes = np.diff(byte_offsets, append=words.text_starts[-1])

    def sqrt_frequencies(
        bins: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(n_passages) * n_bins, totals) + bins
        counts = np.bincount(flat_indices, minlength=n_passages * n_bins).reshape(
            n_passages, n_bins
        )
        return np.sqrt(counts / np.maximum(totals, 1)[:, None])

    def repeat_fraction(
        hashes: np.ndarray, group_ids: np.ndarray, hash_passage_ids: np.ndarray
    ) -> np.ndarray:
        bits = n_passages.bit_length()
        keys = np.sort((hashes.view(np.int64) + group_ids) << bits | hash_passage_ids)
        repeat_passage_ids = keys[1:][keys[1:] >> bits == keys[:-1] >> bits] & (
            (1 << bits) - 1
        )
        return np.bincount(repeat_passage_ids, minlength=n_passages) / np.maximum(
            n_words, 1
        )

    hashes = words.hashes()
    lengths = np.minimum(words.ends - words.starts, _WORD_LENGTHS)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    trigram_text_ids, trigram_starts = words.windows(3)
    _, bigram_starts = words.windows(2)
    adjacent_repeats = np.bincount(
        passage_ids[bigram_starts],
        hashes[bigram_starts] == hashes[bigram_starts + 1],
        n_passages,
    )
    # The scale factors act as a prior on the importance of each feature group.
    return np.column_stack(
        [
            8
            * sqrt_frequencies(
                byte_classes[1 : words.text_starts[-1]], len(_BYTE_CLASSES) + 1, n_bytes
            ),
            sqrt_frequencies(lengths - 1, _WORD_LENGTHS, n_words),
            sqrt_frequencies(
                (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, n_words
            ),
            4 * repeat_fraction(hashes, passage_ids, passage_ids),
            4
            * repeat_fraction(
                ngram_hashes(hashes, 3)[trigram_starts],
                trigram_text_ids,
                passage_ids[trigram_starts],
            ),
            4 * adjacent_repeats / np.maximum(n_words, 1),
            np.log1p(n_words),
        ]
    )


def _extract_packed_features(texts: pa.Array) -> list[list[bytes]]:
    words = TokenizedTexts.of(texts)
    doc_features = np.split(
        _extract_features(words).astype(np.float16),
        lengths_to_offsets(_split_passages(words)[0])[1:-1],
    )
    return [[matrix.tobytes() for matrix in doc_features]]
