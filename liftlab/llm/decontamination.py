"""Detect verbatim, edited or lightly paraphrased benchmark items in training documents.

Each item is indexed by its *seeds*: rare bigrams, which may skip one word. A passage that contains
enough of an item's seeds is verified with word-level local alignment (Smith and Waterman, 1981).
The corpus is never shuffled.

Seed filtering has no false negatives. From one matching word to the next, an alignment gains 2 if
they are adjacent in both texts, 1 if at most one word lies between, and otherwise 0 or less. The
pairs that a match shares with its item must therefore account for its whole score, except for the
first word. An item's most frequent pairs are pruned from the index and assumed to occur in every
passage. Pair frequency thus affects only performance, and is estimated from the items themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from liftlab.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    splitmix64,
    slices_by_cost,
)
from liftlab.llm.frames import (
    CHUNK_BYTES,
    join_results,
    checkpoint_and_cleanup,
    row_key_columns,
    sanitize_text,
    with_arrow_columns,
)
from liftlab.llm.words import ALPHANUMERIC, TokenizedTexts
from liftlab.operators.joins import broadcast_if_small

_MATCH, _PENALTY = 2, 1
_MAX_HITS_PER_BATCH = 1 << 19
_ALIGNMENTS_SCHEMA = "alignments array<struct<similarity double, score long, item_id long, start long, end long>>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for reporting an alignment as a match.

    An alignment gains 2 per matching word and loses 1 per substitution, insertion or deletion. A
    match must reach either ``min_similarity`` of the item's maximum score or the score of
    ``enough_words`` verbatim words. To exclude chance matches, it must also reach the score of
    ``min_words`` verbatim words.

    The items are broadcast if their total size is under ``block_bytes``. Otherwise they stay on the
    executors, partitioned into blocks of about that size, and the corpus is scanned once per block.
    """

    min_similarity: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.min_words < 2:
            raise ValueError(
                "A copy is found by its word pairs, so min_words must be at least 2."
            )

    def score_needed(self, item_length: int) -> float:
        required_words = min(self.min_similarity * item_length, self.enough_words)
        return _MATCH * max(required_words, self.min_words)


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the best alignment of each document with each matching item (``item_id``, ``text``).

    The result has ``doc_id``, the text's ``digest``, ``similarity`` from 0 to 1, ``score``,
    ``item_id``, and the passage's ``start`` and exclusive ``end`` as word offsets. Case and
    punctuation are ignored.

    Null and empty texts never match, on either side. IDs may be null or duplicated, and items are
    deduplicated. Texts are not truncated. If either input is empty, so is the result.
    """
    items = items.select(F.col("item_id").cast("long"), sanitize_text().alias("text"))
    item_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]
    num_blocks = 1 + item_bytes // criteria.block_bytes
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    if num_blocks == 1:
        seed_index = _SeedIndex.of(items.distinct().toArrow(), criteria)
        aligned = with_arrow_columns(texts, _ALIGNMENTS_SCHEMA, seed_index.alignments)
    else:
        aligned = _align_by_blocks(texts, items, num_blocks, criteria)
    return checkpoint_and_cleanup(
        aligned.select("doc_id", "digest", F.inline("alignments"))
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``n_items``, the match count from ``find_benchmark_matches``.

    Also adds the best match's ``similarity`` (0 for a clean document) and ``item_id``. Ties are
    broken by the lowest ``item_id``.
    """
    best_match = F.min(F.struct((-F.col("similarity")).alias("distance"), "item_id"))
    match_stats = (
        find_benchmark_matches(docs, items, criteria)
        .distinct()
        .groupBy("doc_id", "digest")
        .agg(
            F.count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            best_match["item_id"].alias("item_id"),
        )
    )
    return join_results(docs, match_stats, row_key_columns()).withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.zeroifnull("n_items"),
            "similarity": F.zeroifnull("similarity"),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_benchmark_matches`` finds no match."""
    matched_keys = find_benchmark_matches(docs, items, criteria).select(
        "doc_id", "digest"
    )
    return join_results(
        docs, broadcast_if_small(matched_keys), row_key_columns(), "anti"
    )


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the Smith-Waterman score and the start and end of the aligned span in ``passage``.

    Each cell packs the score into its high 32 bits and the alignment's start into its low 32 bits,
    so taking maxima also propagates the start. With a linear gap penalty, one cumulative maximum
    resolves all gaps along a row.
    """
    match, penalty = _MATCH << 32, _PENALTY << 32
    row = initial_row = np.arange(len(passage) + 1)
    gap_costs = initial_row * penalty
    best = initial_row.copy()
    for word in item:
        cells = np.maximum(initial_row, row - penalty)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, match, -penalty),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    end = int(np.argmax(best >> 32))
    return *divmod(int(best[end]), 1 << 32), end


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric runs, or single characters for Han and kana."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM\x00-\x7F]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return TokenizedTexts.of(texts, ALPHANUMERIC)


def _hash_word_pairs(words: TokenizedTexts, hashes: np.ndarray) -> list[np.ndarray]:
    """Return the text index, start, hash and gain of each word pair that can raise a score."""
    mixed_hashes, parts = splitmix64(hashes), []
    for distance, gain in enumerate(range(_MATCH, 0, -_PENALTY), 1):
        text_idx, pos = words.windows(distance + 1)
        parts.append(
            (
                text_idx,
                pos,
                mixed_hashes[pos] + hashes[pos + distance],
                np.full(len(pos), gain),
            )
        )
    return [np.concatenate(column) for column in zip(*parts)]


def _split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).to_numpy()
    return (batch[chunk] for chunk in slices_by_cost(sizes, target_bytes))


def _align_by_blocks(
    texts: DataFrame, items: DataFrame, num_blocks: int, criteria: MatchCriteria
) -> DataFrame:
    """Cross join batches of texts with ``num_blocks`` item blocks; each task indexes one block."""
    texts = texts.withColumn("text", sanitize_text())
    output_schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_ALIGNMENTS_SCHEMA)]
    )
    alignments_field = to_arrow_schema(output_schema).field("alignments")

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_batch(batch, criteria.block_bytes):
                packed = pa.ListArray.from_arrays(
                    [0, len(rows)], rows.to_struct_array()
                )
                yield pa.record_batch({"texts": packed})

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_block_id = seed_index = None
        for batch in batches:
            for packed, block_id, block in zip(*batch.columns):
                if block_id.as_py() != cached_block_id:
                    cached_block_id = block_id.as_py()
                    seed_index = _SeedIndex.of(
                        pa.Table.from_struct_array(block.values), criteria
                    )
                for rows in _split_batch(
                    pa.RecordBatch.from_struct_array(packed.values), CHUNK_BYTES
                ):
                    alignments = pa.array(
                        seed_index.alignments(rows["text"])[0], alignments_field.type
                    )
                    yield rows.drop_columns("text").append_column(
                        alignments_field, alignments
                    )

    item_blocks = checkpoint_and_cleanup(
        items.groupBy(
            F.pmod(F.hash("item_id", "text"), F.lit(num_blocks)).alias("number")
        )
        .agg(F.collect_set(F.struct("item_id", "text")).alias("block"))
        .repartitionById(num_blocks, "number")
    )
    text_batches = texts.mapInArrow(
        pack_texts, StructType().add("texts", ArrayType(texts.schema))
    )
    return text_batches.crossJoin(item_blocks.hint("shuffle_replicate_nl")).mapInArrow(
        align_batches, output_schema
    )


@dataclass(frozen=True)
class _SeedIndex:
    """The word hashes and seeds of a block of items, grouped by item.

    A match for item ``i`` spans at most ``reach[i]`` words and contains seeds with a total gain of
    at least ``needed[i]``. The item's seeds are ``seed_bounds[i]:seed_bounds[i + 1]``, each stored
    as an index into the sorted ``grams``.
    """

    criteria: MatchCriteria
    item_ids: list[int | None]
    item_words: np.ndarray
    item_bounds: np.ndarray
    reach: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    seed_bounds: np.ndarray
    seed_grams: np.ndarray
    seed_gains: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, criteria: MatchCriteria) -> _SeedIndex:
        words = _tokenize_normalized(block["text"].combine_chunks())
        hashes = words.hashes()
        min_scores = np.ceil(
            [criteria.score_needed(count) for count in words.counts]
        ).astype(np.int64)
        max_spans = (
            words.counts + np.maximum(_MATCH * words.counts - min_scores, 0) // _PENALTY
        )

        item_idx, pos, grams, gains = _hash_word_pairs(words, hashes)
        _, word_ids, word_freq = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        log_freq = np.log(word_freq)[word_ids]
        pair_log_freq = log_freq[pos] + log_freq[pos + 1 + (_MATCH - gains) // _PENALTY]
        order = np.lexsort((-gains, grams, item_idx))
        first, last = find_run_bounds(item_idx[order], grams[order])
        cum_gains = lengths_to_offsets(gains[order])
        total_gains = cum_gains[last + 1] - cum_gains[first]
        item_idx, grams, gains, pair_log_freq = (
            arr[order[first]] for arr in (item_idx, grams, gains, pair_log_freq)
        )

        # Prune pairs worth up to half of the required gain, and lower the threshold accordingly.
        # Pairs shared by many items (templates) go first, then pairs of frequent words.
        _, gram_ids, item_freq = np.unique(
            grams, return_inverse=True, return_counts=True
        )
        freq_order = np.lexsort((-pair_log_freq, -item_freq[gram_ids], item_idx))
        cum_totals = lengths_to_offsets(total_gains[freq_order])
        min_gains = min_scores - _MATCH
        is_pruned = (
            cum_totals[1:] - cum_totals[np.searchsorted(item_idx, item_idx)]
            <= min_gains[item_idx] // 2
        )
        np.subtract.at(
            min_gains, item_idx[is_pruned], total_gains[freq_order[is_pruned]]
        )

        seed_idx = freq_order[~is_pruned]
        grams, seed_grams = np.unique(grams[seed_idx], return_inverse=True)
        seeds = (
            lengths_to_offsets(np.bincount(item_idx[seed_idx], minlength=len(block))),
            seed_grams,
            gains[seed_idx],
        )
        item_ids = block["item_id"].to_pylist()
        return cls(
            criteria,
            item_ids,
            hashes,
            words.bounds,
            max_spans,
            min_gains,
            grams,
            *seeds,
        )

    def alignments(self, texts: pa.Array) -> list[list[list[tuple]]]:
        words = _tokenize_normalized(texts)
        hashes = words.hashes()
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, low, high in self._candidates(words, hashes):
            item_hashes = self.item_words[
                self.item_bounds[item_idx] : self.item_bounds[item_idx + 1]
            ]
            score, start, end = local_alignment(item_hashes, hashes[low:high])
            similarity = score / (_MATCH * len(item_hashes))
            offset = low - words.bounds[text_idx]
            is_better = similarity > best_matches[text_idx].get(item_idx, (0,))[0]
            if is_better and score >= self.criteria.score_needed(len(item_hashes)):
                span = offset + start, offset + end
                best_matches[text_idx][item_idx] = (
                    similarity,
                    score,
                    self.item_ids[item_idx],
                    *span,
                )
        return [[list(matches.values()) for matches in best_matches]]

    def _hits(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the item index, text index, position and gain of seed hits, in batches of items."""
        text_idx, pos, grams, gains = _hash_word_pairs(words, hashes)
        # Prefilter on the hash prefix so that most pairs skip the sort and the binary search.
        shift = 60 - len(self.grams).bit_length()
        prefix_filter = np.zeros(1 << 64 - shift, bool)
        prefix_filter[(self.grams >> shift).view(np.int64)] = True
        candidates = np.flatnonzero(prefix_filter[(grams >> shift).view(np.int64)])
        candidates = candidates[np.argsort(grams[candidates])]
        first = np.searchsorted(grams[candidates], self.grams)[self.seed_grams]
        counts = (
            np.searchsorted(grams[candidates], self.grams, "right")[self.seed_grams]
            - first
        )
        hits_per_item = np.diff(lengths_to_offsets(counts)[self.seed_bounds])
        for chunk in slices_by_cost(hits_per_item, _MAX_HITS_PER_BATCH):
            seeds = slice(self.seed_bounds[chunk.start], self.seed_bounds[chunk.stop])
            item_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), hits_per_item[chunk]
            )
            hits = candidates[concat_ranges(first[seeds], counts[seeds])]
            item_gains = np.repeat(self.seed_gains[seeds], counts[seeds])
            yield [
                item_idx,
                text_idx[hits],
                pos[hits],
                np.minimum(gains[hits], item_gains),
            ]

    def _candidates(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word range of passages that pass the seed filter."""
        for item_idx, text_idx, pos, gains in self._hits(words, hashes):
            hit_keys = item_idx * len(hashes) + pos
            order = np.argsort(hit_keys * _MATCH + gains)
            # An alignment uses at most one pair starting at each word, so keep the highest gain.
            order = order[find_run_bounds(hit_keys[order])[1]]
            item_idx, text_idx, pos, hit_keys = (
                arr[order] for arr in (item_idx, text_idx, pos, hit_keys)
            )
            low = np.maximum(pos - self.reach[item_idx], words.bounds[text_idx])
            high = np.minimum(pos + self.reach[item_idx], words.bounds[text_idx + 1])
            cum_gains = lengths_to_offsets(gains[order])
            window_gains = (
                cum_gains[np.searchsorted(hit_keys, hit_keys + high - pos)]
                - cum_gains[:-1]
            )
            is_candidate = window_gains >= self.needed[item_idx]
            item_idx, text_idx, low, high = (
                arr[is_candidate] for arr in (item_idx, text_idx, low, high)
            )
            first, last = find_run_bounds(
                item_idx, text_idx, np.cumsum(low > np.roll(high, 1))
            )
            yield from zip(text_idx[first], item_idx[first], low[first], high[last])
