"""Remove passages that duplicate an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content:

1. Each window of words has an *anchor* (minimizer), the minimum hash of its short n-grams. Equal
   windows have equal anchors, so a window whose anchor is unique in the corpus is not a duplicate.
2. Each remaining anchor gets a routing key, ``home``, identifying one text block that contains it.
   Windows are shuffled by this key. Adjacent windows usually share it, so a duplicated span is
   shuffled as a single passage.
3. Each task indexes a shard of routing keys and queries the index with its passages. Matching
   statistics of at least the window length mark the intervals found in an earlier document.
4. Frequent anchors are salted across several shards to limit skew. Windows that come first in their
   own shard are reshuffled into fewer shards until only the first occurrence in the corpus remains.

Hashes are used only for routing. The index compares the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.arrays import (
    flatten_struct_lists,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    slices_by_cost,
    build_struct_lists,
)
from liftlab.llm.fm_index import FMIndex
from liftlab.llm.frames import (
    join_results,
    checkpoint_and_cleanup,
    row_key_columns,
    with_arrow_columns,
)
from liftlab.llm.words import TokenizedTexts, ngram_hashes
from liftlab.operators.joins import join_dimension

WINDOW_WORDS = 13
COPIES_PER_SHARD = 128

_ANCHOR_WORDS = 5
_BLOCK_WORDS = 256
_PASSAGE_WINDOWS = 100
_SHARD_BYTES = 2 << 20
_MATCHES_SCHEMA = (
    "doc_id long, digest long, start long, end long, salts long, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    copies_per_shard: int = COPIES_PER_SHARD,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, the ``removed`` intervals (0-based word offsets, end exclusive)
    and ``kept_text``, which preserves the whitespace of the remaining words. Matching uses the
    original input, so the first document containing a passage keeps it. ``copies_per_shard`` does
    not affect the result.

    Null texts are treated as empty. Duplicates within a document or between rows with the same id
    are kept. Rows with a null id lose no text and cause no removals from other rows. Texts are
    never truncated, and empty input returns an empty result.
    """
    if window < 1 or copies_per_shard < 2:
        raise ValueError("A window needs a word, and a shard must hold two copies.")
    passages = _find_shared_passages(docs, window, copies_per_shard)
    intervals = _find_repeated_intervals(passages, window, copies_per_shard)
    intervals_by_doc = intervals.groupBy("doc_id", "digest").agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    docs_with_intervals = join_results(docs, intervals_by_doc, row_key_columns())
    schema = (
        "n_words long, n_removed long, removed array<struct<start long, end long>>, "
        "kept_text string"
    )
    return with_arrow_columns(docs_with_intervals, schema, _remove_intervals, "removed")


def _find_shared_passages(
    docs: DataFrame, window: int, copies_per_shard: int
) -> DataFrame:
    """Return passages with repeated anchors, with routing key ``home`` and salt count ``salts``."""
    # Hash collisions are harmless: the colliding rows just receive each other's routes.
    row_hash = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select(F.col("doc_id").cast("long"), "text", row_hash).dropna()
    anchors = with_arrow_columns(
        texts,
        "anchors array<struct<anchor long, block long>>",
        partial(_compute_anchors, window=window),
    ).select("row", F.inline("anchors"))
    # Round up to a power of two so that adjacent anchors usually share a salt count too.
    salt_count_sql = (
        f"shiftleft(1L, int(ceil(log2(ceil(copies / {copies_per_shard}))))) AS salts"
    )
    routes = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.xxhash64("row", "block")).alias("home"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr("anchor", "home", salt_count_sql)
    )
    routes_by_doc = checkpoint_and_cleanup(
        join_dimension(anchors, routes.hint("merge"), ["anchor"], "inner")
        .groupBy("row")
        .agg(F.collect_set(F.struct("anchor", "home", "salts")).alias("routes"))
    )
    return with_arrow_columns(
        texts.join(routes_by_doc, "row").withColumn("digest", F.xxhash64("text")),
        "passages array<struct<start long, end long, home long, salts long, text string>>",
        partial(_extract_passages, window=window),
        "routes",
    ).select("doc_id", "digest", F.inline("passages"))


def _find_repeated_intervals(
    passages: DataFrame, window: int, copies_per_shard: int
) -> DataFrame:
    """Search each shard, then repeat for windows whose copies may be in other salted shards."""
    salt = F.pmod(
        F.hash("doc_id", "digest", F.expr(f"start div {_BLOCK_WORDS}")), "salts"
    )
    interval_dfs = []
    while not interval_dfs or not passages.isEmpty():
        matches = checkpoint_and_cleanup(
            passages.withColumn("shard", F.xxhash64("home", "salts", salt))
            .drop("home")
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                lambda batches: (
                    _search_shard(shard, window) for shard in _batch_by_shard(batches)
                ),
                _MATCHES_SCHEMA,
            )
        )
        interval_dfs.append(matches.filter("text IS NULL"))
        passages = matches.filter("text IS NOT NULL").withColumns(
            {
                "home": F.xxhash64("text"),
                "salts": F.ceil(F.col("salts") / copies_per_shard),
            }
        )
    return reduce(DataFrame.union, interval_dfs)


def _build_windows(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and anchor of every window."""
    ngram_size = min(_ANCHOR_WORDS, window)
    min_hashes = ngram_hashes(words.hashes(), ngram_size).view(np.int64)
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    text_idx, word_idx = words.windows(window)
    return text_idx, word_idx, min_hashes[word_idx]


def _compute_anchors(texts: pa.Array, window: int) -> list[pa.Array]:
    words = TokenizedTexts.of(texts)
    text_idx, word_idx, anchors = _build_windows(words, window)
    blocks = (word_idx - words.bounds[text_idx]) // _BLOCK_WORDS
    first, _ = find_run_bounds(anchors, blocks, text_idx)
    return [
        build_struct_lists(
            text_idx[first], len(texts), anchor=anchors[first], block=blocks[first]
        )
    ]


def _extract_passages(texts: pa.Array, routes: pa.Array, window: int) -> list[pa.Array]:
    words = TokenizedTexts.of(texts)
    text_idx, word_idx, anchors = _build_windows(words, window)
    _, routed_anchors, routing_keys, salt_counts = flatten_struct_lists(routes)
    route_idx = pc.index_in(anchors, pa.array(routed_anchors)).fill_null(-1).to_numpy()
    text_idx, word_idx, route_idx = (
        indices[route_idx >= 0] for indices in (text_idx, word_idx, route_idx)
    )
    routing_keys = routing_keys[route_idx]
    salt_counts = salt_counts[route_idx]
    first, last = find_run_bounds(
        routing_keys, salt_counts, text_idx, word_idx - np.arange(len(word_idx))
    )
    offset_in_passage = concat_ranges(0, last - first + 1) % _PASSAGE_WINDOWS
    first, last = find_run_bounds(word_idx - offset_in_passage)
    passages = build_struct_lists(
        text_idx[first],
        len(texts),
        start=word_idx[first] - words.bounds[text_idx[first]],
        end=word_idx[last] - words.bounds[text_idx[first]] + window,
        home=routing_keys[first],
        salts=salt_counts[first],
        text=words.excerpts(word_idx[first], word_idx[last] + window - 1),
    )
    return [passages]


def _batch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into size-bounded batches without splitting any shard key."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        first, last = find_run_bounds(rows["shard"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), first, dtype=np.int64
        )
        *complete_batches, remainder = (
            rows[first[key_slice.start] : last[key_slice.stop - 1] + 1]
            for key_slice in slices_by_cost(sizes, _SHARD_BYTES)
        )
        yield from complete_batches
    if remainder is not None:
        yield remainder


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return a shard's duplicate intervals (null text) and unresolved windows (with text)."""
    encoded = shard["text"].dictionary_encode()
    passage_idx = encoded.indices.to_numpy()
    word_lists = pc.ascii_split_whitespace(encoded.dictionary)
    words = word_lists.flatten()
    lengths = word_lists.value_lengths().to_numpy()
    symbols = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    is_duplicate = (
        _matching_statistics(shard, symbols, lengths, passage_idx, window) >= window
    )

    window_counts = lengths[passage_idx] - window + 1
    rows = np.repeat(np.arange(len(shard)), window_counts)
    offsets = concat_ranges(0, window_counts)
    starts = shard["start"].to_numpy()[rows] + offsets
    ends = (shard["end"].to_numpy() - window_counts + 1)[rows] + offsets
    first, last = find_run_bounds(rows, is_duplicate)
    first, last = first[is_duplicate[first]], last[is_duplicate[first]]

    unresolved = np.flatnonzero(~is_duplicate & (shard["salts"].to_numpy()[rows] > 1))
    word_idx = (
        lengths_to_offsets(lengths)[passage_idx[rows[unresolved]]] + offsets[unresolved]
    )
    window_words = (words.take(word_idx + step) for step in range(window))
    texts = pc.binary_join_element_wise(*window_words, pa.scalar(" ", words.type))
    chain_first, chain_last = _find_window_chains(
        texts, rows[unresolved], offsets[unresolved], window
    )
    texts = pa.concat_arrays(
        [pa.nulls(len(first), texts.type), texts.take(chain_first)]
    )
    first = np.append(first, unresolved[chain_first])
    last = np.append(last, unresolved[chain_last])
    doc_id, digest, salt_counts = (
        shard.select(["doc_id", "digest", "salts"]).take(rows[first]).columns
    )
    return pa.record_batch(
        [doc_id, digest, starts[first], ends[last], salt_counts, texts],
        ["doc_id", "digest", "start", "end", "salts", "text"],
    )


def _find_window_chains(
    texts: pa.Array, rows: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each chain of equal, adjacent or overlapping windows.

    Chains occur when a phrase repeats consecutively within a row. Their windows share the same
    duplicate status and cover one interval, so each chain can be collapsed into a single row.
    """
    text_codes = texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(text_codes, kind="stable")
    gap_counts = np.cumsum(np.diff(offsets[order], prepend=0) > window)
    first, last = find_run_bounds(text_codes[order], rows[order], gap_counts)
    return order[first], order[last]


def _matching_statistics(
    shard: pa.RecordBatch,
    symbols: np.ndarray,
    lengths: np.ndarray,
    passage_idx: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the matching statistic for each window of each row.

    ``passage_idx`` maps each row to its distinct passage. Within a shard key, the first document
    has no earlier document to match, so it is not queried, and the last has no later document to
    match it, so it is not indexed. All later documents containing a passage share a single query.
    """
    _, doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    first, last = find_run_bounds(shard["shard"].to_numpy())
    min_rank, max_rank = (
        np.repeat(ufunc.reduceat(doc_ranks, first), last - first + 1)
        for ufunc in (np.minimum, np.maximum)
    )
    earliest_rank = np.full(len(lengths), len(doc_ranks))
    np.minimum.at(earliest_rank, passage_idx, doc_ranks)
    is_later_copy = doc_ranks > earliest_rank[passage_idx]
    is_queried = doc_ranks > min_rank

    def gather_passages(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            symbols[
                concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
            ],
            lengths[indices],
        )

    window_counts = lengths[passage_idx] - window + 1
    statistics = np.zeros(window_counts.sum(), np.int64)
    if is_queried.any():
        indexed_passages = np.unique(
            passage_idx[is_later_copy | (doc_ranks < max_rank)]
        )
        index = FMIndex(
            *gather_passages(indexed_passages), earliest_rank[indexed_passages]
        )
        query_keys, query_idx = np.unique(
            (2 * passage_idx + is_later_copy)[is_queried], return_inverse=True
        )
        query_passages, rank_offset = np.divmod(query_keys, 2)
        match_lengths = index.matching_statistics(
            *gather_passages(query_passages),
            earliest_rank[query_passages] + rank_offset,
        )
        result_idx = concat_ranges(
            lengths_to_offsets(lengths[query_passages])[query_idx],
            window_counts[is_queried],
        )
        statistics[np.repeat(is_queried, window_counts)] = match_lengths[result_idx]
    return statistics


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> list:
    words = TokenizedTexts.of(texts)
    text_idx, starts, ends = flatten_struct_lists(intervals)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(words.bounds[text_idx] + starts, ends - starts)] = True
    word_idx = np.flatnonzero(is_removed)
    text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    n_removed = np.bincount(text_idx, minlength=len(texts))
    first, last = find_run_bounds(text_idx, word_idx - np.arange(len(word_idx)))
    text_idx = text_idx[first]
    starts = word_idx[first]
    ends = word_idx[last] + 1
    base = words.bounds[text_idx]
    removed = build_struct_lists(
        text_idx, len(texts), start=starts - base, end=ends - base
    )

    # Remove each interval's trailing whitespace along with its words.
    text_ends = words.text_starts[1:] - 1
    removal_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_idx]
    )
    segments = [[] for _ in range(len(texts))]
    cursors = words.text_starts[:-1].tolist()
    for row, start, end in zip(
        text_idx.tolist(), words.starts[starts].tolist(), removal_ends.tolist()
    ):
        segments[row].append(words.data[cursors[row] : start])
        cursors[row] = end
    kept_texts = [
        b"".join([*leading_segments, words.data[start:end]])
        for leading_segments, start, end in zip(segments, cursors, text_ends.tolist())
    ]
    return [words.counts, n_removed, removed, kept_texts]
