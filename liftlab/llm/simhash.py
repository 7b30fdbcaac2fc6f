"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most ``d`` bits differ in at most ``d // m`` bits in one of their
``m`` segments (Norouzi et al., 2012). Each segment has a hash table. A fingerprint is looked up at
every key in a small Hamming ball around its segment, and candidates are verified on all 64 bits.

Both sides of a pair enumerate a ball, so half the radius is enough: 33 keys for a 32-bit segment
instead of 529. This allows segments long enough to stay selective across billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.llm.arrays import (
    flatten_struct_lists,
    lengths_to_offsets,
    concat_ranges,
    slices_by_cost,
)
from liftlab.llm.components import connected_components, local_components
from liftlab.llm.frames import (
    join_results,
    checkpoint_and_cleanup,
    unused_column_name,
    with_arrow_columns,
)
from liftlab.llm.words import to_utf8_bytes
from liftlab.operators.joins import join_dimension
from liftlab.session import repartition_across_cores

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 256

_SEED = 42
_MAX_COMPARISONS_PER_BATCH = 1 << 19
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in over half of a text's shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and hashed with XXH64; duplicates are counted. A
    text with fewer than ``shingle`` words forms a single shingle. Null texts and texts with no
    words get fingerprint 0.
    """
    return with_arrow_columns(
        docs, "fingerprint long", partial(_compute_fingerprints, shingle=shingle)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts with no words are matched like any other. Rows with the same id are treated as one
    document that can match on any of its texts. Rows with a null id are never matched and get a
    null component. Texts are never truncated, and empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return group_fingerprints(
        with_fingerprints(texts, shingle).drop("text"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text.

    Rows with a null id belong to no group and are deduplicated by exact text.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    temp_col = unused_column_name(docs)
    null_id_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    dedup_window = Window.partitionBy("doc_id", null_id_text).orderBy("text")
    return (
        docs.join(
            duplicate_ids.toDF(temp_col),
            F.col("doc_id") == F.col(temp_col),
            "left_anti",
        )
        .withColumn(temp_col, F.row_number().over(dedup_window))
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. Buckets with more than ``block_size``
    fingerprints are split into blocks, and each pair of blocks is verified separately.
    ``block_size`` does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    fingerprints = checkpoint_and_cleanup(fingerprints)
    distinct = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    edges = (
        _find_candidate_blocks(distinct, max_distance, block_size)
        # The emitted edges depend on row order, so sort to keep task retries deterministic.
        .sortWithinPartitions("left", "right").mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "node long, parent long",
        )
    )
    members = join_dimension(fingerprints, distinct, ["fingerprint"])
    roots = connected_components(edges.union(_shared_id_edges(members)))
    members_with_roots = join_results(members, roots, {"node": F.col("first_id")})
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("parent", "first_id"))
    return members_with_roots.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def _hash_shingles(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    hashes = [_hash_shingles(text, shingle) for text in to_utf8_bytes(texts)]
    shingle_counts = np.fromiter(map(len, hashes), np.int64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _bucket_keys(max_distance: int) -> Column:
    """Return the keys in each segment's Hamming ball (radius <= 1), prefixed by segment index."""
    num_segments = max(2, max_distance // 3 + 1)
    radius = (max_distance // num_segments + 1) // 2
    boundaries = [
        64 * segment_idx // num_segments for segment_idx in range(num_segments + 1)
    ]
    keys = []
    for segment_idx, (low, high) in enumerate(zip(boundaries, boundaries[1:])):
        segment = f"(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L)"
        for num_flips in range(radius + 1):
            for bits in combinations(range(high - low), num_flips):
                keys.append(
                    f"{segment} ^ {(segment_idx << 32) + sum(1 << bit for bit in bits)}L"
                )
    return F.expr(f"array({', '.join(keys)})")


def _find_candidate_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``left`` and ``right`` blocks of distinct fingerprints that share a bucket key."""
    keys = F.explode(_bucket_keys(max_distance))
    # Spark sizes partitions by input size, which would leave too few tasks for the explode.
    entries = repartition_across_cores(fingerprints, F.col("first_id")).withColumn(
        "key", keys
    )
    shared_buckets = (
        entries.groupBy("key")
        .count()
        .filter("count > 1")
        .select("key", F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    entry = F.struct("fingerprint", "first_id")
    return (
        join_dimension(entries, shared_buckets.hint("merge"), ["key"], "inner")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .groupBy("key", F.least("block", "other"), F.greatest("block", "other"))
        .agg(
            F.sort_array(F.collect_list(F.when(F.expr("block <= other"), entry))).alias(
                "left"
            ),
            F.sort_array(F.collect_list(F.when(F.expr("block >= other"), entry))).alias(
                "right"
            ),
        )
        .select("left", "right")
        # Deduplicate: fingerprints with equal segments collide on every key in their Hamming ball.
        .distinct()
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the full Hamming distance and emit only the edges needed to connect matching ids."""
    for batch in batches:
        left_sizes, right_sizes = (
            side.value_lengths().to_numpy() for side in batch.columns
        )
        for chunk in slices_by_cost(
            left_sizes.astype(np.int64) * right_sizes, _MAX_COMPARISONS_PER_BATCH
        ):
            pair_idx, left_bits, left_ids = flatten_struct_lists(batch["left"][chunk])
            _, right_bits, right_ids = flatten_struct_lists(batch["right"][chunk])
            candidate_counts = right_sizes[chunk][pair_idx]
            left_idx = np.repeat(np.arange(len(pair_idx)), candidate_counts)
            right_idx = concat_ranges(
                lengths_to_offsets(right_sizes[chunk])[pair_idx], candidate_counts
            )
            diff_bits = (left_bits[left_idx] ^ right_bits[right_idx]).view(np.uint64)
            is_match = np.bitwise_count(diff_bits) <= max_distance
            edges = local_components(
                left_ids[left_idx[is_match]], right_ids[right_idx[is_match]]
            )
            yield pa.record_batch(list(edges), ["node", "parent"])


def _shared_id_edges(members: DataFrame) -> DataFrame:
    """Return edges connecting the fingerprints of rows with the same ``doc_id``."""
    valid_members = members.dropna()
    multi_fingerprint_docs = (
        valid_members.groupBy("doc_id")
        .agg(F.min("first_id").alias("parent"), F.max("first_id").alias("last"))
        .filter("parent < last")
    )
    edges = join_dimension(
        valid_members, multi_fingerprint_docs, ["doc_id"], "inner"
    ).filter("first_id > parent")
    return edges.selectExpr("first_id AS node", "parent")
