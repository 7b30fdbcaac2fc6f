"""Tests for SimHash fingerprints, near-duplicate search and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from liftlab.llm import queries
from liftlab.llm.components import connected_components, local_components
from liftlab.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.brute_force import (
    simhash_fingerprint,
    fingerprint_components,
    least_reachable,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_stored_texts,
)
from tests.support import assert_same_rows, make_df


def flip_random_bits(rng, fingerprint, num_bits, bit_positions=range(64)):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(bit_positions, num_bits))


@pytest.mark.parametrize("distance, block_size", [(4, 16), (7, 256)])
def test_fingerprint_groups_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    originals = [rng.getrandbits(64) for _ in range(400)]
    neighbors = [
        flip_random_bits(rng, fp, distance + i % 2) for i, fp in enumerate(originals)
    ]
    dense_cluster = [
        flip_random_bits(rng, originals[0], rng.randrange(9), range(32))
        for _ in range(200)
    ]
    fingerprints = originals + neighbors + dense_cluster + [0] * 300
    rows = [
        (i, fp - 2**63)
        for i, fp in zip(rng.sample(range(9999), len(fingerprints)), fingerprints)
    ]
    groups_df = group_fingerprints(
        make_df(spark, rows, "doc_id long, fingerprint long"), distance, block_size
    )
    expected = fingerprint_components(rows, distance)
    assert_same_rows(groups_df.drop("fingerprint"), list(expected.items()))


def test_connected_components_resolve_long_chains_to_min_id(spark):
    shuffled_ids = random.Random(2).sample(range(5000, 5100), 100)
    edges = [
        sorted(edge)[::-1]
        for ids in (shuffled_ids, range(4000))
        for edge in zip(ids, ids[1:])
    ]
    roots = least_reachable([*shuffled_ids, *range(4000)], edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert list(zip(*local_components(*np.array(edges).T))) == expected
    assert_same_rows(
        connected_components(make_df(spark, edges, "node long, parent long")), expected
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = make_edge_case_rows(30_000)
    fingerprints = [
        (doc_id, (simhash_fingerprint(text) + 2**63) % 2**64 - 2**63)
        for doc_id, text in rows
    ]
    roots = fingerprint_components([row for row in fingerprints if row[0] is not None])
    expected = [(doc_id, fp, roots.get(doc_id)) for doc_id, fp in fingerprints]
    assert_same_rows(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, make_edge_case_rows() * 2)
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [
        -7,
        -5,
        -4,
        -3,
        0,
        0,
        2**62,
    ]
    assert_extra_columns_preserved(deduplicated_rows)
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_formats_fingerprints_as_hex(spark, sample_tables):
    fingerprints = [
        (doc_id, simhash_fingerprint(text))
        for doc_id, text in read_stored_texts(sample_tables).items()
    ]
    roots = fingerprint_components(fingerprints)
    expected = [(doc_id, f"{fp:016x}", roots[doc_id]) for doc_id, fp in fingerprints]
    assert_same_rows(queries.simhash_groups(spark, sample_tables), expected)
