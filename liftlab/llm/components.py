"""Connected components of a graph given as edges between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.frames import checkpoint_and_cleanup
from liftlab.operators.joins import join_dimension
from liftlab.session import new_scratch_path


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root id to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(ids))
    return ids[has_parent], ids[root[has_parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to edges to each component's minimum id.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so long chains converge in
    few iterations. Both steps use only min aggregations and joins, so no task has to collect a
    node's adjacency list.
    """
    edges = checkpoint_and_cleanup(edges.distinct())
    while not _is_star_forest(edges):
        # Write to Parquet because a checkpoint would preserve Spark's size estimate, whose number
        # of digits quadruples with each iteration.
        path = new_scratch_path(edges.sparkSession, "links")
        _small_star(_large_star(edges)).distinct().write.parquet(path)
        edges = edges.sparkSession.read.schema(edges.schema).parquet(path)
    return edges


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    with_grandparent = join_dimension(edges, _min_parents(edges, "parent"), ["parent"])
    return with_grandparent.select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_parent = join_dimension(edges, _min_parents(edges, "node"), ["node"])
    return with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every id with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_flags = endpoints.groupBy("id").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0
