"""Distributed connected components for graphs too large for a single machine.

Edges point from a ``node`` to a smaller ``parent``. Two steps alternate until every component is
a star rooted at its smallest id: each task contracts its local edges into stars, then pointer
jumping redirects each edge to its parent's smallest parent. This is the small-star/large-star
algorithm of Kiveris et al. (2014), which converges in O(log^2 n) rounds. Edges are partitioned only
by their larger endpoint, which avoids the skew of sending all members of a huge star to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import columns_to_numpy
from tierhouse.llm.common.batches import Batches, Columns, map_batches
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.operators.lookups import Lookup, join_lookups

EDGE_SCHEMA = "node long, parent long"
_BATCHES_PER_STEP = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to its component's smallest id, given undirected ``(node, parent)`` edges.

    The result is materialized and has the same two columns. Root nodes (the smallest ids) have no
    row of their own.
    """
    node, parent = F.col("node"), F.col("parent")
    oriented_edges = links.filter(node != parent).select(
        F.greatest(node, parent).alias("node"), F.least(node, parent).alias("parent")
    )
    stars = _contract_edges(oriented_edges)
    while not (unconverged := _find_unconverged_nodes(stars)).isEmpty():
        joined = join_lookups(stars, [Lookup("parent", unconverged, key="id")], "left")
        stars = _contract_edges(
            joined.select(node, F.coalesce("smallest", parent).alias("parent"))
        )
    return stars


def with_component(rows: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``, which is true for component roots and null ids."""
    joined = join_lookups(rows, [Lookup(key, components, key="node")], "left")
    new_columns = {
        "component_id": F.coalesce("parent", key),
        "kept": F.col("parent").isNull(),
    }
    return joined.withColumns(new_columns).drop("parent")


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest index, using in-memory union-find."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels


def _contract_edges(links: DataFrame) -> DataFrame:
    sorted_edges = links.repartition("node").sortWithinPartitions("node")
    return materialize_and_free_shuffle(
        map_batches(sorted_edges, _edges_to_stars, EDGE_SCHEMA), "components"
    )


def _edges_to_stars(batches: Batches) -> Iterator[Columns]:
    """Contract edges into stars in chunks of bounded size.

    The last node's edges may continue in the next chunk, so its new edge is carried over.
    """
    carryover = np.empty((2, 0), np.int64)
    for chunk in batched(batches, _BATCHES_PER_STEP):
        edges = np.hstack(
            [carryover, columns_to_numpy(pa.concat_batches(chunk), "node", "parent")]
        )
        ids, endpoints = np.unique(edges, return_inverse=True)
        stars = np.stack(
            [ids, ids[merge_labels(np.arange(len(ids)), *endpoints.reshape(2, -1))]]
        )
        stars = stars[:, stars[0] != stars[1]]
        carryover = stars[:, -1:]
        yield {"node": stars[0, :-1], "parent": stars[1, :-1]}
    yield {"node": carryover[0], "parent": carryover[1]}


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child."""
    parent_nodes = stars.select(
        F.col("parent").alias("id"), F.lit(None).alias("parent")
    )
    return materialize_and_free_shuffle(
        stars.toDF("id", "parent")
        .union(parent_nodes)
        .groupBy("id")
        .agg(F.min("parent").alias("smallest"), F.count("*").alias("links"))
        .filter(F.col("smallest").isNotNull() & (F.col("links") > 1))
        .drop("links"),
        "unsettled",
    )
