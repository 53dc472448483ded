"""Exact cosine similarity self-join using subspace pigeonhole filtering.

Unit vectors with cosine similarity c have squared distance 2 - 2c. Vectors are rotated to spread
that distance evenly across dimensions, then split into coordinate blocks. Each block gets a
distance threshold proportional to its width. A similar pair must be within the threshold in at
least one block, so a grid-based range join on each block generates the candidate pairs, which are
then verified on the full vectors.

Each pair is verified only in its first matching block. This deduplicates candidates without
materializing the pairs: each tile emits only its edge counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import (
    blobs_to_matrix,
    mix64,
    columns_to_numpy,
    to_blobs,
)
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    split_batches_by_key,
    map_batches,
    map_groups,
)
from tierhouse.llm.common.components import connected_components, merge_labels
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.common.tiles import with_tiles
from tierhouse.llm.common.vectors import pack_vectors, unit_scale
from tierhouse.operators.lookups import Lookup, join_lookups

# Scale rotated vectors to this norm and round to integers so all tasks agree on block distances.
_QUANTIZATION_SCALE = 2_000
_PROBE_BATCH_SIZE = 128
_CELL_ASSIGNMENT_SCHEMA = """cell long, node long, host boolean, guest boolean, at_home boolean, block int,
    copies long, rotated binary, vector binary"""
_LINK_SCHEMA = "node long, parent long, links long"


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    block_width: int = 8,
    tile_rows: int = 4_096,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows by cosine similarity.

    Returns ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``. Two vectors are linked
    if they have the same non-null label, the same dimensionality and a double-precision cosine
    similarity of at least ``min_cosine``. There are no false negatives. Each connected component
    is identified by its smallest id, and that vector is marked as ``kept``.

    Vectors that are null, empty, all zeros or contain a null or non-finite value have no links.
    Duplicate ids resolve to the first row in sort order. A null id has no links, has a null
    ``component_id`` and is kept. Identical vectors are deduplicated before comparison.

    Args:
        block_width: Number of dimensions per block. Wider blocks produce fewer candidates, but
            their grid prunes fewer pairs.
        tile_rows: Approximate number of vectors per grid cell and per side of a tile.
    """
    group = F.when(F.col("label").isNotNull(), F.xxhash64("label", F.length("vector")))
    fingerprint = F.unhex(F.md5(F.concat(F.hex(group).cast("binary"), "vector")))
    key_columns = {"group": group, "fingerprint": fingerprint}
    vectors = materialize_and_free_shuffle(
        pack_vectors(embeddings, "label").withColumns(key_columns), "vectors"
    )
    distinct_vectors = materialize_and_free_shuffle(
        vectors.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "group", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )

    grid_depth = F.greatest(F.ceil(F.log2(F.count("*") / tile_rows)), F.lit(0))
    grids = materialize_and_free_shuffle(
        distinct_vectors.groupBy("group").agg(grid_depth.alias("halvings")), "grids"
    )
    vectors_with_grid = join_lookups(
        distinct_vectors, [Lookup("group", grids)], "inner"
    )
    block_join = _BlockJoin(min_cosine, block_width)
    cell_assignments = map_batches(
        vectors_with_grid.sortWithinPartitions("group"),
        block_join.place,
        _CELL_ASSIGNMENT_SCHEMA,
    )
    edges = materialize_and_free_shuffle(
        map_groups(
            with_tiles(cell_assignments, tile_rows),
            "tile",
            block_join.link,
            _LINK_SCHEMA,
        ),
        "links",
    )

    match_summary = (
        distinct_vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "fingerprint",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
            F.coalesce("parent", "node").alias("smallest"),
        )
    )
    component_id = F.coalesce("smallest", "vec_id")
    return join_lookups(vectors, [Lookup("fingerprint", match_summary)], "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _BlockJoin:
    min_cosine: float
    block_width: int

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return the coordinate slice and squared distance threshold of each block."""
        # Rounding increases the difference between two vectors by at most 1 per coordinate.
        radius = (
            _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.min_cosine)
            + math.sqrt(dimensions)
            + 1
        )
        starts = range(0, dimensions, self.block_width)
        block_slices = [
            slice(start, min(start + self.block_width, dimensions)) for start in starts
        ]
        return [
            (axes, int(radius**2 * (axes.stop - axes.start) / dimensions))
            for axes in block_slices
        ]

    def place(self, batches: Batches) -> Iterator[Columns]:
        """Assign vectors to grid cells for each block.

        A vector is on the build side (``host``) of its own cell, and on the probe side (``guest``)
        of that cell and every higher-numbered cell within the distance threshold.
        """
        get_rotation = cache(_rotation_matrix)
        for group, batch in split_batches_by_key(batches, "group"):
            vectors, norms = _scale_vectors(batch)
            dimensions = vectors.shape[1]
            grid_depth = batch["halvings"][0].as_py()
            rotated = (
                vectors
                * (_QUANTIZATION_SCALE / norms[:, None])
                @ get_rotation(dimensions)
            )
            quantized = np.rint(rotated).astype(np.int16)
            payload = {name: batch[name] for name in ("node", "copies", "vector")}
            payload["rotated"] = to_blobs(quantized)
            distribution = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(dimensions))
            for block, (axes, max_sq_dist) in enumerate(self.blocks(dimensions)):
                grid_hash = mix64(mix64(np.array([group])) + np.uint64(block))
                for point_idx, cell, is_own_cell in _assign_grid_cells(
                    quantized[:, axes], grid_depth, distribution, max_sq_dist
                ):
                    yield {
                        name: column.take(point_idx) for name, column in payload.items()
                    } | {
                        "cell": (grid_hash + mix64(cell)).view(np.int64),
                        "host": is_own_cell,
                        "guest": np.ones_like(is_own_cell),
                        "at_home": is_own_cell,
                        "block": np.full(len(point_idx), block, np.int32),
                    }

    def link(self, tile: pa.RecordBatch) -> Columns:
        """Return the edge count and local component of each vector with a match in this tile."""
        # Sort by id so each local component is a star rooted at its smallest id.
        tile = tile.sort_by("node")
        node_ids, copies, is_own_cell = columns_to_numpy(
            tile, "node", "copies", "at_home"
        )
        all_build_idx, all_probe_idx = map(
            np.flatnonzero, columns_to_numpy(tile, "host", "guest")
        )
        vectors, norms = _scale_vectors(tile)
        quantized = blobs_to_matrix(tile["rotated"], np.int16).astype(np.float32)
        *prev_blocks, (axes, max_sq_dist) = self.blocks(quantized.shape[1])[
            : tile["block"][0].as_py() + 1
        ]
        build_points = quantized[all_build_idx, axes]

        labels = np.arange(len(node_ids))
        edge_counts = np.zeros(len(node_ids), np.int64)
        for start in range(0, len(all_probe_idx), _PROBE_BATCH_SIZE):
            probe_idx = all_probe_idx[start : start + _PROBE_BATCH_SIZE]
            pair_mask = _within_distance(
                quantized[probe_idx, axes], build_points, max_sq_dist
            )
            has_candidate = pair_mask.any(axis=0)
            build_idx = all_build_idx[has_candidate]
            pair_mask = pair_mask[:, has_candidate]
            pair_mask &= ~is_own_cell[probe_idx, None] | (
                node_ids[probe_idx, None] < node_ids[build_idx]
            )
            for prev_axes, prev_max_sq_dist in prev_blocks:
                pair_mask &= ~_within_distance(
                    quantized[probe_idx, prev_axes],
                    quantized[build_idx, prev_axes],
                    prev_max_sq_dist,
                )
            cosines = (
                vectors[probe_idx]
                @ vectors[build_idx].T
                / np.outer(norms[probe_idx], norms[build_idx])
            )
            pair_mask &= cosines >= self.min_cosine
            edge_counts[probe_idx] += pair_mask @ copies[build_idx]
            edge_counts[build_idx] += copies[probe_idx] @ pair_mask
            probe_matches, build_matches = np.nonzero(pair_mask)
            labels = merge_labels(
                labels, probe_idx[probe_matches], build_idx[build_matches]
            )
        has_edges = edge_counts > 0
        return {
            "node": node_ids[has_edges],
            "parent": node_ids[labels[has_edges]],
            "links": edge_counts[has_edges],
        }


def _scale_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Scale the batch's vectors without rounding error and return them with their norms."""
    vectors = blobs_to_matrix(batch["vector"], np.float64)
    vectors = vectors * unit_scale(np.abs(vectors).max(axis=1, keepdims=True))
    return vectors, np.linalg.norm(vectors, axis=1)


def _rotation_matrix(dimensions: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _within_distance(
    probe_points: np.ndarray, build_points: np.ndarray, max_sq_dist: int
) -> np.ndarray:
    """Return a probe-by-build mask of pairs whose squared distance is at most ``max_sq_dist``."""
    thresholds = max_sq_dist - (probe_points**2).sum(axis=1, keepdims=True)
    return (build_points**2).sum(
        axis=1
    ) - 2 * probe_points @ build_points.T <= thresholds


def _assign_grid_cells(
    points: np.ndarray, grid_depth: int, distribution: NormalDist, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``(point_idx, cell, is_own_cell)`` grid assignments.

    The grid has ``2 ** grid_depth`` equal-probability cells. Each point is assigned to its own cell
    and every higher-numbered cell within ``max_sq_dist``, so a nearby pair is compared only once.
    """
    width = points.shape[1]
    bins_per_axis = [1 << len(range(axis, grid_depth, width)) for axis in range(width)]
    bin_edges = [
        np.array([-np.inf, *distribution.quantiles(num_bins), np.inf])
        for num_bins in bins_per_axis
    ]
    batch_size = max(8_192 >> grid_depth // 2, 1)
    for start in range(0, len(points), batch_size):
        point_idx = np.arange(start, min(start + batch_size, len(points)))
        cell = np.zeros_like(point_idx)
        own_cell = np.zeros_like(point_idx)
        sq_dist = np.zeros(len(point_idx))
        for axis, (num_bins, bounds) in enumerate(
            zip(bins_per_axis, bin_edges, strict=True)
        ):
            coords = points[point_idx, axis, None]
            own_cell = own_cell * num_bins + np.searchsorted(bounds[1:-1], coords[:, 0])
            total_sq_dist = (
                sq_dist[:, None]
                + (np.clip(coords, bounds[:-1], bounds[1:]) - coords) ** 2
            )
            row_idx, bin_idx = np.nonzero(total_sq_dist <= max_sq_dist + 1)
            point_idx = point_idx[row_idx]
            own_cell = own_cell[row_idx]
            sq_dist = total_sq_dist[row_idx, bin_idx]
            cell = cell[row_idx] * num_bins + bin_idx
        should_emit = cell >= own_cell
        yield point_idx[should_emit], cell[should_emit], (cell == own_cell)[should_emit]
