"""Exact nearest-neighbour search within selected cells, computed tile by tile."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import blobs_to_matrix, columns_to_numpy
from tierhouse.llm.common.batches import Columns, map_groups
from tierhouse.llm.common.tiles import with_tiles
from tierhouse.llm.common.vectors import unit_scale
from tierhouse.operators.dedupe import top_per_group

_QUERY_BATCH_SIZE = 128
# Well above the relative rounding error of a squared distance computed from dot products.
_ROUNDING_TOLERANCE = 1e-10


def nearest_in_cells(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Find the ``k`` nearest corpus rows in each query's cells, excluding the query's own id.

    Both inputs have ``vec_id``, ``vector`` and ``cell``; a query has one row per cell to search.
    The result has ``query_id``, ``rank``, ``vec_id`` and the Euclidean distance as ``score``.
    """

    def tag_side(df: DataFrame, is_corpus: bool) -> DataFrame:
        roles = [F.lit(is_corpus).alias("host"), F.lit(not is_corpus).alias("guest")]
        return df.select("cell", F.col("vec_id").alias("node"), "vector", *roles)

    tiles = with_tiles(
        tag_side(corpus, True).union(tag_side(queries, False)), tile_rows
    )
    schema = "query_id long, vec_id long, score double"
    per_tile = map_groups(tiles, "tile", partial(_nearest_in_tile, k), schema)
    ranked = top_per_group(
        per_tile, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def exact_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Run a tiled brute-force search of the whole corpus for each query."""
    single_cell_dfs = (df.withColumn("cell", F.lit(0)) for df in (queries, corpus))
    return nearest_in_cells(*single_cell_dfs, k, tile_rows)


def _nearest_in_tile(k: int, tile: pa.RecordBatch) -> Columns:
    ids, is_corpus, is_query = columns_to_numpy(tile, "node", "host", "guest")
    vectors = blobs_to_matrix(tile["vector"], np.float64)
    corpus_ids = ids[is_corpus]
    corpus_vectors = vectors[is_corpus]
    query_indices = np.flatnonzero(is_query & is_corpus.any())
    scaled = vectors * unit_scale(np.abs(vectors).max())
    sq_norms = (scaled**2).sum(axis=1)
    scaled_corpus = scaled[is_corpus]

    results = [(ids[:0], ids[:0], np.empty(0))]
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        # Use dot products to prune rows that cannot be in the top k.
        batch = query_indices[start : start + _QUERY_BATCH_SIZE]
        approx_scores = sq_norms[is_corpus] - 2 * scaled[batch] @ scaled_corpus.T
        kth = min(k, len(corpus_ids) - 1)
        cutoffs = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            + _ROUNDING_TOLERANCE * sq_norms.max()
        )
        for query, is_candidate in zip(
            batch, approx_scores <= cutoffs[:, None], strict=True
        ):
            candidates = np.flatnonzero(is_candidate & (corpus_ids != ids[query]))
            distances = _lengths(corpus_vectors[candidates] - vectors[query])
            top_k = np.lexsort((corpus_ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), ids[query]),
                    corpus_ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return dict(zip(("query_id", "vec_id", "score"), columns, strict=True))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    scale = unit_scale(np.abs(vectors).max(axis=1))
    return np.sqrt(((vectors * scale[:, None]) ** 2).sum(axis=1)) / scale
