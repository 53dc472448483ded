"""Approximate nearest neighbours by learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is
trained to predict them. Each row is assigned to its most probable partition. A query probes several
of its most probable partitions, and their rows are reranked by exact distance. Distance is
undefined between vectors of different dimensions, so each dimension has its own partitions and
classifier.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import blobs_to_matrix, columns_to_numpy
from tierhouse.llm.common.batches import Batches, Columns, map_batches
from tierhouse.llm.common.tables import bounded_sample, materialize_and_free_shuffle
from tierhouse.llm.common.vectors import pack_vectors
from tierhouse.llm.search.partitioning import Router, partition_graph
from tierhouse.llm.search.reranking import exact_neighbours, nearest_in_cells
from tierhouse.runtime import create_local_dataframe

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_SAMPLE_ROWS_PER_PARTITION = 32
_ROUTING_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexSpec:
    """Settings for building the index of each vector dimension.

    Attributes:
        sample_rows: Maximum number of rows used to build the graph and train the classifier. An
            index of n rows has up to sqrt(n) partitions, and at most one per 32 sampled rows.
        neighbours: Number of edges per sampled row, and the k used to measure recall@k.
        target_recall: Recall to reach on the validation queries. Determines the number of probes.
        trial_queries: Maximum number of sampled rows held out from training as validation queries.
        tile_rows: Approximate number of rows, and of queries, that a task compares at a time.
    """

    sample_rows: int = 16_384
    neighbours: int = 10
    target_recall: float = 0.97
    trial_queries: int = 256
    tile_rows: int = 4_096


@dataclass(frozen=True)
class DimensionGroup:
    """A partitioned index over vectors of the same dimension.

    Attributes:
        rows: ``vec_id``, ``vector`` and ``cell`` (the partition id), stored in the shared folder.
        router: The classifier that predicts a vector's partition.
        sizes: Row count of each partition.
        probes: Number of partitions searched per query.
        recall: Fraction of the validation queries' true neighbours in the probed partitions.
    """

    spec: IndexSpec
    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int
    recall: float = 1.0

    def search(self, vectors: DataFrame, k: int) -> DataFrame:
        """Search the most probable partitions for each packed vector of this dimension."""
        routed = _route_vectors(vectors, self.router, self.sizes, self.probes, k + 1)
        return nearest_in_cells(routed, self.rows, k, self.spec.tile_rows)

    def search_all(self, vectors: DataFrame, k: int) -> DataFrame:
        """Find the exact nearest neighbours by brute force over all rows."""
        return exact_neighbours(vectors, self.rows, k, self.spec.tile_rows)


@dataclass(frozen=True)
class LearnedIndex:
    """An index over a table of embeddings, with ``groups`` keyed by vector dimension."""

    groups: dict[int, DimensionGroup]

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each ``(vec_id, embedding)`` query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Only rows with the query's
        dimension and a different id are eligible; if there are fewer than ``k``, all are returned.
        The score is the Euclidean distance in double precision, and ties are broken by ascending
        id. Queries that would be invalid for indexing return no rows.
        """
        return self._by_length(DimensionGroup.search, queries, k)

    def measure_recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of :meth:`search` against brute-force ground truth."""
        ground_truth = self._by_length(DimensionGroup.search_all, queries, k)
        join_keys = ["query_id", "vec_id"]
        joined = ground_truth.select(*join_keys).join(
            self.search(queries, k), join_keys, "left"
        )
        recall = F.avg(F.col("rank").isNotNull().cast("int"))
        return joined.agg(F.coalesce(recall, F.lit(1.0))).first()[0]

    def _by_length(
        self,
        search_fn: Callable[[DimensionGroup, DataFrame, int], DataFrame],
        queries: DataFrame,
        k: int,
    ) -> DataFrame:
        by_dim = _split_by_dimension(queries, "queries")
        results = [
            search_fn(self.groups[dim], by_dim[dim], k)
            for dim in by_dim
            if dim in self.groups
        ]
        return reduce(
            DataFrame.union,
            results
            or [create_local_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)],
        )


def build_index(embeddings: DataFrame, spec: IndexSpec | None = None) -> LearnedIndex:
    """Index all valid ``(vec_id, embedding)`` rows and measure recall against brute force.

    A row is skipped if its id or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite component. Each dimension is indexed separately, in sequence. Rows are
    deduplicated by id, keeping the one that sorts first. An empty index returns no results.
    """
    spec, by_dim = spec or IndexSpec(), _split_by_dimension(embeddings, "vectors")
    return LearnedIndex({dim: _build_group(rows, spec) for dim, rows in by_dim.items()})


def _split_by_dimension(embeddings: DataFrame, label: str) -> dict[int, DataFrame]:
    """Pack the valid vectors and return one DataFrame per dimension."""
    vectors = materialize_and_free_shuffle(pack_vectors(embeddings), label).filter(
        F.col("vector").isNotNull()
    )
    dim_col = (F.length("vector") / np.float64().nbytes).cast("int")
    dims = sorted(row[0] for row in vectors.select(dim_col).distinct().collect())
    return {dim: vectors.filter(dim_col == dim) for dim in dims}


def _build_group(vectors: DataFrame, spec: IndexSpec) -> DimensionGroup:
    sample = materialize_and_free_shuffle(
        bounded_sample(vectors, spec.sample_rows), "sample"
    )
    sample_size = sample.count()
    shuffled = sample.select("vec_id").orderBy(F.xxhash64("vec_id"))
    validation_ids = shuffled.limit(
        min(spec.trial_queries, sample_size // 8)
    ).toArrow()["vec_id"]
    is_validation = F.col("vec_id").isin(validation_ids.to_pylist())
    max_partitions = min(
        math.sqrt(vectors.count()), sample_size / _MIN_SAMPLE_ROWS_PER_PARTITION
    )
    depth = max(math.floor(math.log2(max_partitions)), 0)
    router = _fit_router(sample.filter(~is_validation), depth, spec)

    num_partitions = 1 << depth
    rows = materialize_and_free_shuffle(
        _route_vectors(vectors, router, np.zeros(num_partitions), probes=1).drop(
            "probe"
        ),
        "index",
    )
    sizes = np.bincount(
        *columns_to_numpy(rows.groupBy("cell").count().toArrow(), "cell", "count"),
        num_partitions,
    )
    return _calibrate_probes(
        DimensionGroup(spec, rows, router, sizes, num_partitions),
        sample.filter(is_validation),
    )


def _fit_router(sample: DataFrame, depth: int, spec: IndexSpec) -> Router:
    graph = exact_neighbours(sample, sample, spec.neighbours, spec.tile_rows).toArrow()
    graph = graph.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    nodes = sample.toArrow().sort_by("vec_id")
    edges = np.searchsorted(
        nodes["vec_id"].to_numpy(), columns_to_numpy(graph, "query_id", "vec_id")
    )
    labels = partition_graph(edges, len(nodes), depth)
    vectors = blobs_to_matrix(nodes["vector"].combine_chunks(), np.float64)
    return Router.fit(vectors, edges, labels, 1 << depth)


def _route_vectors(
    vectors: DataFrame,
    router: Router,
    sizes: np.ndarray,
    probes: int,
    min_rows: int = 0,
) -> DataFrame:
    """Emit one row per vector and top-ranked partition, probing more to cover ``min_rows`` rows."""

    def route(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                rows = batch.slice(start, _ROUTING_BATCH_SIZE)
                ranking = np.argsort(
                    -router.logits(blobs_to_matrix(rows["vector"], np.float64))
                )
                rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
                row, probe = np.nonzero(
                    (np.arange(len(sizes)) < probes) | (rows_before < min_rows)
                )
                columns = {name: rows[name].take(row) for name in ("vec_id", "vector")}
                yield columns | {"cell": ranking[row, probe], "probe": probe + 1}

    return map_batches(
        vectors, route, "vec_id long, vector binary, cell long, probe long"
    )


def _calibrate_probes(
    index: DimensionGroup, validation_queries: DataFrame
) -> DimensionGroup:
    """Return the index with the fewest probes that meet the target recall on the validation set."""
    spec = index.spec
    ground_truth = exact_neighbours(
        validation_queries, index.rows, spec.neighbours, spec.tile_rows
    )
    true_cells = index.rows.select("vec_id", "cell").join(
        F.broadcast(ground_truth), "vec_id"
    )
    routes = _route_vectors(validation_queries, index.router, index.sizes, index.probes)
    matched = true_cells.join(
        routes.withColumnRenamed("vec_id", "query_id"), ["query_id", "cell"]
    )
    required_probes = matched.select("probe").toArrow()["probe"].to_numpy()
    if not len(required_probes):
        return index
    probes = int(np.quantile(required_probes, spec.target_recall, method="higher"))
    return replace(
        index, probes=probes, recall=float(np.mean(required_probes <= probes))
    )
