"""Test the learned index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import VECTOR_SCHEMA, with_conflicting_columns
from tierhouse.llm import jobs
from tierhouse.llm.search.learned_index import IndexSpec, build_index
from tierhouse.llm.search.partitioning import partition_graph


def validate_and_compute_recall(results, vectors):
    """Validate the ranks and scores of each query's top 10 results and return mean recall@10."""
    recalls = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert list(neighbours["rank"]) == list(range(1, 11))
        assert neighbours.score.is_monotonic_increasing
        assert list(neighbours.score) == pytest.approx(
            distances[neighbours.vec_id], rel=1e-12
        )
        recalls.append(neighbours.vec_id.isin(np.argsort(distances)[1:11]).mean())
    return np.mean(recalls)


def test_partitions_are_balanced_and_follow_graph_communities():
    rng = np.random.default_rng(0)
    nodes = np.repeat(np.arange(400), 8)
    edges = np.stack([nodes, 4 * rng.integers(100, size=len(nodes)) + nodes % 4])
    partition_ids = partition_graph(edges, 400, halvings=2)
    assert list(np.bincount(partition_ids)) == [100] * 4
    assert (partition_ids[edges[0]] == partition_ids[edges[1]]).mean() > 0.95


def test_index_trained_on_sample_finds_clustered_vectors_with_few_probes(
    frame, as_if_large
):
    rng = np.random.default_rng(0)
    vectors = 3 * rng.normal(size=(40, 16))[rng.integers(40, size=3_000)]
    vectors += 100 + rng.normal(size=vectors.shape)
    df = frame(
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], VECTOR_SCHEMA
    )
    index = build_index(df, IndexSpec(sample_rows=1_200, tile_rows=400))
    (group,) = index.groups.values()
    assert (len(group.sizes), group.sizes.sum()) == (32, 3_000)
    assert group.probes <= 6

    queries = df.where("vec_id % 20 = 0")
    recall = validate_and_compute_recall(index.search(queries).toPandas(), vectors)
    assert recall == pytest.approx(index.measure_recall(queries))
    assert recall >= 0.9


def test_duplicate_vectors_are_split_into_tiles_and_ties_break_by_lowest_id(
    frame, as_if_large
):
    df = frame(
        [(n, [1.0, 2.0 + (n % 3 > 0) * n], 0) for n in range(900)], VECTOR_SCHEMA
    )
    results = build_index(df, IndexSpec(tile_rows=100)).search(
        df.where("vec_id = 6"), k=4
    )
    assert sorted(results.collect()) == [
        (6, 1, 0, 0),
        (6, 2, 3, 0),
        (6, 3, 9, 0),
        (6, 4, 12, 0),
    ]


def test_invalid_vectors_are_ignored_and_small_index_returns_all_neighbours(frame):
    unusable = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(10 + i, vector, None) for i, vector in enumerate(unusable)] + [
        (None, [1.0, 1.0], 0)
    ]
    rows += [
        (1, [1.0, 1.0], 0),
        (2, [4.0, 5.0], 0),
        (2, [4.0, 5.0], 0),
        (3, [1e200, 1.0], None),
    ]
    df = with_conflicting_columns(frame(rows, VECTOR_SCHEMA))
    results = build_index(df).search(df.where("vec_id IS NULL OR vec_id NOT IN (2, 3)"))
    assert sorted(results.collect()) == [(1, 1, 2, 5.0), (1, 2, 3, 1e200)]


def test_search_matches_only_vectors_of_same_dimension(frame):
    vectors = [[1.0, 1.0], [4.0, 5.0], [9.0, 5.5], [1.0, 1.0, 1.0], [2.0, 3.0, 3.0]]
    df = frame([(i, vector, 0) for i, vector in enumerate(vectors)], VECTOR_SCHEMA)
    index = build_index(df)
    results = index.search(df.where("vec_id != 2"), k=1)
    assert sorted(results.collect()) == [
        (0, 1, 1, 5),
        (1, 1, 0, 5),
        (3, 1, 4, 3),
        (4, 1, 3, 3),
    ]

    unmatched_df = index.search(frame([(9, [1.0], 0)], VECTOR_SCHEMA))
    assert (unmatched_df.collect(), unmatched_df.dtypes) == ([], results.dtypes)


@pytest.mark.parametrize("size", [0, 1])
def test_search_is_empty_when_index_has_no_other_vectors(frame, size):
    query = frame([(1, [1.0], 0)], VECTOR_SCHEMA)
    assert build_index(query.limit(size)).search(query).isEmpty()


def test_job_reaches_90_percent_recall(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    results = jobs.nearest_neighbours(spark, data_dir).toPandas()
    assert set(results.query_id) == set(embeddings.vec_id[embeddings.vec_id % 100 == 0])
    assert (
        validate_and_compute_recall(
            results, np.stack(embeddings.embedding).astype(float)
        )
        >= 0.9
    )
