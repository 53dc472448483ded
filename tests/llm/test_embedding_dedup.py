"""Test the pigeonhole similarity join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpora import (
    VECTOR_SCHEMA,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql
from tierhouse.llm import jobs, jobs_sql
from tierhouse.llm.dedup.embeddings import find_similar_vectors


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(64, 4_096), (21, 24)])
def test_finds_each_similar_pair_exactly_once(
    frame, as_if_large, dimensions, tile_rows
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimensions))[
        np.maximum(rng.integers(-15, 30, size=700), 0)
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(
        0.1, 0.5, size=(700, 1)
    )
    vectors *= rng.uniform(0.1, 10, size=(700, 1))
    vectors[600:] = vectors[rng.integers(10, size=100)]
    labels = rng.integers(2, size=700)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )
    df = frame(
        list(zip(range(700), vectors.tolist(), labels.tolist(), strict=True)),
        VECTOR_SCHEMA,
    )
    assert sorted(find_similar_vectors(df, 0.93, tile_rows=tile_rows).collect()) == [
        (node, adjacency[node].sum(), component_ids[node], component_ids[node] == node)
        for node in range(700)
    ]


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [1e300, 0.0], 1),
        (4, [1e-300, 0.0], 1),
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
    ]
    rows += [(8, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    actual = find_similar_vectors(
        with_conflicting_columns(frame(rows, VECTOR_SCHEMA)), 0.6
    ).collect()
    singletons = [(node, 0, node, True) for node in (None, 5, 6, 7, 8, *range(10, 22))]
    assert len(actual) == 21
    assert set(actual) == {
        *singletons,
        *[(node, 3, 1, node == 1) for node in (1, 2, 3, 4)],
    }


def test_empty_input_returns_no_rows(frame):
    assert find_similar_vectors(frame([], VECTOR_SCHEMA), 0.93).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.duplicate_embeddings(spark, data_dir)
    assert_matches_sql(result_df, jobs_sql.EMBEDDING_GROUPS, data_dir)
