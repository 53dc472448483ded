"""Test word splitting, tiling, connected components and sampling against Python references."""

import mmap
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import reference_split_words, reference_connected_components
from tests.support import collect_multiset
from tierhouse.llm.common import components, tables
from tierhouse.llm.common.batches import map_batches, slice_text_batches
from tierhouse.llm.common.tiles import with_tiles
from tierhouse.llm.common.words import WordBatch
from tierhouse.runtime import settings


@given(st.lists(st.text("aaaaAb \n\x00é😀", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    batch = WordBatch.of(pa.array(["cut off", *texts])[1:])
    assert [batch.spelled(slice(*span)) for span in pairwise(batch.offsets)] == [
        reference_split_words(text) for text in texts
    ]
    words = batch.spelled(slice(None))
    hashes = batch.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_batch_slicing_preserves_rows_and_order():
    texts = ["x" * size for size in (0, 5_000, 10, 10, 900, 0, 3_000)]
    slices = list(
        slice_text_batches([pa.record_batch({"text": texts})], max_bytes=1_000)
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(len("".join(batch["text"].to_pylist()[1:])) <= 1_000 for batch in slices)


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(frame, as_if_large):
    rows = [
        (min(node % 9, 2), node, node % 2 == 0, node % 5 > 0) for node in range(300)
    ]
    rows_by_tile = defaultdict(list)
    input_df = frame(rows, "cell long, node long, host boolean, guest boolean")
    for row in with_tiles(input_df, capacity=20).collect():
        rows_by_tile[row.tile].append(row[:4])

    def get_candidate_pairs(group):
        return [
            (a[1], b[1])
            for a, b in product(group, group)
            if a[0] == b[0] and a[2] and b[3]
        ]

    assert Counter(
        pair for tile in rows_by_tile.values() for pair in get_candidate_pairs(tile)
    ) == Counter(get_candidate_pairs(rows))
    assert max(map(len, rows_by_tile.values())) < 70


def test_connected_components_on_chains_stars_and_random_edges(
    spark, frame, as_if_large, monkeypatch
):
    rng = random.Random(0)
    edges = [*pairwise(range(150)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(999, leaf) for leaf in range(500, 800)] + [(7, 7), (-1, 2**62)]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(220)
    ]
    monkeypatch.setattr(components, "_BATCHES_PER_STEP", 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = components.connected_components(
            frame(edges, components.EDGE_SCHEMA)
        ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(500)
    sample = collect_multiset(tables.bounded_sample(df, 20))
    assert sample.total() == len(sample) == 20
    assert (
        collect_multiset(tables.bounded_sample(df.union(df).repartition(3), 20))
        == sample
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_replicate_rows_applies_copy_counts_with_and_without_broadcast(
    spark, frame, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    copy_counts_df = frame(
        [(0, 0), (1, 3), (2, 1), (4, 1), (4, 2)], "key long, copies int"
    )
    replicated_df = tables.replicate_rows(
        spark.range(5).toDF("key"), F.col("key"), copy_counts_df
    )
    assert collect_multiset(replicated_df) == {(1,): 3, (2,): 1, (3,): 1, (4,): 1}


def test_map_batches_releases_freed_memory_to_os(spark, monkeypatch):
    def get_rss_mb():
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )

    retained_arrays, rss_peaks = [], []

    def allocate_arrays(_batches):
        # Retain a few arrays so that the heap cannot shrink automatically.
        arrays = [np.ones(8_192) for _ in range(3_200)]
        retained_arrays.extend(arrays[::-100])
        rss_peaks.append(get_rss_mb())
        yield {"n": [len(arrays)]}

    df = spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _df, func, _schema: list(func([]))
    )
    map_batches(df, allocate_arrays, "n long")
    assert get_rss_mb() < rss_peaks[0] - 150
