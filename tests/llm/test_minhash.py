"""Test near-duplicate detection against exact pairwise Jaccard similarity of shingle sets."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    TEXT_SCHEMA,
    replace_random_words,
    reference_split_words,
    prose,
    reference_connected_components,
)
from tests.support import assert_matches_sql, collect_multiset, values
from tierhouse.llm import jobs, jobs_sql
from tierhouse.llm.dedup.minhash import drop_near_duplicates, find_near_duplicates
from tierhouse.llm.dedup.sketches import MinHash


def make_shingles(text, width):
    words = reference_split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_dedup(texts, width):
    shingle_sets = [make_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


@pytest.mark.parametrize(
    ("width", "tile_weight"), [(2, 1_000_000), (2, 4_000), (5, 30_000)]
)
def test_duplicate_groups_match_brute_force(frame, as_if_large, width, tile_weight):
    texts = [replace_random_words(prose(0), i % 14, i) for i in range(120)]
    texts += [replace_random_words(prose(1 + i % 25), i % 8, i) for i in range(100)]
    texts += [prose(99, 100) + " " + prose(100 + i, 6 + i // 3) for i in range(40)]
    for step in range(30):
        texts.append(replace_random_words(texts[-1], 2, step))
    result_df = find_near_duplicates(
        frame(list(enumerate(texts)), TEXT_SCHEMA), MinHash(width), tile_weight
    )
    assert sorted(result_df.collect()) == brute_force_dedup(texts, width)


def test_handles_short_texts_case_whitespace_and_threshold_boundary(frame):
    texts = [
        "a b c d e",
        "A\tb  c\nd e f",
        "a b c d e f g h",
        "one",
        " ONE ",
        "one one",
        "É",
        "é",
    ]
    texts += ["", " ", None, "x y", "x y"]
    actual = sorted(
        find_near_duplicates(
            frame(list(enumerate(texts)), TEXT_SCHEMA), MinHash(2)
        ).collect()
    )
    assert actual == brute_force_dedup(texts, 2)
    assert [row.doc_id for row in actual if not row.kept] == [1, 4]


def test_odd_sketches_estimate_high_similarities_accurately():
    minhash, base_text = MinHash(2), prose(0, 400)
    texts = [
        base_text,
        *(replace_random_words(base_text, edits, edits) for edits in range(40)),
        prose(1, 400),
    ]
    sketches = minhash.odd_sketches(
        minhash.min_hashes(*minhash.shingle_sets(pa.array(texts)))
    )
    base_set, *other_sets = (make_shingles(text, 2) for text in texts)
    exact_jaccard = np.array(
        [len(base_set & other) / len(base_set | other) for other in other_sets]
    )
    errors = (minhash.estimate(sketches[0], sketches[1:]) - exact_jaccard)[:-1]
    assert np.abs(errors).max() < 0.06
    assert abs(errors.mean()) < 0.015
    assert not minhash.may_link(sketches[0], sketches[-1])


def test_preserves_edge_case_rows(odd_docs):
    result_df = find_near_duplicates(odd_docs)
    assert collect_multiset(result_df.select("doc_id")) == collect_multiset(
        odd_docs.select("doc_id")
    )
    assert all(
        row.kept and row.component_id == row.doc_id for row in result_df.collect()
    )


def test_keeps_one_row_per_duplicate_group_and_id(odd_docs):
    null_id_copy_df = odd_docs.filter("doc_id = -4").replace(-4, None, "doc_id")
    deduplicated_df = drop_near_duplicates(odd_docs.union(null_id_copy_df))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert values(deduplicated_df, "doc_id") == [None, None, *range(-8, 0)]


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.duplicate_documents(spark, data_dir)
    assert_matches_sql(result_df, jobs_sql.DOCUMENT_GROUPS, data_dir)
