"""Test source mixing: token flows against exhaustive search, and sampling against quotas."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import reference_split_words
from tests.support import collect_multiset
from tierhouse.llm import jobs
from tierhouse.llm.mixing.flow import capped_targets, route_tokens
from tierhouse.llm.mixing.mixture import sample_mix, plan_mix, word_counts
from tierhouse.runtime import TooManyRowsError

DOC_SIZE_SCHEMA = "doc_id long, sources array<string>, size long"


def test_redistributes_excess_until_all_targets_are_within_caps():
    weights = {"a": 3, "b": 2, None: 1, "c": 0}
    caps = {"a": 10, "b": 50, None: 500, "c": 9}
    assert capped_targets(weights, caps, 120) == {"a": 10, "b": 50, None: 60, "c": 0}


@settings(max_examples=60)
@given(
    st.lists(st.integers(1, 2), min_size=3, max_size=3),
    st.tuples(*[st.integers(0, 5)] * 3),
)
def test_route_tokens_finds_min_cost_max_flow(token_counts, targets):
    sizes = dict(zip([("a", "b"), ("b", "c"), ("a",)], token_counts, strict=True))
    quotas = dict(zip("abc", targets, strict=True))
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), tokens in zip(arcs, arc_flows, strict=True):
            outflow[pattern] += tokens
            inflow[source] += tokens
        is_feasible = inflow <= Counter(quotas) and all(
            outflow[p] <= 2 * sizes[p] for p in sizes
        )
        cost = sum(token // sizes[p] for p in sizes for token in range(outflow[p]))
        return is_feasible, sum(arc_flows), -cost

    flows = route_tokens(sizes, quotas, max_epochs=2, steps=1)
    best_score = max(
        map(
            score_flow, product(*(range(2 * sizes[pattern] + 1) for pattern, _ in arcs))
        )
    )
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_allocates_shared_documents_to_avoid_oversampling():
    flows = route_tokens(
        {("a", "b"): 80, ("a",): 800, ("b",): 80}, {"a": 700, "b": 160}, 3
    )
    assert flows == {("a", "b"): {"b": 80}, ("a",): {"a": 700}, ("b",): {"b": 80}}


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(frame, as_if_large):
    rng = random.Random(0)
    patterns = [["web"]] * 8 + [
        ["web", "news"],
        ["news", "web", "web"],
        ["books", None],
        [None],
    ]
    rows = [(n, rng.choice(patterns), rng.randrange(1, 40)) for n in range(2_000)]
    sizes_df = frame(
        [*rows, (-1, None, 5), (-2, [], 5), (-3, ["web"], None), (-4, ["x"], 5)],
        DOC_SIZE_SCHEMA,
    )
    plan = plan_mix(sizes_df, {"web": 2, "news": 3, "books": 1, None: 2})
    mix = sample_mix(sizes_df, plan).collect()

    sampled_tokens, copy_counts = Counter(), {}
    for row in mix:
        assert set(row.drawn_for) <= set(row.sources)
        for source in row.drawn_for:
            sampled_tokens[source] += row.size
        copy_counts.setdefault(tuple(row.sources), set()).add(row.copies)
    assert not plan.shortfalls()
    assert all(
        abs(sampled_tokens[source] - target) <= 60
        for source, target in plan.targets.items()
    )
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 3
        for counts in copy_counts.values()
    )
    assert [row.copies for row in mix if row.doc_id < 0] == [0] * 4

    baseline = {(row.doc_id, row.copies): 1 for row in mix}
    assert (
        collect_multiset(
            sample_mix(sizes_df.repartition(5), plan).select("doc_id", "copies")
        )
        == baseline
    )
    assert (
        collect_multiset(sample_mix(sizes_df, plan, seed=1).select("doc_id", "copies"))
        != baseline
    )


def test_plan_reports_shortfalls_and_enforces_pattern_limit(frame):
    sizes_df = frame([(1, ["a", "b"], 10), (2, ["c"], 10)], DOC_SIZE_SCHEMA)
    assert plan_mix(sizes_df, {"a": 1, "b": 1}, max_epochs=1).shortfalls().total() == 10
    with pytest.raises(TooManyRowsError):
        plan_mix(sizes_df, {}, max_patterns=1)


def test_preserves_edge_case_rows_and_handles_empty_input(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        sizes_df = word_counts(docs.withColumn("sources", F.array("source")))
        mix_df = sample_mix(sizes_df, plan_mix(sizes_df, jobs.rotating_weights))
        expected = Counter(
            (row.doc_id, len(reference_split_words(row.text))) for row in docs.collect()
        )
        assert collect_multiset(mix_df.select("doc_id", "size")) == expected


def test_job_samples_each_source_within_half_a_document_of_target(
    spark, data_dir, corpus
):
    rows = jobs.source_mix(spark, data_dir).toPandas().merge(corpus)
    assert list(rows["size"]) == [
        len(reference_split_words(text)) for text in rows.text
    ]
    assert len(rows) == len(corpus)
    assert (rows.taken <= 3 * rows["size"]).all()
    targets_per_weight = []
    for i, (_, source_rows) in enumerate(rows.groupby("source")):
        ((size, target),) = set(
            zip(source_rows.source_size, source_rows.target, strict=True)
        )
        assert size == source_rows["size"].sum()
        assert (
            abs(source_rows.taken.sum() - target) <= source_rows["size"].max() / 2 + 1
        )
        targets_per_weight += [target / (i % 3 + 1)] * (target < 3 * size)
    assert targets_per_weight == pytest.approx(
        [targets_per_weight[0]] * len(targets_per_weight)
    )
    assert rows.groupby("source").target.first().sum() == pytest.approx(
        rows["size"].sum()
    )
