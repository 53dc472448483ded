"""Test segmentation sampling against exhaustive enumeration and SentencePiece."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import TEXT_SCHEMA, prose
from tierhouse.llm import jobs
from tierhouse.llm.tokens.encoding import tokenizer_path
from tierhouse.llm.tokens.gumbel import sample_paths
from tierhouse.llm.tokens.lattice import PieceModel
from tierhouse.llm.tokens.pieces import decode_pieces, sample_segmentations


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(jobs.PIECE_TOKENIZER), smoothing=0.1)


def enumerate_segmentations(processor, model, text):
    """Return a mapping from every possible segmentation of the text to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from ((piece_id, *tail) for tail in segment(suffix[length:]))

    segmentations = segment(processor.normalize(text))
    weights = {
        ids: math.exp(model.log_weights[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(model, texts, k):
    """Return up to ``k`` samples per text as ``(ids, log_prob, log_inclusion)`` tuples."""
    lattice = model.lattice(pa.array(texts))
    samples_by_text = [[] for _ in texts]
    samples, thresholds = sample_paths(lattice, np.arange(len(texts)), k)
    for sample in samples:
        paths = np.split(sample.pieces, sample.offsets)[1:-1]
        scores = zip(sample.log_probs, sample.log_inclusions(thresholds), strict=True)
        for text_index, path, score in zip(sample.texts, paths, scores, strict=True):
            samples_by_text[text_index].append((tuple(path.tolist()), *score))
    return samples_by_text


def test_large_k_returns_each_segmentation_once(processor, model):
    texts = ["a cat", "there", "I"]
    for text, samples in zip(texts, draw_samples(model, texts, 60), strict=True):
        exact = enumerate_segmentations(processor, model, text)
        assert len(samples) == len(exact)
        assert {
            ids: math.exp(log_prob) for ids, log_prob, _ in samples
        } == pytest.approx(exact)
        assert all(log_inclusion == 0 for *_, log_inclusion in samples)


def test_samples_without_replacement_with_unbiased_weights(processor, model):
    exact = enumerate_segmentations(processor, model, "to be")
    trials = 40_000
    pair_freqs, estimates = Counter(), Counter()
    for samples in draw_samples(model, ["to be"] * trials, 3):
        pair_freqs[samples[0][0], samples[1][0]] += 1 / trials
        for ids, log_prob, log_inclusion in samples:
            estimates[ids] += math.exp(log_prob - log_inclusion) / trials
    for (first, second), freq in pair_freqs.items():
        assert freq == pytest.approx(
            exact[first] * exact[second] / (1 - exact[first]), abs=0.005
        )
    assert estimates == pytest.approx(exact, abs=0.005)


@settings(max_examples=50)
@given(
    st.lists(
        st.text(min_size=1) | st.text("ab ▁\n", min_size=1), min_size=1, max_size=5
    )
)
def test_samples_are_distinct_and_sentencepiece_decodes_them(processor, model, texts):
    for text, samples in zip(texts, draw_samples(model, texts, 4), strict=True):
        assert len({ids for ids, *_ in samples}) == len(samples) > 0
        assert {processor.decode(list(ids)) for ids, *_ in samples} == {text}


def test_samples_depend_on_id_and_seed_but_not_on_partitioning(frame, model):
    def collect_samples(docs, seed=0):
        return sorted(sample_segmentations(docs, model, 2, seed).collect())

    docs = frame([(n, prose(n % 10, 30)) for n in range(40)], TEXT_SCHEMA)
    baseline = collect_samples(docs.coalesce(1))
    assert (
        collect_samples(docs.repartition(7))
        == baseline
        != collect_samples(docs, seed=1)
    )
    assert len({tuple(row.ids) for row in baseline}) == 80


def test_edge_case_rows_round_trip_and_empty_input_returns_no_rows(
    model, odd_docs, no_docs
):
    samples = sample_segmentations(odd_docs, model, 2)
    decoded = samples.select(
        "doc_id", decode_pieces("ids", model), "round_trip"
    ).collect()
    rows = [(row.doc_id, row.text or "", True) for row in odd_docs.collect()]
    assert Counter(map(tuple, decoded)) == Counter(
        rows + [row for row in rows if row[1]]
    )
    assert sample_segmentations(no_docs, model, 2).isEmpty()


def test_decoding_handles_special_null_and_invalid_ids(frame, processor, model):
    hello = processor.encode("Hello  wörld")
    rows = [
        [1, *hello, 2],
        None,
        [],
        [*hello, None, 99_999],
        [processor.piece_to_id("<0xC3>")],
    ]
    decoded = frame([(ids,) for ids in rows], "ids array<int>").select(
        decode_pieces("ids", model)
    )
    expected = ["Hello  wörld", None, "", "Hello  wörld ⁇  ⁇ ", "�"]
    assert [row[0] for row in decoded.collect()] == expected


def test_job_samples_distinct_segmentations_per_document(
    spark, data_dir, corpus, processor
):
    rows = jobs.sampled_segmentations(spark, data_dir).toPandas().merge(corpus)
    assert set(rows.doc_id) == set(corpus.doc_id)
    assert set(rows.doc_id[rows.text.str.len() > 5].value_counts()) == {
        jobs.SEGMENTATIONS
    }
    assert not rows.assign(ids=rows.ids.map(tuple)).duplicated(["doc_id", "ids"]).any()
    assert processor.decode([list(map(int, ids)) for ids in rows.ids]) == list(
        rows.text
    )
    assert rows.round_trip.all()
