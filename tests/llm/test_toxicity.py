"""Test weakly supervised toxicity classification. The abusive texts and slang are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import TEXT_SCHEMA, replace_random_words, prose
from tierhouse.llm import jobs
from tierhouse.llm.filters.label_model import LabelModel
from tierhouse.llm.filters.terms import TermFinder, select_discriminative_terms
from tierhouse.llm.filters.toxicity import fit_toxicity_model, toxicity_score
from tierhouse.runtime import TooManyRowsError

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "scum", "moron", "trash"]


def make_toxic_text(seed, toxic_words):
    rng = random.Random(seed)
    words = prose(seed).split()
    for word in rng.choices(toxic_words, k=3):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_label_model_recovers_accuracies_and_downweights_duplicate_votes_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(60_000) < 0.3
    rates = np.array(
        [[0.03, 0.05, 0.1, 0.02, 0.2, 0.3], [0.85, 0.8, 0.75, 0.6, 0.5, 0.3]]
    )
    votes = rng.random((len(labels), 6)) < rates[labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_labels = (patterns.sum(axis=1) >= 3).astype(float)
    model = LabelModel.fit(
        patterns, counts, initial_labels, np.zeros(len(counts), bool)
    )

    assert model.prior[1] == pytest.approx(0.3, abs=0.03)
    assert model.accuracies() == pytest.approx(
        [labels[vote].mean() for vote in votes.T], abs=0.06
    )
    assert model.correlations()[4, 6] > 0.95
    assert abs(model.correlations()[0, 5]) < 0.05
    accuracy = ((model.posterior(votes) > 0.5) == labels).mean()
    assert (
        accuracy
        > 0.95
        > max(((votes.sum(axis=1) >= n) == labels).mean() for n in range(8))
    )


def test_terms_match_whole_words_and_prefixes_case_insensitively():
    finder = TermFinder(["fool", "crétin*", "ox"])
    text_ids, term_ids, lengths = finder.find(
        pa.array(["“FOOL”, foolish ox", "", "des CRÉTINS,crét oxen"])
    )
    matches = sorted(
        zip(text_ids.tolist(), (finder.terms[i] for i in term_ids), strict=True)
    )
    assert matches == [(0, "fool"), (0, "ox"), (2, "crétin*")]
    assert list(lengths) == [3, 0, 4]


def test_learns_unlisted_slang_without_bias_from_toxic_near_duplicates(frame):
    slang = [f"grok{suffix}" for suffix in ("a", "en", "ish", "o", "ul")]
    texts = [make_toxic_text(n, slang if n % 2 else INSULTS) for n in range(60)]
    texts += [replace_random_words(texts[0], 3, seed) for seed in range(200)]
    toxic_count = len(texts)
    texts += [prose(n) for n in range(100, 500)]
    labels = [(i, int(i < toxic_count)) for i in range(0, len(texts), 3)]
    labels += [(None, 1), (1, None), *labels[:5]]
    model = fit_toxicity_model(
        frame(list(enumerate(texts)), TEXT_SCHEMA), frame(labels, LABEL_SCHEMA)
    )

    unseen = [make_toxic_text(900, ["grokitz"]), make_toxic_text(901, INSULTS)]
    assert model.scores(pa.array(unseen)).min() > 0.5
    assert model.scores(pa.array([prose(n) for n in range(902, 1_000)])).max() < 0.3


def test_discriminative_terms_are_never_silently_truncated(frame):
    rng = random.Random(0)
    slang = ["".join(rng.choices("bcdfghjqvwxyz", k=10)) for _ in range(300)]
    texts = [" ".join(rng.sample(slang, 60)) for _ in range(120)] + [
        *map(prose, range(1_000))
    ]
    labels = [(i, int(i < 120)) for i in range(len(texts))]
    model = fit_toxicity_model(
        frame(list(enumerate(texts)), TEXT_SCHEMA), frame(labels, LABEL_SCHEMA)
    )
    assert set(slang) <= set(model.panel.feature_names)

    examples = frame(
        [(texts[i], float(label)) for i, label in labels], "text string, target double"
    )
    with pytest.raises(TooManyRowsError):
        select_discriminative_terms(examples, max_terms=2_000)


def test_falls_back_to_rule_based_labelling_functions_without_labels(frame):
    texts = [
        make_toxic_text(n, INSULTS) if n % 8 == 0 else prose(n) for n in range(240)
    ]
    model = fit_toxicity_model(
        frame(list(enumerate(texts)), TEXT_SCHEMA), frame([], LABEL_SCHEMA)
    )
    toxic_score, clean_score = model.scores(
        pa.array([make_toxic_text(999, INSULTS), prose(999)])
    )
    assert toxic_score > 0.5 > 0.1 > clean_score


def test_edge_case_and_empty_training_data_produce_low_scores(frame, odd_docs, no_docs):
    for train_df in (odd_docs, no_docs):
        model = fit_toxicity_model(train_df, frame([(-7, 0), (-1, 0)], LABEL_SCHEMA))
        scores = [row[0] for row in odd_docs.select(toxicity_score(model)).collect()]
        assert len(scores) == odd_docs.count()
        assert 0 <= min(scores) <= max(scores) < 0.3
        assert no_docs.select(toxicity_score(model)).collect() == []


def test_job_is_accurate_on_held_out_labels(spark, data_dir, corpus):
    rows = jobs.toxicity_scores(spark, data_dir).toPandas().merge(corpus)
    assert len(rows) == len(corpus)
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.3)).all()
    held_out = rows[rows.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.75
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03
