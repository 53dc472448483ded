"""Test language identification on held-out texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import SYLLABLES, TEXT_SCHEMA, prose
from tests.support import collect_multiset, values
from tierhouse.llm import jobs
from tierhouse.llm.filters.language import (
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tierhouse.runtime import TooManyRowsError, create_local_dataframe


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(prose(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(15)]
    return create_local_dataframe(
        spark, [*rows, (None, "aa"), ("text", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 11), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count, distance):
    codewords = make_codewords(count)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(count, 1)].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_identifies_monolingual_texts_and_flags_mixed_texts_as_ambiguous(frame, model):
    texts = [prose(99, 12, lang) for lang in SYLLABLES]
    mixed_texts = [
        prose(1, num_words, "bb") + prose(1, 200 - num_words, "cc")
        for num_words in range(60, 140, 2)
    ]
    rows = sorted(
        identify_languages(
            frame(list(enumerate(texts + mixed_texts)), TEXT_SCHEMA), model
        ).collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in rows[:4]] == [
        (lang, False) for lang in SYLLABLES
    ]
    least_confident = min(rows[4:], key=lambda row: row.score)
    assert least_confident.ambiguous
    assert {least_confident.lang_pred, least_confident.runner_up} == {"bb", "cc"}


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    margins = model.margins(pa.array([prose(99, 50, lang) for lang in SYLLABLES]))
    assert np.array_equal(np.sign(margins), model.codewords)
    for flip in 1 - 2 * np.eye(margins.shape[1]):
        assert list(model.probabilities(margins * flip).argmax(axis=1)) == [0, 1, 2, 3]

    differing_bits = np.flatnonzero(model.codewords[0] != model.codewords[1])
    ambiguous_margins = 5.0 * model.codewords[:1]
    reliability = model.reliability.copy()
    ambiguous_margins[0, differing_bits[:2]] *= -1
    reliability[1, differing_bits[2:]] = 0
    assert (
        replace(model, reliability=reliability)
        .probabilities(ambiguous_margins)
        .argmax()
        == 1
    )


def test_texts_without_letters_are_undetermined_and_edge_case_rows_are_preserved(
    frame, model, odd_docs, no_docs
):
    texts = [None, "", "12 + 3", "… 😀 €"]
    result_df = identify_languages(frame(list(enumerate(texts)), TEXT_SCHEMA), model)
    assert collect_multiset(result_df.drop("doc_id")) == {("und", 0.0, None, True): 4}
    assert values(identify_languages(odd_docs, model), "doc_id") == values(
        odd_docs, "doc_id"
    )
    assert identify_languages(no_docs, model).isEmpty()


def test_predictions_are_independent_of_batching(model):
    texts = ["ka", "", prose(0, 5, "dd"), "x"]
    unbatched_margins = np.concatenate(
        [model.margins(pa.array([text])) for text in texts]
    )
    assert np.array_equal(model.margins(pa.array(texts)), unbatched_margins)


@pytest.mark.parametrize(("known", "answer"), [([], "und"), (["cc"], "cc")])
def test_predicts_with_zero_or_one_training_language(frame, examples, known, answer):
    model = fit_language_model(examples.where(F.col("lang").isin(known)))
    assert values(
        identify_languages(frame([(1, "word")], TEXT_SCHEMA), model), "lang_pred"
    ) == [answer]


def test_raises_on_too_many_languages(examples):
    with pytest.raises(TooManyRowsError):
        fit_language_model(examples, max_languages=3)


def test_job_is_accurate_on_held_out_documents(spark, data_dir, corpus):
    predictions = jobs.language_predictions(spark, data_dir).toPandas().merge(corpus)
    assert len(predictions) == len(corpus)
    assert predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
