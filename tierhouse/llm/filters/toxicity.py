"""Score toxicity using weak supervision.

1. Handwritten lexicons and patterns vote on every document, along with lexicons mined from the
   labelled documents. Mined lexicons cover slang and languages that the handwritten ones miss.
2. A generative label model learns the voters' accuracies and correlations from those votes.
3. Its posteriors label a sample of the corpus, on which a logistic regression is trained. This
   classifier weights individual terms, including ones outside the lexicons, and is the only
   model needed for scoring.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import (
    blobs_to_matrix,
    columns_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_blobs,
    to_lists,
)
from tierhouse.llm.common.batches import (
    Columns,
    document_id,
    map_texts,
    release_memory,
    slice_text_batches,
    sanitized_text,
)
from tierhouse.llm.common.descent import minimize_adam
from tierhouse.llm.common.tables import (
    bounded_sample,
    join_narrow,
    materialize_and_free_shuffle,
)
from tierhouse.llm.dedup.sketches import MinHash
from tierhouse.llm.filters.label_model import LabelModel
from tierhouse.llm.filters.terms import select_discriminative_terms
from tierhouse.llm.filters.voters import (
    LEXICONS,
    PATTERNS,
    LexiconVoter,
    VoterEnsemble,
    lexicon_voters,
)
from tierhouse.runtime import collect_bounded

_RIDGE, _FIT_STEPS, _FIT_RATE = 0.3, 400, 0.2
# Texts that match on any one of these MinHash samples are treated as near-duplicates.
_NEAR_DUPLICATE_SPEC = MinHash(samples=8, bands=8, band_rows=1)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model returned by :func:`fit_toxicity_model`.

    Attributes:
        panel: The voter ensemble, which also extracts the classifier's features.
        label_model: The voters' accuracies and correlations, in ensemble order.
        weights: The classifier's feature weights, followed by its intercept.
    """

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _predict_probabilities(
            self.weights, *self.panel.features(texts), len(texts)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 10_000,
    max_terms: int = 1_000_000,
    max_vote_patterns: int = 100_000,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` documents, some of which have ``(doc_id, toxic)`` labels.

    Null labels and ids are ignored, and multiple labels for one id are averaged. Without labels,
    only the handwritten voters are used. Without documents, every text gets a score near 0.

    Args:
        lexicons: Whitespace-separated terms, keyed by lexicon name; see :mod:`.terms`.
        patterns: RE2 expressions, keyed by name.
        sample_rows: Maximum number of labelled rows, and separately of weakly labelled rows, used
            to fit the lexicons and the classifier. Votes are counted on all documents.
        max_terms: Limit on discriminative terms in those rows. Exceeding it raises an error.
        max_vote_patterns: Limit on distinct vote combinations. Exceeding it raises an error.
    """
    texts = docs.select(document_id(), sanitized_text())
    mean_labels = labels.groupBy(document_id()).agg(
        F.avg(F.col("toxic").cast("double")).alias("target")
    )
    labelled = join_narrow(
        texts,
        materialize_and_free_shuffle(mean_labels.dropna(), "labels"),
        "doc_id",
        "inner",
    )
    labelled_sample = _deduplicated_sample(
        labelled.select("text", "target"), sample_rows
    )

    voters = lexicon_voters(lexicons) + _mined_voters(
        select_discriminative_terms(labelled_sample, max_terms)
    )
    ensemble = VoterEnsemble(voters, patterns)
    label_model = _fit_label_model(texts, labelled_sample, ensemble, max_vote_patterns)

    def assign_weak_labels(batch: pa.RecordBatch) -> Columns:
        return {
            "text": batch["text"],
            "target": label_model.posterior(ensemble.votes(batch["text"])),
        }

    unlabelled_sample = _deduplicated_sample(texts.select("text"), sample_rows).join(
        labelled_sample, "text", "left_anti"
    )
    weakly_labelled = materialize_and_free_shuffle(
        map_texts(unlabelled_sample, assign_weak_labels, "text string, target double"),
        "weak-labels",
    )
    examples = labelled_sample.union(weakly_labelled)
    ensemble = VoterEnsemble(
        voters, patterns, select_discriminative_terms(examples, max_terms)
    )
    return ToxicityModel(ensemble, label_model, _fit_classifier(examples, ensemble))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column with each row's toxicity probability (0 to 1), based only on ``text``.

    Null and empty texts get the lowest score, the same as texts with no sign of toxicity.
    Texts are never truncated, and identical texts get identical scores.
    """

    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        scores = np.concatenate(
            [[], *(model.scores(batch["text"]) for batch in batches)]
        )
        release_memory()
        return pa.array(scores)

    return F.arrow_udf(score, "double")(sanitized_text())


def _deduplicated_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Take a bounded sample and drop near-duplicates, which would skew the term statistics."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        signatures = [
            _NEAR_DUPLICATE_SPEC.min_hashes(
                *_NEAR_DUPLICATE_SPEC.shingle_sets(batch["text"])
            )
            for batch in batches
        ]
        keys = _NEAR_DUPLICATE_SPEC.band_keys(np.concatenate(signatures))
        return to_lists(
            keys.ravel(), _NEAR_DUPLICATE_SPEC.bands * np.arange(len(keys) + 1)
        )

    sample = bounded_sample(examples, max_rows).withColumn(
        "row", F.xxhash64(*examples.columns)
    )
    sample = materialize_and_free_shuffle(sample, "sample")
    band_keys = sample.select(
        "row", F.explode(F.arrow_udf(compute_band_keys, "array<long>")("text"))
    )
    bucket_min_counts = (
        band_keys.groupBy("col").agg(F.min("row").alias("row")).groupBy("row").count()
    )
    representatives = F.broadcast(
        bucket_min_counts.filter(F.col("count") == _NEAR_DUPLICATE_SPEC.bands)
    )
    return materialize_and_free_shuffle(
        sample.join(representatives, "row", "left_semi").drop("row"), "examples"
    )


def _mined_voters(terms: list[str]) -> list[LexiconVoter]:
    """Build one voter for whole words and one for each prefix length."""
    lexicons = defaultdict(list)
    for term in terms:
        lexicons[
            f"mined_stems_{len(term) - 1}" if "*" in term else "mined_words"
        ].append(term)
    return [LexiconVoter.recurring(name, lexicons[name]) for name in sorted(lexicons)]


def _fit_label_model(
    texts: DataFrame,
    labelled_sample: DataFrame,
    ensemble: VoterEnsemble,
    max_patterns: int,
) -> LabelModel:
    def compute_votes(batch: pa.RecordBatch) -> Columns:
        return {
            "votes": to_blobs(ensemble.votes(batch["text"])),
            "target": batch["target"],
        }

    examples = texts.select("text").unionByName(
        labelled_sample, allowMissingColumns=True
    )
    example_votes = map_texts(examples, compute_votes, "votes binary, target double")
    pattern_counts = collect_bounded(
        example_votes.groupBy("votes", "target").count(), max_patterns, "vote patterns"
    )
    # Add one non-toxic example on which all voters abstain, so the training set is never empty.
    pseudo_example = {
        "votes": [bytes(len(ensemble.voter_names))],
        "target": [0.0],
        "count": [1],
    }
    pattern_counts = pa.concat_tables(
        [pattern_counts, pa.table(pseudo_example, pattern_counts.schema)]
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("target", "ascending")]
    )

    votes = blobs_to_matrix(pattern_counts["votes"].combine_chunks(), bool)
    target, counts = columns_to_numpy(pattern_counts, "target", "count")
    is_labelled = ~np.isnan(target)
    # Reweight the labelled rows to match the total weight of the corpus, regardless of its size.
    counts = np.where(
        is_labelled, counts * counts.sum() / counts[is_labelled].sum(), counts
    )
    initial_labels = np.where(is_labelled, target, votes.sum(axis=1) >= 2)
    return LabelModel.fit(votes, counts, initial_labels, is_labelled)


def _fit_classifier(examples: DataFrame, ensemble: VoterEnsemble) -> np.ndarray:
    """Fit a ridge logistic regression with non-negative weights, so no term can lower a score."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        text_idx, feature_idx, values = ensemble.features(batch["text"])
        order = np.argsort(text_idx, kind="stable")
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        return {
            "row": batch["row"],
            "target": batch["target"],
            "feature": to_lists(feature_idx[order], offsets),
            "value": to_lists(values[order], offsets),
        }

    schema = "row long, target double, feature array<int>, value array<double>"
    keyed_examples = examples.withColumn("row", F.xxhash64("text", "target"))
    feature_table = (
        map_texts(keyed_examples, extract_features, schema).toArrow().sort_by("row")
    )
    feature_lists, value_lists = (
        feature_table[name].combine_chunks() for name in ("feature", "value")
    )
    text_idx = offsets_to_row_indices(
        lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    feature_idx = feature_lists.flatten().to_numpy()
    values = value_lists.flatten().to_numpy()
    target = feature_table["target"].to_numpy()
    n_features = len(ensemble.feature_names)

    def gradient(weights: np.ndarray) -> np.ndarray:
        # An extra non-toxic example with no features keeps the intercept low if all rows are toxic.
        errors = _predict_probabilities(
            weights, text_idx, feature_idx, values, len(feature_table) + 1
        ) - np.append(target, 0)
        weight_gradients = (
            np.bincount(feature_idx, errors[text_idx] * values, n_features)
            + _RIDGE * weights[:-1]
        )
        return np.append(weight_gradients, errors.sum())

    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    return minimize_adam(
        gradient, np.zeros(n_features + 1), _FIT_STEPS, _FIT_RATE, lower_bounds
    )


def _predict_probabilities(
    weights: np.ndarray,
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    logits = np.bincount(text_idx, weights[feature_idx] * values, n_texts) + weights[-1]
    return np.exp(-np.logaddexp(0, -logits))
