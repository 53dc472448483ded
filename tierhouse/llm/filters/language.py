"""Identify languages with error-correcting output codes.

Each language has a codeword of +1 and -1 values. Each bit has a binary naive Bayes classifier on
byte n-grams that separates its +1 languages from its -1 languages. The predicted language is the
one whose codeword minimises the loss against the classifier margins, with each bit weighted by its
accuracy on that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import columns_to_numpy, row_sums, to_lists
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    document_id,
    map_batches,
    map_texts,
    slice_text_batches,
    sanitized_text,
)
from tierhouse.llm.common.tables import bounded_sample
from tierhouse.llm.common.words import concat_text_bytes
from tierhouse.runtime import collect_bounded

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Odd hash multiplier for each n-gram length.
_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
# Lowercase ASCII letters and map other ASCII bytes to 0, so n-grams without letters hash to 0.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 0 for b in range(256)).lower()
# Weight of the all-language background distribution mixed into each class's n-gram distribution.
_SMOOTHING = 0.02
# A margin is the mean log-odds scaled to _MARGIN_GRAMS n-grams. _BLANK_GRAMS is a pseudo-count
# that shrinks the margins of short texts towards zero.
_MARGIN_GRAMS, _BLANK_GRAMS = 10, 50
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_DRAWS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`fit_language_model`. Its size is independent of the corpus size.

    Attributes:
        languages: The language of each codeword, in ascending order.
        codewords: Code matrix of +1 and -1, indexed ``[language, bit]``.
        log_odds: Classifier weights, indexed ``[bit, n-gram bucket]``.
        reliability: Weight of each bit in a codeword's loss, indexed ``[language, bit]``.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    log_odds: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier margins, indexed ``[text, bit]``."""
        buckets, offsets = _ngram_buckets(texts)
        totals = np.zeros((len(texts), len(self.log_odds)))
        ngram_counts = np.full(len(texts), _BLANK_GRAMS)
        for bucket_ids in buckets:
            ngram_counts += row_sums(bucket_ids != 0, offsets, np.int64)
            for bit, weights in enumerate(self.log_odds):
                totals[:, bit] += row_sums(weights.take(bucket_ids), offsets)
        return _MARGIN_GRAMS * totals / ngram_counts[:, None]

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Decode margins into ``[text, language]`` probabilities using weighted logistic loss."""
        weights = self.reliability * self.codewords.shape[1]
        # The loss for a -1 bit equals the loss for a +1 bit plus the margin.
        losses = np.einsum("tb,lb->tl", np.logaddexp(0, -margins), weights)
        losses += np.einsum("tb,lb->tl", margins, weights * (self.codewords < 0))
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def make_codewords(num_classes: int) -> np.ndarray:
    """Build an exhaustive code for few classes, or else pick the best of several random codes."""
    if num_classes <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << (num_classes - 1))
        return 1 - 2 * (splits >> np.arange(num_classes)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        1 - 2 * (np.arange(num_classes)[:, None] % 2),
        math.ceil(10 * math.log2(num_classes)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_DRAWS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max()
    )


def fit_language_model(
    docs: DataFrame, max_languages: int = 256, reliability_rows: int = 5_000
) -> LanguageModel:
    """Fit a model on the n-grams of all ``(text, lang)`` rows where neither is null or empty.

    If there are no such rows, the model's only language is ``und``.

    Args:
        max_languages: Limit on distinct languages, to bound the model size. Raises if exceeded.
        reliability_rows: Maximum number of rows sampled to measure each bit's accuracy.
    """
    labelled = docs.select(sanitized_text(), F.col("lang").cast("string"))
    labelled = labelled.filter((F.col("lang") != "") & (F.col("text") != ""))
    labels = collect_bounded(
        labelled.select("lang").distinct(), max_languages, "languages"
    )
    languages = tuple(sorted(labels["lang"].to_pylist())) or (UNDETERMINED,)
    language_idx = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    examples = labelled.select("text", language_idx.alias("language"))

    codewords = make_codewords(len(languages))
    log_odds = _log_odds(_count_ngrams(examples, len(languages)), codewords)
    model = LanguageModel(languages, codewords, log_odds, np.ones(codewords.shape))
    accuracy = _bit_accuracy(model, bounded_sample(examples, reliability_rows))
    return replace(model, reliability=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.9
) -> DataFrame:
    """Predict the language of each ``(doc_id, text)`` row.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``.

    The score is the predicted language's probability. A text is ambiguous if its score exceeds the
    runner-up's by less than ``min_lead``, or if it has more bit errors than the code can correct.
    Ties go to the first language in code point order. A text that is null or has no letters is
    ``und`` and ambiguous, with score 0 and no runner-up. Long texts are not truncated, and no
    shuffle is needed. Duplicate rows and rows with null ids are preserved.
    """
    schema = "doc_id long, lang_pred string, score double, runner_up string, ambiguous boolean"
    decode = partial(_decode, model, min_lead)
    return map_texts(docs.select(document_id(), sanitized_text()), decode, schema)


def _decode(model: LanguageModel, min_lead: float, batch: pa.RecordBatch) -> Columns:
    margins = model.margins(batch["text"])
    # Append a null label with zero probability so a single-language model still has a runner-up.
    labels = np.array([*model.languages, None], object)
    probs = np.pad(model.probabilities(margins), ((0, 0), (0, 1)))
    ranking = np.argsort(-probs, axis=1, kind="stable")[:, :2]
    top_prob, runner_up_prob = np.take_along_axis(probs, ranking, axis=1).T

    num_bits = model.codewords.shape[1]
    distances = (num_bits - model.codewords @ model.codewords.T) // 2
    bit_errors = (margins * model.codewords[ranking[:, 0]] < 0).sum(axis=1)
    is_uncorrectable = 2 * bit_errors >= distances.min(
        initial=num_bits + 1, where=distances > 0
    )
    has_letters = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": np.where(has_letters, labels[ranking[:, 0]], UNDETERMINED),
        "score": top_prob * has_letters,
        "runner_up": np.where(has_letters, labels[ranking[:, 1]], None),
        "ambiguous": ~has_letters
        | is_uncorrectable
        | (top_prob - runner_up_prob < min_lead),
    }


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every byte position for each n-gram length, and text offsets."""
    data, offsets = concat_text_bytes(texts, lead="   ")
    windows = np.ndarray(
        len(data), "<u4", data.translate(_LETTERS) + bytes(4), strides=(1,)
    ).copy()
    buckets = []
    for length, multiplier in _MULTIPLIERS.items():
        hashes = (windows & np.uint32((1 << 8 * length) - 1)) * np.uint32(multiplier)
        buckets.append((hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp))
    return buckets, offsets


def _count_ngrams(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-grams by language and hash bucket."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(num_languages * _BUCKETS, np.int64)
        for batch in slice_text_batches(batches):
            buckets, offsets = _ngram_buckets(batch["text"])
            language_offsets = np.repeat(
                batch["language"].to_numpy() * _BUCKETS, np.diff(offsets)
            )
            for bucket_ids in buckets:
                np.add.at(counts, language_offsets + bucket_ids, 1)
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "grams": counts[cells]}

    partial_counts = map_batches(examples, count_partition, "cell long, grams long")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    cells, ngram_counts = columns_to_numpy(totals, "cell", "grams")
    return np.bincount(cells, ngram_counts, num_languages * _BUCKETS).reshape(
        num_languages, _BUCKETS
    )


def _log_odds(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute naive Bayes weights for each bit, weighting the languages in each class equally."""
    masked_counts = counts * (np.arange(_BUCKETS) > 0)
    frequencies = masked_counts / np.maximum(
        masked_counts.sum(axis=1, keepdims=True), 1
    )
    background = _SMOOTHING * (frequencies.mean(axis=0) + 1 / _BUCKETS)

    def log_likelihood(sign: int) -> np.ndarray:
        members = (codewords == sign).T
        return np.log(
            members @ frequencies / members.sum(axis=1, keepdims=True) + background
        )

    return (log_likelihood(1) - log_likelihood(-1)).astype(np.float32)


def _bit_accuracy(model: LanguageModel, examples: DataFrame) -> np.ndarray:
    """Return the smoothed accuracy of each bit's classifier on each language."""

    def evaluate_batch(batch: pa.RecordBatch) -> Columns:
        is_correct = (
            model.margins(batch["text"]) * model.codewords[batch["language"].to_numpy()]
            > 0
        )
        offsets = np.arange(len(is_correct) + 1) * is_correct.shape[1]
        return {
            "language": batch["language"],
            "bits": to_lists(is_correct.ravel(), offsets),
        }

    metrics = (
        map_texts(examples, evaluate_batch, "language long, bits array<boolean>")
        .select("language", F.posexplode("bits").alias("bit", "is_right"))
        .groupBy("language", "bit")
        .agg(((F.count_if("is_right") + 1) / (F.count("*") + 2)).alias("accuracy"))
    )
    language, bit, values = columns_to_numpy(
        metrics.toArrow(), "language", "bit", "accuracy"
    )
    accuracy = np.full(model.codewords.shape, 0.5)
    accuracy[language, bit] = values
    return accuracy
