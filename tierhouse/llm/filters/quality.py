"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.batches import document_id
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.perplexity.kneser_ney import NgramModel, text_key
from tierhouse.llm.perplexity.scoring import compute_perplexities
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.operators.ordering import with_running_total


def classify_quality(
    docs: DataFrame,
    model: NgramModel,
    quantile: float = 0.5,
    tolerance: float = 8.0,
    floor: float = 0.8,
) -> DataFrame:
    """Score each ``(doc_id, text, lang)`` row by perplexity and flag whether to keep it.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``.

    A language's ``threshold`` is ``tolerance`` times the exact perplexity ``quantile`` of its
    distinct texts. A document is ``kept`` if its perplexity does not exceed the threshold. The
    defaults reject only outliers far above the language's median, so a clean corpus loses almost
    nothing. A tolerance of 1 keeps a fixed fraction of each language instead, including ties.

    Training texts are memorized by the model, so their perplexities are not representative. They
    are classified as usual, but contribute to a quantile only if the group has no other texts.

    Each language's quantile is clamped to at least ``floor`` times the corpus-wide quantile.
    Otherwise, many near-duplicates of training texts could make every other document in a small
    language look like an outlier.

    Null texts and texts without tokens have no perplexity and are not kept. A null language forms
    its own group. Texts are never truncated. Duplicate rows and rows with null ids are preserved.
    """
    # Wrap the language in an array to make it a null-safe join key.
    language = F.array(F.col("lang").cast("string")).alias("language")
    doc_keys = materialize_and_free_shuffle(
        docs.select(document_id(), language, text_key().alias("text_key")), "text-keys"
    )
    trusted = model.texts.withColumn("trusted", F.lit(True))
    scores = compute_perplexities(docs, model).filter(F.col("n_tokens") > 0)
    scores = materialize_and_free_shuffle(
        scores.join(trusted, "text_key", "left").fillna(False), "perplexities"
    )
    scored_docs = materialize_and_free_shuffle(
        join_lookups(doc_keys, [Lookup("text_key", scores)], "left"), "scored"
    )

    perplexity = F.col("perplexity")
    quantiles = _quantiles(scored_docs.filter(perplexity.isNotNull()), quantile)
    corpus_quantile = (
        quantiles.filter(F.size("language") == 0).agg(F.max("quantile")).first()[0]
        or 0.0
    )
    threshold = tolerance * F.greatest("quantile", F.lit(floor * corpus_quantile))
    thresholds = quantiles.select("language", threshold.alias("threshold"))
    return join_lookups(scored_docs, [Lookup("language", thresholds)], "left").select(
        "doc_id",
        F.col("language")[0].alias("lang"),
        F.zeroifnull("n_tokens").alias("n_tokens"),
        "perplexity",
        "threshold",
        F.coalesce(perplexity <= F.col("threshold"), F.lit(False)).alias("kept"),
    )


def _quantiles(scored_docs: DataFrame, quantile: float) -> DataFrame:
    """Compute the perplexity ``quantile`` per language, and corpus-wide under ``language = []``."""
    group_key = F.explode(F.array("language", F.array())).alias("language")
    distinct_texts = scored_docs.select(
        group_key, "trusted", "perplexity", "text_key"
    ).distinct()
    partition_keys = ["language", "trusted"]
    order_by = [F.col("perplexity"), F.col("text_key")]
    ranked = with_running_total(
        distinct_texts.withColumn("one", F.lit(1)), partition_keys, order_by, "one"
    )
    within_quantile = ranked.filter(
        F.col("weight_before") < quantile * F.col("weight_total")
    )
    group_quantiles = within_quantile.groupBy(partition_keys).agg(
        F.max("perplexity").alias("quantile")
    )
    preferred_quantile = F.min_by("quantile", "trusted").alias("quantile")
    return materialize_and_free_shuffle(
        group_quantiles.groupBy("language").agg(preferred_quantile), "quantile"
    )
