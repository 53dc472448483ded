"""Predefined corpus jobs. Each reads its input tables from ``<data_dir>/<table>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has ``doc_id`` and the
0/1 labels ``quality`` and ``toxic`` for a subset of the documents. ``embeddings`` has ``vec_id``,
``embedding`` and ``label``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.jobs.inputs import read_input
from tierhouse.llm.common.batches import document_id
from tierhouse.llm.common.tables import join_narrow, materialize_and_free_shuffle
from tierhouse.llm.dedup.embeddings import find_similar_vectors
from tierhouse.llm.dedup.minhash import find_near_duplicates
from tierhouse.llm.dedup.sketches import MinHash
from tierhouse.llm.filters.language import fit_language_model, identify_languages
from tierhouse.llm.filters.licences import scan_licences
from tierhouse.llm.filters.quality import classify_quality
from tierhouse.llm.filters.toxicity import fit_toxicity_model, toxicity_score
from tierhouse.llm.mixing.flow import Source
from tierhouse.llm.mixing.mixture import sample_mix, plan_mix, word_counts
from tierhouse.llm.perplexity.kneser_ney import train_ngram_model
from tierhouse.llm.search.learned_index import build_index
from tierhouse.llm.tokens.encoding import TextEncoder, tokenizer_path
from tierhouse.llm.tokens.lattice import PieceModel
from tierhouse.llm.tokens.pieces import sample_segmentations
from tierhouse.llm.tokens.sequence_files import SequenceLayout
from tierhouse.llm.tokens.token_store import read_checksums, write_tokens
from tierhouse.runtime import create_local_dataframe, scratch_folder

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

MIN_TOXIC_SCORE = 0.3
# One segmentation for each time a document can be sampled into a mix.
SEGMENTATIONS = 3


def held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels must be excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return read_input(spark, data_dir, LABELS).filter(~held_out())


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with at least one positive quality label and no negative ones."""
    min_quality = labels.groupBy(document_id()).agg(F.min("quality").alias("mark"))
    trusted_ids = materialize_and_free_shuffle(
        min_quality.filter(F.col("mark") == 1).select("doc_id"), "trusted-ids"
    )
    return join_narrow(
        docs.select(document_id(), "text"), trusted_ids, "doc_id", "left_semi"
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93 and keep one per cluster."""
    return find_similar_vectors(
        read_input(spark, data_dir, EMBEDDINGS), min_cosine=0.93
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 0.8 and keep one per cluster."""
    return find_near_duplicates(
        read_input(spark, data_dir, DOCUMENTS), MinHash(shingle_words=2)
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence name positions, detected licences and maximum coverage."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    scanned_docs = scan_licences(read_input(spark, data_dir, DOCUMENTS))
    return scanned_docs.withColumn(
        "base", F.filter("spans", lambda span: span["is_phrase"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    score = toxicity_score(fit_toxicity_model(docs, training_labels(spark, data_dir)))
    scored_docs = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= MIN_TOXIC_SCORE).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), *predictions.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a corpus-sized mix samples from each document."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    doc_sizes = word_counts(
        docs.select("doc_id", "text", F.array("source").alias("sources"))
    )
    plan = plan_mix(doc_sizes, rotating_weights)
    target_rows = [
        (source, plan.source_sizes[source], target)
        for source, target in plan.targets.items()
    ]
    targets = create_local_dataframe(
        spark, target_rows, "source string, source_size long, target double"
    )
    return (
        sample_mix(doc_sizes, plan)
        .join(F.broadcast(targets), F.col("source").eqNullSafe(F.get("sources", 0)))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token sequences and read back per-document checksums."""
    output_dir = scratch_folder(spark, "tokens")
    encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER))
    write_tokens(
        read_input(spark, data_dir, DOCUMENTS),
        output_dir,
        encoder,
        SequenceLayout(end_id=1),
    )
    return read_checksums(spark, output_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on trusted text."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    trusted_docs = trusted_documents(docs, training_labels(spark, data_dir))
    return classify_quality(docs, train_ngram_model(trusted_docs))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings per document, each with a round-trip check."""
    model = PieceModel(tokenizer_path(PIECE_TOKENIZER))
    return sample_segmentations(
        read_input(spark, data_dir, DOCUMENTS), model, SEGMENTATIONS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_input(spark, data_dir, EMBEDDINGS)
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


JOBS = (
    duplicate_embeddings,
    duplicate_documents,
    licence_report,
    toxicity_scores,
    language_predictions,
    source_mix,
    token_file_checksums,
    quality_verdicts,
    sampled_segmentations,
    nearest_neighbours,
)
