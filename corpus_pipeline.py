"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. All but the last return rows of ``docs`` unchanged, including any extra columns.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.jobs.inputs import read_input
from tierhouse.llm import jobs
from tierhouse.llm.common.tables import replicate_rows, materialize_and_free_shuffle
from tierhouse.llm.dedup.minhash import drop_near_duplicates
from tierhouse.llm.filters.quality import classify_quality
from tierhouse.llm.filters.toxicity import fit_toxicity_model, toxicity_score
from tierhouse.llm.mixing.mixture import sample_mix, plan_mix, word_counts
from tierhouse.llm.perplexity.kneser_ney import train_ngram_model
from tierhouse.llm.tokens.encoding import tokenizer_path
from tierhouse.llm.tokens.lattice import PieceModel
from tierhouse.llm.tokens.pieces import sample_segmentations
from tierhouse.session import start_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty texts and texts with unusually high perplexity for their language."""
    model = train_ngram_model(
        jobs.trusted_documents(docs, jobs.training_labels(spark, sf_dir))
    )
    quality_df = classify_quality(
        docs.select(_row_key().alias("doc_id"), "text", "lang"), model
    )
    return _apply_verdicts(docs, quality_df, F.col("kept").cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts are kept."""
    model = fit_toxicity_model(docs, jobs.training_labels(spark, sf_dir))
    return docs.filter(toxicity_score(model) < jobs.MIN_TOXIC_SCORE)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (at least 80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to meet each source's target share of words."""
    keyed_df = docs.select(
        _row_key().alias("doc_id"), "text", F.array("source").alias("sources")
    )
    sizes_df = word_counts(keyed_df)
    return _apply_verdicts(
        docs,
        sample_mix(sizes_df, plan_mix(sizes_df, jobs.rotating_weights)),
        F.col("copies"),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample several distinct segmentations per row and decode each as a round-trip check."""
    model = PieceModel(tokenizer_path(jobs.PIECE_TOKENIZER))
    return sample_segmentations(docs, model, jobs.SEGMENTATIONS)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each output as Parquet for the next stage."""
    docs = read_input(spark, sf_dir, jobs.DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def _row_key() -> Column:
    """Return a hash key that distinguishes rows even when ``doc_id`` is null or duplicated."""
    return F.xxhash64("doc_id", "text", "lang", "source")


def _apply_verdicts(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    return replicate_rows(
        docs, _row_key(), decisions_df.select("doc_id", copies).toDF("key", "copies")
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the encoded mix, as Parquet")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.data_dir).write.parquet(args.output)
