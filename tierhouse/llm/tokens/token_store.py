"""Write a corpus as files of packed token sequences, and read the documents back.

A token store is a folder of ``part-<number>.arrows`` files and a Parquet ``manifest`` table. The
manifest is written last and lists each file with its global token offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import to_lists
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    document_id,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.tokens.encoding import TextEncoder
from tierhouse.llm.tokens.sequence_files import SequenceLayout, unpack
from tierhouse.operators.ordering import with_running_total
from tierhouse.runtime import get_shuffle_partitions
from tierhouse.sources import filesystem
from tierhouse.sources.task_files import SharedFolder

_MANIFEST = "manifest"
# Larger encoding batches contain a higher proportion of repeated words.
_ENCODED_BYTES = 1 << 24


def write_tokens(
    docs: DataFrame, folder: str, encoder: TextEncoder, layout: SequenceLayout
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into a new store, by ascending id, and return its manifest.

    The manifest lists each ``file`` with its ``n_sequences``, ``n_tokens`` and global token offset
    ``start``. Texts are range-partitioned by id in a single shuffle, and each task streams one file.

    A null or empty text produces only the end token; a long text spans multiple sequences. Rows are
    not deduplicated. Rows with equal ids are ordered by text hash, and null ids sort last. Empty
    input produces an empty manifest. Raises ``FileExistsError`` if the folder already exists.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash"), F.col("origin")]
    # Salt with the source partition id to avoid skew when many rows are identical.
    sorted_docs = (
        docs.select(document_id(), sanitized_text())
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    store_path = filesystem.qualify_path(spark, folder)
    worker_state = spark.sparkContext.broadcast({})

    def write_partition(batches: Batches) -> Iterator[Columns]:
        # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        cached_encoder = worker_state.value.setdefault("encoder", encoder)
        return _write_file(store_path, cached_encoder, layout, batches)

    files = map_batches(
        sorted_docs, write_partition, "file string, n_sequences long, n_tokens long"
    )
    with_offsets = with_running_total(
        materialize_and_free_shuffle(files, "token-files"),
        [],
        [F.col("file")],
        "n_tokens",
    )
    manifest = with_offsets.select(
        *files.columns, F.col("weight_before").alias("start")
    )
    manifest.write.parquet(filesystem.join(folder, _MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a fully written store."""
    return spark.read.parquet(filesystem.join(folder, _MANIFEST))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, including the end token."""
    return _read_store(spark, folder, "ids", "array<long>", to_lists)


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_tokens`, but return ``ids_crc32``, the CRC-32 of the little-endian uint32 ids."""
    return _read_store(spark, folder, "ids_crc32", "long", _checksums)


def _write_file(
    folder: str, encoder: TextEncoder, layout: SequenceLayout, batches: Batches
) -> Iterator[Columns]:
    schema = layout.schema(encoder.vocabulary_size)
    text_batches = slice_text_batches(batches, _ENCODED_BYTES)
    encoded_batches = (
        (rows["doc_id"], encoder.encode(rows["text"])) for rows in text_batches
    )
    packed_batches = layout.pack(encoded_batches, schema)
    if (first_batch := next(packed_batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.arrows"
    n_sequences = 0
    n_tokens = 0
    with SharedFolder(folder).create(file_name) as output, pa.ipc.new_stream(
        output, schema
    ) as writer:
        for batch in chain([first_batch], packed_batches):
            writer.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].flatten().true_count
    yield {"file": [file_name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]


def _read_store(
    spark: SparkSession,
    folder: str,
    output_col: str,
    output_type: str,
    convert: Callable,
) -> DataFrame:
    store_path = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with SharedFolder(store_path).open(entry["file"]) as source:
                for doc_ids, ids, offsets in unpack(source):
                    spans = {
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield {
                        "doc_id": doc_ids,
                        **spans,
                        output_col: convert(ids, offsets),
                    }
                    start += len(ids)

    files = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        files,
        read_partition,
        f"doc_id long, start long, n_tokens long, {output_col} {output_type}",
    )
