"""Sample distinct SentencePiece segmentations of texts, and decode piece ids back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import lengths_to_offsets, to_lists
from tierhouse.llm.common.batches import (
    Batches,
    Columns,
    document_id,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from tierhouse.llm.tokens.gumbel import sample_paths
from tierhouse.llm.tokens.lattice import PieceModel

# A lattice uses roughly 100x the memory of its input text.
_LATTICE_BYTES = 1 << 17
_RESULT_SCHEMA = """doc_id long, sample int, ids array<int>, n_pieces long, log_prob double,
    log_inclusion double, round_trip boolean"""


def sample_segmentations(
    docs: DataFrame, model: PieceModel, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` segmentations without replacement for each ``(doc_id, text)`` row.

    Each output row has the ``doc_id``, a 1-based ``sample`` number, the piece ``ids``, ``n_pieces``,
    the segmentation's ``log_prob``, and ``round_trip``, which is true if the ids decode to the text.
    ``log_inclusion`` is the log-probability of being among the k samples; weighting samples by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all segmentations.

    Sampling depends only on ``doc_id``, the text and ``seed``, so duplicate rows and task retries
    produce the same samples. A null id is treated like any other id. A text with at most k
    segmentations returns all of them, with inclusion probability 1. A null or empty text has a
    single, empty segmentation. Long texts are not split or truncated.
    """

    def sample_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _LATTICE_BYTES):
            lattice = model.lattice(batch["text"])
            samples, thresholds = sample_paths(lattice, batch["seed"].to_numpy(), k)
            for sample_no, sample in enumerate(samples, start=1):
                texts = batch["text"].take(sample.texts).cast(pa.binary())
                # Empty texts do not get the dummy prefix space that all other texts do.
                is_non_empty = pc.binary_length(texts).to_numpy() > 0
                lengths = np.diff(sample.offsets)
                ids = sample.pieces[np.repeat(is_non_empty, lengths)]
                offsets = lengths_to_offsets(lengths * is_non_empty)
                yield {
                    "doc_id": batch["doc_id"].take(sample.texts),
                    "sample": np.full(len(texts), sample_no, np.int32),
                    "ids": to_lists(ids, offsets),
                    "n_pieces": np.diff(offsets),
                    "log_prob": sample.log_probs,
                    "log_inclusion": sample.log_inclusions(thresholds),
                    "round_trip": pc.equal(model.decode(ids, offsets), texts),
                }

    row_seed = F.xxhash64(document_id(), F.lit(seed)).alias("seed")
    return map_batches(
        docs.select(document_id(), sanitized_text(), row_seed),
        sample_batches,
        _RESULT_SCHEMA,
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces are skipped, null and unknown ids decode to U+2047 with a space on each side, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = model.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        return pc.if_else(id_lists.is_valid(), texts, None)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))
