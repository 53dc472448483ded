"""Convert embeddings to the packed format used by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import lengths_to_offsets, row_sums, to_blobs
from tierhouse.operators.dedupe import first_per_key


def pack_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``vec_id``, with ``extra_cols`` and a binary ``vector`` of packed doubles.

    The vector is null if the id is null, or if the ``embedding`` is null, empty, all zeros or has
    a null or non-finite component. Duplicate ids resolve to the first row in sort order.
    """
    embedding = F.col("embedding").cast("array<double>")
    typed_df = embeddings.select(F.col("vec_id").cast("long"), embedding, *extra_cols)
    vector = F.when(
        F.col("vec_id").isNotNull(),
        F.arrow_udf(_pack_embeddings, "binary")("embedding"),
    )
    return first_per_key(typed_df, ["vec_id"]).select(
        "vec_id", vector.alias("vector"), *extra_cols
    )


def unit_scale(magnitudes: np.ndarray) -> np.ndarray:
    """Return power-of-two factors that scale magnitudes to about 1, so squaring cannot overflow."""
    return np.ldexp(1.0, -np.maximum(np.frexp(magnitudes)[1], -1_000))


def _pack_embeddings(embeddings: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(embeddings.value_lengths().fill_null(0).to_numpy())
    # Nulls become NaN, and adding zero normalizes -0.0 to 0.0.
    values = embeddings.flatten().to_numpy(zero_copy_only=False) + 0.0
    is_invalid = row_sums(~np.isfinite(values), offsets) | ~row_sums(
        values != 0, offsets
    )
    return to_blobs(values, offsets).take(
        pa.array(np.arange(len(is_invalid)), mask=is_invalid)
    )
