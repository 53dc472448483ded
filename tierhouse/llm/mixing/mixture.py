"""Sample a training mix from overlapping sources so that each source meets its quota.

Document sizes are aggregated by source membership pattern, and a min-cost flow decides how many
tokens each pattern allocates to each source. Each pattern's documents are then sampled in a seeded
order, epoch by epoch. No document is repeated until all others in its pattern have been sampled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.batches import Columns, document_id, map_texts, sanitized_text
from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.llm.common.words import WordBatch
from tierhouse.llm.mixing.flow import Pattern, Source, capped_targets, route_tokens
from tierhouse.operators.ordering import with_running_total
from tierhouse.runtime import collect_bounded

_SOURCE_LIST_TYPE = pa.list_(pa.string())
_ROUTE_SCHEMA = pa.schema(
    {
        "sources": _SOURCE_LIST_TYPE,
        "takers": _SOURCE_LIST_TYPE,
        "ends": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """Token allocation for a training mix.

    Attributes:
        source_sizes: Token count per source. A document counts toward all of its sources.
        targets: Target token count per source.
        flows: Tokens allocated from each pattern to each of its sources.
        max_epochs: Maximum number of times a document may be sampled.
    """

    source_sizes: Mapping[Source, int]
    targets: Mapping[Source, float]
    flows: Mapping[Pattern, Mapping[Source, int]]
    max_epochs: int

    def shortfalls(self) -> Counter[Source]:
        """Return the token deficits of sources that compete for the same documents."""
        deficits = Counter(
            {source: round(target) for source, target in self.targets.items()}
        )
        for flow in self.flows.values():
            deficits.subtract(flow)
        return +deficits


def word_counts(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``sources`` and ``size``, the word count of ``text`` (0 if null)."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        size = np.diff(WordBatch.of(batch["text"]).offsets)
        return {"doc_id": batch["doc_id"], "sources": batch["sources"], "size": size}

    input_df = docs.select(document_id(), _source_pattern(), sanitized_text())
    return materialize_and_free_shuffle(
        map_texts(
            input_df, count_words, "doc_id long, sources array<string>, size long"
        ),
        "sizes",
    )


def plan_mix(
    sizes_df: DataFrame,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    share: float = 1.0,
    max_epochs: int = 3,
    max_patterns: int = 100_000,
) -> MixPlan:
    """Build a mix plan from ``(sources, size)`` rows.

    A null inside ``sources`` is treated as a separate source. A null or negative size counts as 0.

    Args:
        weights: Weight per source, or a function that computes the weights from the sources found,
            sorted by code point with null last. Sources without a weight are excluded.
        share: Size of the mix as a fraction of the total input size.
        max_epochs: Maximum number of times a document may be sampled. Each target is capped at this
            multiple of its source's size, and the excess is redistributed to the others by weight.
        max_patterns: Maximum number of distinct source sets, which bounds the flow network.
            Exceeding it raises an error.
    """
    pattern_sizes_df = sizes_df.groupBy(_source_pattern()).agg(
        F.sum(_size()).alias("size")
    )
    pattern_rows = collect_bounded(
        pattern_sizes_df, max_patterns, "patterns of sources"
    ).to_pylist()
    pattern_rows.sort(
        key=lambda row: [_source_sort_key(source) for source in row["sources"]]
    )
    pattern_sizes = {tuple(row["sources"]): row["size"] for row in pattern_rows}
    source_sizes: Counter[Source] = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))

    sources = sorted(source_sizes, key=_source_sort_key)
    source_weights = weights(sources) if callable(weights) else weights
    targets = capped_targets(
        {source: source_weights.get(source, 0) for source in sources},
        {source: max_epochs * size for source, size in source_sizes.items()},
        share * sum(pattern_sizes.values()),
    )
    quotas = {source: round(target) for source, target in targets.items()}
    return MixPlan(
        source_sizes,
        targets,
        route_tokens(pattern_sizes, quotas, max_epochs),
        max_epochs,
    )


def sample_mix(sizes_df: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Return each ``(doc_id, sources, size)`` row with ``drawn_for``, ``copies`` and ``taken``.

    ``drawn_for`` lists the source each copy is assigned to, and ``taken`` is the token count across
    all copies. Documents are never split, so each boundary of a flow's token range is accurate to
    within half a document. Rows without tokens or sources are never sampled. Duplicate rows and
    null ids are sampled like any other row. The result is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    input_df = sizes_df.select(document_id(), _source_pattern(), _size().alias("size"))
    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    cumulative_df = with_running_total(input_df, ["sources"], sort_keys, "size")

    # A pattern's documents are concatenated once per epoch, and its sources get consecutive token
    # ranges of that sequence. Each copy is assigned to the range that contains its midpoint.
    routes = [
        {
            "sources": pattern,
            "takers": list(flow),
            "ends": list(accumulate(flow.values())),
        }
        for pattern, flow in plan.flows.items()
    ]
    ranges_df = sizes_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(routes, _ROUTE_SCHEMA)
    )

    def get_range_index(epoch: int) -> Column:
        doubled_midpoint = 2 * (
            epoch * F.col("weight_total") + F.col("weight_before")
        ) + F.col("size")
        return F.size(F.filter("ends", lambda end: 2 * end <= doubled_midpoint))

    range_indices = F.filter(
        F.array(*map(get_range_index, range(plan.max_epochs))),
        lambda index: (index < F.size("takers")) & (F.col("size") > 0),
    )
    assigned_sources = F.transform(range_indices, lambda index: F.get("takers", index))
    return (
        cumulative_df.join(F.broadcast(ranges_df), "sources")
        .select(*input_df.columns, assigned_sources.alias("drawn_for"))
        .withColumn("copies", F.size("drawn_for"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def _source_pattern() -> Column:
    sources = F.coalesce(F.col("sources").cast("array<string>"), F.array())
    return F.sort_array(F.array_distinct(sources)).alias("sources")


def _size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""
