"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Candidate pairs are never materialized, and documents that are already connected are not compared:

1. Documents with identical shingle sets are deduplicated.
2. Each document that shares a band key is hash-partitioned into bounded slices of its two largest
   buckets, and is compared within those. The slices overlap, so a cluster of near duplicates of
   any size becomes one connected component at linear cost.
3. Some buckets still contain documents outside their largest component. The sketch of each such
   document is compared with the rest of the bucket, tile by tile, and passing pairs are verified
   as well. Every pair that shares a band is therefore either connected or rejected.

Within a tile, the ``guest`` column marks probe rows and ``host`` marks the target rows they are
compared against.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.arrays import (
    blobs_to_matrix,
    from_blobs,
    mix64,
    columns_to_numpy,
    row_sums,
    to_blobs,
    to_lists,
)
from tierhouse.llm.common.batches import (
    Columns,
    document_id,
    map_groups,
    map_texts,
    sanitized_text,
)
from tierhouse.llm.common.components import (
    EDGE_SCHEMA,
    connected_components,
    with_component,
)
from tierhouse.llm.common.tables import join_narrow, materialize_and_free_shuffle
from tierhouse.llm.common.tiles import with_tiles
from tierhouse.llm.dedup.sketches import MinHash
from tierhouse.operators.dedupe import drop_copies, top_per_group
from tierhouse.operators.lookups import Lookup, join_lookups

# Fixed weight added to each document's shingle count, which also bounds the rows per tile.
_ROW_WEIGHT = 2_000
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>, sketch binary"


def find_near_duplicates(
    docs: DataFrame, spec: MinHash | None = None, tile_weight: int = 1_000_000
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is greater than or equal to the threshold. The
    component id is the smallest document id in the component, and that document is the one kept.

    Texts that are null or have no words are never linked, and long texts are not truncated. Rows
    with the same id are all returned but count as one document, linked through any of their texts.
    A row with a null id is never linked, has a null component and is kept.

    Args:
        spec: Shingle, threshold and sketch settings. Defaults to five-word shingles and 0.8.
        tile_weight: Approximate number of shingles on each side of a tile.
    """
    spec = spec or MinHash()
    texts = docs.select(document_id(), sanitized_text())
    signatures = materialize_and_free_shuffle(
        map_texts(texts, partial(_compute_signatures, spec), _SIGNATURE_SCHEMA),
        "signatures",
    )
    eligible = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct = materialize_and_free_shuffle(
        top_per_group(eligible, ["fingerprint"], [F.col("doc_id")], 1), "distinct"
    )
    canonical_ids = Lookup(
        "fingerprint", distinct.select("fingerprint", F.col("doc_id").alias("parent"))
    )
    exact_matches = join_lookups(
        eligible.select("doc_id", "fingerprint"), [canonical_ids], "inner"
    )

    members = _shared_buckets(distinct)
    candidates = _find_candidates(texts, _bucket_slices(members, tile_weight), spec)

    initial_columns = {
        "component": F.col("node"),
        "host": F.lit(True),
        "guest": F.lit(True),
    }
    slice_tiles = candidates.withColumn("tile", F.explode("slices")).withColumns(
        initial_columns
    )
    initial_components = connected_components(_verify_candidates(slice_tiles, spec))
    screened_tiles = _screen_candidates(
        members,
        _assign_home_cells(candidates, initial_components, tile_weight),
        spec,
        tile_weight,
    )
    remaining_edges = materialize_and_free_shuffle(
        _verify_candidates(
            screened_tiles.join(candidates.drop("weight"), "node"), spec
        ),
        "links",
    )
    edges = initial_components.union(remaining_edges).union(
        exact_matches.select("doc_id", "parent")
    )
    shingle_counts = signatures.select("doc_id", "n_shingles")
    return with_component(shingle_counts, "doc_id", connected_components(edges))


def drop_near_duplicates(docs: DataFrame, spec: MinHash | None = None) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate cluster, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest row hash.
    A row with a null id is given a very large surrogate id derived from its text.
    """
    surrogate_id = F.shiftrightunsigned(F.xxhash64(sanitized_text()), 2) + (1 << 62)
    keyed = docs.select(F.coalesce(document_id(), surrogate_id), F.struct("*")).toDF(
        "doc_id", "row"
    )
    clustered = find_near_duplicates(keyed.select("doc_id", "row.text"), spec)
    id_counts = clustered.groupBy("doc_id", "kept").count()
    duplicates = materialize_and_free_shuffle(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    deduplicated = join_narrow(keyed, duplicates, "doc_id", "left_anti")
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        tied_rows = join_narrow(keyed, repeated_ids, "doc_id", "left_semi")
        selected_rows = top_per_group(
            tied_rows, ["doc_id"], [F.xxhash64(F.to_json("row"))], 1
        )
        deduplicated = deduplicated.union(selected_rows.drop("place"))
    return deduplicated.select("row.*")


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``(bucket, node, bucket_weight)`` for band keys shared by multiple shingle sets.

    The bucket id is a hash of its members, so bands with identical members are deduplicated.
    """
    band_keys = signatures.select(
        F.explode("buckets").alias("key"),
        F.col("doc_id").alias("node"),
        (F.col("n_shingles") + _ROW_WEIGHT).alias("weight"),
    )
    bucket_stats = band_keys.groupBy("key").agg(
        F.bit_xor(F.xxhash64("node")).alias("bucket"),
        F.sum("weight").alias("bucket_weight"),
        F.count("*").alias("n"),
    )
    shared = materialize_and_free_shuffle(
        bucket_stats.filter(F.col("n") > 1).drop("n"), "shared-buckets"
    )
    members = join_lookups(band_keys, [Lookup("key", shared)], "inner").drop(
        "key", "weight"
    )
    return materialize_and_free_shuffle(members.distinct(), "bucket-members")


def _slice_id(group_col: str, tile_weight: int) -> Column:
    """Return a node's slice id, hash-partitioning its group into slices of about the tile weight."""
    num_slices = F.ceil(F.col(f"{group_col}_weight") / tile_weight)
    return F.xxhash64(group_col, F.pmod(F.xxhash64("node", group_col), num_slices))


def _bucket_slices(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each ``doc_id`` to ``slices`` of its two largest buckets; ``home`` is the first."""
    top_buckets = top_per_group(
        members, ["node"], [F.desc("bucket_weight"), F.col("bucket")], 2
    )
    slice_id = _slice_id("bucket", tile_weight)
    aggregates = F.collect_set(slice_id).alias("slices"), F.min_by(
        slice_id, "place"
    ).alias("home")
    return materialize_and_free_shuffle(
        top_buckets.groupBy(F.col("node").alias("doc_id")).agg(*aggregates), "slices"
    )


def _find_candidates(texts: DataFrame, slices: DataFrame, spec: MinHash) -> DataFrame:
    """Return documents that share a bucket, with their slices, ``sketch`` and full ``shingles``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = spec.shingle_sets(batch["text"])
        return {
            "node": batch["doc_id"],
            "slices": batch["slices"],
            "home": batch["home"],
            "weight": np.diff(offsets) + _ROW_WEIGHT,
            "sketch": to_blobs(spec.odd_sketches(spec.min_hashes(shingles, offsets))),
            "shingles": to_blobs(shingles, offsets),
        }

    candidates = join_narrow(texts, slices, "doc_id", "inner").withColumn(
        "hash", F.xxhash64("text")
    )
    schema = "node long, slices array<long>, home long, weight long, sketch binary, shingles binary"
    return materialize_and_free_shuffle(
        map_texts(drop_copies(candidates, ["doc_id", "hash"]), shingle_batch, schema),
        "sets",
    )


def _assign_home_cells(
    candidates: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """Return ``(node, weight, sketch, component, home)``, co-locating linked nodes by component."""
    nodes = candidates.join(components, "node", "left").select(
        "node",
        "weight",
        "sketch",
        F.coalesce("parent", "node").alias("component"),
        "home",
    )
    nodes = materialize_and_free_shuffle(nodes, "nodes")
    weights = nodes.groupBy("component").agg(F.sum("weight").alias("component_weight"))
    is_linked = F.col("component_weight") > F.col("weight")
    home_cell = F.when(is_linked, _slice_id("component", tile_weight)).otherwise(
        F.col("home")
    )
    assigned = join_lookups(nodes, [Lookup("component", weights)], "inner").withColumn(
        "home", home_cell
    )
    return materialize_and_free_shuffle(assigned.drop("component_weight"), "homes")


def _screen_candidates(
    members: DataFrame, nodes: DataFrame, spec: MinHash, tile_weight: int
) -> DataFrame:
    """Build verification tiles for the cross-component pairs that pass the sketch filter.

    Each document outside its bucket's largest component is replicated as a probe to the ``home``
    cells of its targets. The targets' shingle sets are therefore shuffled together and only once,
    however many probes and bands reference them.
    """
    labelled = members.drop("bucket_weight").join(nodes, "node")
    weights = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max_by("component", F.struct("weight", "component"))
    bucket_stats = weights.groupBy("bucket").agg(
        largest.alias("main"), F.count("*").alias("n")
    )
    mixed_buckets = materialize_and_free_shuffle(
        bucket_stats.filter(F.col("n") > 1).drop("n"), "divided-buckets"
    )

    roles = {"host": F.lit(True), "guest": F.col("component") != F.col("main")}
    rows = join_lookups(
        labelled, [Lookup("bucket", mixed_buckets)], "inner"
    ).withColumns(roles)
    tiles = with_tiles(
        rows.withColumnRenamed("bucket", "cell"), tile_weight, _ROW_WEIGHT
    )
    schema = "cell long, node long, component long, weight long, guest boolean"
    assignments = (
        map_groups(tiles, "tile", partial(_screen_tile, spec), schema)
        .groupBy("cell", "node", "component", "weight")
        .agg(
            F.bool_or(~F.col("guest")).alias("host"), F.bool_or("guest").alias("guest")
        )
    )
    return with_tiles(
        materialize_and_free_shuffle(assignments, "meetings"),
        tile_weight,
        F.col("weight"),
    )


def _verify_candidates(tiles: DataFrame, spec: MinHash) -> DataFrame:
    """Return edges connecting each tile's probes and targets by exact Jaccard similarity."""
    projected = tiles.select("tile", "host", "guest", "component", "sketch", "shingles")
    return map_groups(projected, "tile", partial(_verify_tile, spec), EDGE_SCHEMA)


def _fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each shingle set."""
    halves = [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
    return to_blobs(np.column_stack(halves))


def _compute_signatures(spec: MinHash, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = spec.shingle_sets(batch["text"])
    signatures = spec.min_hashes(shingles, offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": _fingerprints(shingles, offsets),
        "buckets": to_lists(
            spec.band_keys(signatures).ravel(), spec.bands * np.arange(len(offsets))
        ),
        "sketch": to_blobs(spec.odd_sketches(signatures)),
    }


def _unlinked_candidate_pairs(
    spec: MinHash, tile: pa.RecordBatch, component_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets that pass the sketch filter and are not yet connected."""
    is_target, is_probe = (
        flags.copy() for flags in columns_to_numpy(tile, "host", "guest")
    )
    sketches = blobs_to_matrix(tile["sketch"], np.uint64)
    # Process rows in both roles last. After its turn, each has been compared with every other
    # probe and can be removed from the targets.
    for probe in [
        *np.flatnonzero(is_probe & ~is_target),
        *np.flatnonzero(is_probe & is_target),
    ]:
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (component_ids != component_ids[probe]))
        targets = targets[spec.may_link(sketches[probe], sketches[targets])]
        if len(targets):
            yield probe, targets


def _screen_tile(spec: MinHash, tile: pa.RecordBatch) -> Columns:
    # Sort by id so that a retried task picks the same side of each pair as the probe.
    tile = tile.sort_by([("node", "ascending"), ("sketch", "ascending")])
    node, component, weight, home = columns_to_numpy(
        tile, "node", "component", "weight", "home"
    )
    is_matched = np.zeros(len(node), bool)
    probe_rows = []
    for probe, targets in _unlinked_candidate_pairs(spec, tile, component):
        is_matched[targets] = True
        probe_rows += [(cell, probe, True) for cell in set(home[targets].tolist())]
    target_rows = [
        (home[target], target, False) for target in np.flatnonzero(is_matched)
    ]
    cell, row_idx, is_probe = (
        np.array(probe_rows + target_rows, np.int64).reshape(-1, 3).T
    )
    columns = {
        "node": node[row_idx],
        "component": component[row_idx],
        "weight": weight[row_idx],
    }
    return {"cell": cell, "guest": is_probe.astype(bool)} | columns


def _verify_tile(spec: MinHash, tile: pa.RecordBatch) -> Columns:
    initial_ids = tile["component"].to_numpy()
    component_ids = initial_ids.copy()
    shingles, offsets = from_blobs(tile["shingles"], np.uint64)
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    sets = np.split(codes, offsets[1:-1])
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(vocabulary), bool)
    threshold = Fraction(spec.threshold).limit_denominator(1_000_000)
    for probe, targets in _unlinked_candidate_pairs(spec, tile, component_ids):
        in_probe[sets[probe]] = True
        intersection = np.array(
            [
                np.count_nonzero(in_probe.take(sets[target]))
                for target in targets.tolist()
            ]
        )
        in_probe[sets[probe]] = False
        union = sizes[probe] + sizes[targets] - intersection
        matches = targets[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        merged_ids = component_ids[np.append(matches, probe)]
        component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    node, row_idx = np.unique(initial_ids, return_index=True)
    return {"node": node, "parent": component_ids[row_idx]}
