"""Segment rows by k-means clustering on their measures."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.literals import json_literal
from tierhouse.functions.logic import all_of
from tierhouse.functions.names import column, columns
from tierhouse.functions.numbers import is_finite
from tierhouse.runtime import collect_bounded

# Maximum distance between a centroid and its cluster mean at convergence, in standardised units.
CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 300


def with_segment(
    df: DataFrame, measure_cols: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Keep rows with finite measures and add a one-based ``segment`` and its centroid, ``centre``.

    Each row is assigned to the nearest centroid by Euclidean distance on the standardised measures.
    All ``k`` segments are non-empty if there are at least ``k`` distinct points. ``centre`` is an
    array in the measures' original units, and segments are numbered in centroid sort order.
    """
    valid_df = df.filter(
        all_of(is_finite(value.cast("double")) for value in columns(measure_cols))
    )
    ((num_rows, means, stddevs),) = valid_df.agg(
        F.count("*"),
        F.array(*[F.zeroifnull(F.avg(value)) for value in columns(measure_cols)]),
        F.array(
            *[F.zeroifnull(F.stddev_pop(value)) for value in columns(measure_cols)]
        ),
    ).collect()
    z_scores = [
        (column(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(measure_cols, means, stddevs, strict=True)
    ]
    feature_cols = [f"_axis_{index}" for index in range(len(measure_cols))]
    scaled_df = valid_df.withColumns(dict(zip(feature_cols, z_scores, strict=True)))
    points_df = scaled_df.select(*feature_cols)
    centroids = (
        _fit_centroids(points_df, k, seed)
        if num_rows
        else np.zeros((1, len(measure_cols)))
    )
    unscaled_centroids = json_literal(
        (centroids * stddevs + means).tolist(), "array<array<double>>"
    )
    return (
        scaled_df.withColumn(
            "segment", _nearest_centroid(feature_cols, centroids)["number"] + 1
        )
        .withColumn("centre", F.element_at(unscaled_centroids, F.col("segment")))
        .drop(*feature_cols)
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``)."""

    def build_candidate_sql(index: int, centroid: Sequence[float]) -> str:
        diffs = (
            f"({name} - ({coord:.17E}))"
            for name, coord in zip(feature_cols, centroid, strict=True)
        )
        distance_sql = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"named_struct('distance', {distance_sql}, 'number', {index})"

    candidates_sql = ", ".join(
        build_candidate_sql(*entry) for entry in enumerate(centroids.tolist())
    )
    return F.expr(f"array_min(array({candidates_sql}))")


def _fit_centroids(points_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Run Spark ML k-means, then validate the centroids and refine them if needed.

    Spark's implementation can leave a cluster empty or stop one iteration before convergence.
    """
    kmeans = KMeans(k=k, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS)
    model = kmeans.fit(
        points_df.select(array_to_vector(F.array(*points_df.columns)).alias("features"))
    )
    centroids = np.array(model.clusterCenters())
    for _ in range(_MAX_ITERATIONS):
        centroids = np.unique(centroids, axis=0)
        clusters = _summarize_clusters(points_df, centroids)
        means = np.array([cluster["mean"] for cluster in clusters])
        reseed_candidates = [
            cluster["outermost"] for cluster in clusters if cluster["is_mixed"]
        ]
        if len(means) < k and reseed_candidates:
            farthest = max(reseed_candidates, key=lambda member: member["distance"])
            centroids = np.vstack([means, farthest["point"]])
        elif (
            len(means) < len(centroids)
            or max(map(math.dist, means, centroids)) > CONVERGENCE_TOLERANCE
        ):
            centroids = means
        else:
            return centroids
    raise RuntimeError(f"The segments have not settled after {_MAX_ITERATIONS} passes")


def _summarize_clusters(points_df: DataFrame, centroids: np.ndarray) -> list[dict]:
    """Summarise each non-empty cluster, in centroid order.

    A summary holds the mean, the point farthest from the centroid and whether any points differ.
    """
    feature_cols = points_df.columns
    member = F.struct("nearest.distance", F.array(*feature_cols).alias("point"))
    summaries_df = (
        points_df.withColumn("nearest", _nearest_centroid(feature_cols, centroids))
        .groupBy("nearest.number")
        .agg(
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.max(member).alias("outermost"),
            (
                F.array(*map(F.min, feature_cols)) != F.array(*map(F.max, feature_cols))
            ).alias("is_mixed"),
        )
    )
    return (
        collect_bounded(summaries_df, len(centroids), "segments")
        .sort_by("number")
        .to_pylist()
    )
