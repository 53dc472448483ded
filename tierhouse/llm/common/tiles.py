"""Split each cell's pairwise comparisons into tiles that fit in one task, even for skewed cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.common.tables import materialize_and_free_shuffle
from tierhouse.operators.lookups import Lookup, join_lookups


def with_tiles(df: DataFrame, capacity: int, weight: Column | int = 1) -> DataFrame:
    """Add a ``tile`` column so that each build/probe pair in a cell occurs in exactly one tile.

    Each row has an integer ``cell``, a ``node`` id and the flags ``host`` (build side) and
    ``guest`` (probe side), which may both be true. Each side of a cell is hashed by id into slices
    with a total weight of about ``capacity``. A tile joins one slice from each side, and the output
    flags give a row's sides in that tile. Rows in cells within the capacity are not replicated.
    """

    def count_slices(side: str) -> Column:
        total_weight = F.sum(F.when(F.col(side), weight))
        return F.greatest(F.ceil(total_weight / capacity), F.lit(1)).alias(
            f"{side}_slices"
        )

    slice_counts = df.groupBy("cell").agg(count_slices("host"), count_slices("guest"))
    oversized_cells = materialize_and_free_shuffle(
        slice_counts.filter(F.col("host_slices") * F.col("guest_slices") > 1),
        "crowded-cells",
    )
    height, width = (
        F.coalesce(name, F.lit(1)) for name in ("host_slices", "guest_slices")
    )
    grid_row, grid_col = (
        F.pmod(F.xxhash64("node"), count) for count in (height, width)
    )

    # Tile indices are row-major. Replicate build rows across a grid row, probe rows down a column.
    build_tiles = F.when(
        F.col("host"), F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    probe_tiles = F.when(
        F.col("guest"), F.sequence(grid_col, height * width - 1, width)
    )
    tile_indices = F.coalesce(
        F.array_union(build_tiles, probe_tiles), build_tiles, probe_tiles
    )
    tile_index = F.col("place")
    return (
        join_lookups(df, [Lookup("cell", oversized_cells)], "left")
        .withColumn("place", F.explode(tile_indices))
        .withColumns(
            {
                "tile": F.xxhash64("cell", tile_index),
                "host": F.col("host") & (F.floor(tile_index / width) == grid_row),
                "guest": F.col("guest") & (tile_index % width == grid_col),
            }
        )
        .drop("place", "host_slices", "guest_slices")
    )
