"""Connected components of cells on an n-dimensional integer grid.

Components are first computed within each tile, which bounds the number of edges per group. Only cells near a tile
boundary can connect to another tile, so only those are carried into the next pass, which uses larger tiles. The number
of passes is logarithmic in the grid extent, regardless of component size or shape.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazeline.workspace import checkpoint

CELLS_PER_TILE = 2**14
TILE_GROWTH = 8


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given undirected edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _resolve_tile(links: pa.Table) -> pa.Table:
    """Replace a tile's edges with one edge from each cell to its root, the smallest cell in its component."""
    endpoints = pa.concat_arrays(
        [links["cell"].combine_chunks(), links["root"].combine_chunks()]
    )
    coordinates = endpoints.flatten().to_numpy().reshape(len(endpoints), -1)
    _, unique_idx, node_ids = np.unique(
        coordinates, axis=0, return_index=True, return_inverse=True
    )
    roots = _find_component_roots(len(unique_idx), *node_ids.reshape(2, -1))
    tile = links["tile"].take(np.zeros(len(unique_idx), dtype=int))
    return pa.table(
        {
            "tile": tile,
            "cell": endpoints.take(unique_idx),
            "root": endpoints.take(unique_idx[roots]),
        }
    )


def _build_neighbour_edges(
    cells_df: DataFrame, axes: Sequence[str], radius: int
) -> DataFrame:
    """Build an edge from each cell to every lexicographically smaller cell within `radius` steps on all axes."""
    offsets = [
        offset
        for offset in product(range(-radius, radius + 1), repeat=len(axes))
        if offset > (0,) * len(axes)
    ]
    coords_df = cells_df.selectExpr(*(f"bigint({axis}) AS {axis}" for axis in axes))
    coords_expr = f"array({', '.join(axes)})"
    offsets_sql = ", ".join(
        f"array({', '.join(map(str, offset))})" for offset in offsets
    )
    candidates_df = coords_df.selectExpr(
        f"{coords_expr} AS root", f"explode(array({offsets_sql})) AS step"
    ).selectExpr(
        "root", *(f"root[{i}] + step[{i}] AS {axis}" for i, axis in enumerate(axes))
    )
    return candidates_df.join(coords_df, list(axes), "semi").selectExpr(
        f"{coords_expr} AS cell", "root"
    )


def _resolve_tiles(links: DataFrame, num_partitions: int) -> DataFrame:
    grouped_by_tile = links.repartition(num_partitions, "tile").groupBy("tile")
    return grouped_by_tile.applyInArrow(
        _resolve_tile, "tile array<bigint>, cell array<bigint>, root array<bigint>"
    )


def _iter_merge_passes(
    links: DataFrame, tile_width: int, radius: int
) -> Iterator[DataFrame]:
    """Yield cell-to-root mappings for progressively larger tiles, until at most one tile has boundary cells left."""
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    links = links.selectExpr("*", f"transform(root, at -> at div {tile_width}) AS tile")
    num_partitions = parallelism
    while True:
        resolved_df = checkpoint(_resolve_tiles(links, num_partitions))
        yield resolved_df
        boundary_df = resolved_df.filter(
            f"exists(cell, at -> (at - {radius}) div {tile_width} != (at + {radius}) div {tile_width})"
        )
        links = boundary_df.withColumn(
            "tile", expr(f"transform(tile, at -> at div {TILE_GROWTH})")
        )
        num_tiles = links.select("tile").distinct().count()
        if num_tiles <= 1:
            yield _resolve_tiles(links, 1)
            return
        tile_width = tile_width * TILE_GROWTH
        num_partitions = min(num_tiles, parallelism)


def label_components(
    cells_df: DataFrame,
    axes: Sequence[str],
    radius: int = 1,
    cells_per_tile: int = CELLS_PER_TILE,
) -> DataFrame:
    """Add a `root` array column with the coordinates of the lexicographically smallest cell in each component.

    Input cells must be distinct. Two cells are adjacent if they differ by at most `radius` in each of the integer
    columns `axes`.
    """
    cells_df = checkpoint(cells_df)
    labelled_df = cells_df.selectExpr(
        "*", f"CAST(array({', '.join(axes)}) AS ARRAY<BIGINT>) AS root"
    )
    tile_width = max(round(cells_per_tile ** (1 / len(axes))), 1)
    for resolved_df in _iter_merge_passes(
        _build_neighbour_edges(cells_df, axes, radius), tile_width, radius
    ):
        # A cell can appear in several tiles. Any of its roots is valid because later passes merge them.
        root_updates_df = resolved_df.groupBy(col("cell").alias("root")).agg(
            F.min("root").alias("_moved")
        )
        labelled_df = labelled_df.join(root_updates_df, "root", "left").selectExpr(
            *cells_df.columns, "coalesce(_moved, root) AS root"
        )
    return labelled_df
