"""Spatial joins. Each uses an equi-join on grid bins followed by an exact check, avoiding a cross join.

`df` must have `lat` and `lon` columns. `lat_col` and `lon_col` name the coordinate columns of `places`.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    shiftright,
    struct,
)

from hazeline.functions.geo import chord_distance, chord_to_km, km_to_chord, unit_vector
from hazeline.operators.joins import join_lookup
from hazeline.operators.selection import filter_not_null
from hazeline.workspace import checkpoint

_BIN_COLUMNS = ["_lat_bin", "_lon_bin"]
_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"_cube_{axis}" for axis in _AXES]
# Pads search distances just enough that floating-point error cannot drop a match.
_TOLERANCE_FACTOR = 1 + 1e-9


def _assign_bins(
    df: DataFrame, places: DataFrame, lat_col: str, lon_col: str, half_width: float
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to one bin and each place to every bin its box overlaps, so no pair is duplicated."""
    if half_width <= 0:
        raise ValueError("half_width must be positive")
    offset = f"{half_width}D"
    bin_size = f"{2 * half_width}D"
    places = filter_not_null(places, lat_col, lon_col)
    for axis, centre, bin_col in zip(("lat", "lon"), (lat_col, lon_col), _BIN_COLUMNS):
        bin_range = f"sequence(floor(({centre} - {offset}) / {bin_size}), floor(({centre} + {offset}) / {bin_size}))"
        places = places.selectExpr("*", f"explode({bin_range}) AS {bin_col}")
        df = df.selectExpr("*", f"floor({axis} / {bin_size}) AS {bin_col}")
    return df, places


def _box_condition(lat_col: str, lon_col: str, half_width: float) -> str:
    return " AND ".join(
        f"{axis} >= {centre} - {half_width}D AND {axis} <= {centre} + {half_width}D"
        for axis, centre in (("lat", lat_col), ("lon", lon_col))
    )


def box_join(
    df: DataFrame,
    places: DataFrame,
    lat_col: str,
    lon_col: str,
    half_width: float = 0.1,
) -> DataFrame:
    """Join each row to every place within `half_width` degrees on both axes, inclusive."""
    candidates = join_lookup(
        *_assign_bins(df, places, lat_col, lon_col, half_width), _BIN_COLUMNS
    )
    return candidates.filter(_box_condition(lat_col, lon_col, half_width)).drop(
        *_BIN_COLUMNS
    )


def box_join_names(
    df: DataFrame,
    places: DataFrame,
    lat_col: str,
    lon_col: str,
    name_col: str,
    half_width: float = 0.1,
) -> DataFrame:
    """Like `box_join`, but add only `name_col`, with one match per distinct non-null name.

    Names are deduplicated within each row, so the operation is stateless on a stream.
    """
    binned, places = _assign_bins(
        df, filter_not_null(places, name_col), lat_col, lon_col, half_width
    )
    places_by_bin = places.groupBy(*_BIN_COLUMNS).agg(
        collect_set(struct(name_col, lat_col, lon_col)).alias("_nearby")
    )
    matches_expr = f"filter(_nearby, place -> {_box_condition(f'place.{lat_col}', f'place.{lon_col}', half_width)})"
    return join_lookup(binned, checkpoint(places_by_bin), _BIN_COLUMNS).selectExpr(
        *df.columns, f"explode(array_distinct({matches_expr}.{name_col})) AS {name_col}"
    )


def radius_join(
    df: DataFrame, places: DataFrame, lat_col: str, lon_col: str, km: float
) -> DataFrame:
    """Join each row to every place within a great-circle distance of `km`, and add `distance_km`.

    Bins are 3D cubes rather than latitude/longitude cells, so they work at the poles and across the
    antimeridian. Each place is replicated to the cubes its search radius overlaps, at most eight.
    """
    if km <= 0:
        raise ValueError("km must be positive")
    chord_radius = km_to_chord(km) * _TOLERANCE_FACTOR
    cube_size = f"{2 * chord_radius}D"
    df = filter_not_null(df, "lat", "lon").withColumn("_row", unit_vector("lat", "lon"))
    places = filter_not_null(places, lat_col, lon_col).withColumn(
        "_place", unit_vector(lat_col, lon_col)
    )
    for axis, cube_col in zip(_AXES, _CUBE_COLUMNS):
        low, high = (
            f"floor((_place.{axis} {sign} {chord_radius}D) / {cube_size})"
            for sign in "-+"
        )
        places = places.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {cube_col}"
        )
        df = df.selectExpr("*", f"floor(_row.{axis} / {cube_size}) AS {cube_col}")
    return (
        join_lookup(df, places, _CUBE_COLUMNS)
        .filter(chord_distance("_row", "_place") <= chord_radius)
        .withColumn("distance_km", chord_to_km(chord_distance("_row", "_place")))
        .filter(col("distance_km") <= km)
        .drop("_row", "_place", *_CUBE_COLUMNS)
    )


def nearest_join(
    df: DataFrame,
    places: DataFrame,
    lat_col: str,
    lon_col: str,
    name_col: str,
    depth: int = 8,
) -> DataFrame:
    """Add the nearest place's `name_col` and `distance_km`, with no distance limit. Ties go to the smallest name.

    Space is subdivided as an octree with `depth` levels (8 gives 50 km cubes). From coarse to fine, each
    occupied cube keeps only the places that could be nearest to some point inside it. Each row then picks from
    its cube's few candidates without being shuffled. Increase `depth` if the spacing between places is smaller
    than the cube size.
    """
    points = filter_not_null(df, "lat", "lon").withColumn(
        "_row", unit_vector("lat", "lon")
    )
    points = points.withColumns(
        {
            cube_col: expr(
                f"least(floor((_row.{axis} + 1) * {2 ** (depth - 1)}), {2**depth - 1})"
            )
            for axis, cube_col in zip(_AXES, _CUBE_COLUMNS)
        }
    )
    occupied_cubes = checkpoint(points.select(*_CUBE_COLUMNS).distinct())
    candidates = (
        filter_not_null(places, lat_col, lon_col)
        .select(name_col, unit_vector(lat_col, lon_col).alias("_place"))
        .distinct()
    )
    for cube_col in _CUBE_COLUMNS:
        candidates = candidates.selectExpr("*", f"explode(array(0L, 1L)) AS {cube_col}")
    for coarse_level, fine_level in pairwise([1, *range(5, depth, 3), depth]):
        candidates = _refine_candidates(
            candidates, occupied_cubes, coarse_level, fine_level, depth
        )
    candidates_by_cube = candidates.groupBy(*_CUBE_COLUMNS).agg(
        collect_list(struct(name_col, "_place.*")).alias("_choices")
    )
    squared_distance = " + ".join(
        f"(_row.{axis} - choice.{axis}) * (_row.{axis} - choice.{axis})"
        for axis in _AXES
    )
    nearest = f"array_min(transform(_choices, choice -> struct(sqrt({squared_distance}) AS _chord, choice.{name_col} AS {name_col})))"
    return (
        join_lookup(points, checkpoint(candidates_by_cube), _CUBE_COLUMNS)
        .selectExpr(*df.columns, f"inline(array({nearest}))")
        .withColumn("distance_km", chord_to_km(col("_chord")))
        .drop("_chord")
    )


def _refine_candidates(
    candidates: DataFrame,
    occupied_cubes: DataFrame,
    coarse_level: int,
    fine_level: int,
    depth: int,
) -> DataFrame:
    """Propagate each coarse cube's candidates to its occupied fine cubes, pruning those that cannot be nearest.

    A place is pruned if its distance to the cube centre exceeds the minimum by more than the cube's diagonal.
    """
    cube_size = 2 / 2**fine_level
    cubes = occupied_cubes.selectExpr(
        *(
            f"shiftright({cube_col}, {depth - fine_level}) AS {axis}"
            for axis, cube_col in zip(_AXES, _CUBE_COLUMNS)
        )
    ).distinct()
    cubes = cubes.select(
        struct(*_AXES).alias("_fine"),
        struct(
            *(expr(f"({axis} + 5e-1) * {cube_size}D - 1 AS {axis}") for axis in _AXES)
        ).alias("_centre"),
        *(
            shiftright(axis, fine_level - coarse_level).alias(cube_col)
            for axis, cube_col in zip(_AXES, _CUBE_COLUMNS)
        ),
    )
    distances = candidates.join(cubes, _CUBE_COLUMNS).withColumns(
        {
            "_gap": chord_distance("_centre", "_place"),
            **{
                cube_col: col(f"_fine.{axis}")
                for axis, cube_col in zip(_AXES, _CUBE_COLUMNS)
            },
        }
    )
    min_distances = distances.groupBy(*_CUBE_COLUMNS).agg(
        F.min("_gap").alias("_least_gap")
    )
    diagonal = cube_size * math.sqrt(3) * _TOLERANCE_FACTOR
    return (
        distances.join(min_distances, _CUBE_COLUMNS)
        .filter(f"_gap <= _least_gap + {diagonal}D")
        .select(*candidates.columns)
    )
