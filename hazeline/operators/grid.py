"""Grid cell aggregations and neighbourhood operations. Cells of 0.1 degrees have integer indices `y` and `x`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hazeline.functions.clock import epoch_to_utc_date
from hazeline.functions.geo import Box, cell_index, floor_to_degree, snap_to_grid
from hazeline.functions.means import tally
from hazeline.operators.selection import filter_not_null


def map_cell(decimals: int = 1) -> list[Column]:
    """Return `lat_cell` and `lon_cell`, the coordinates rounded to `decimals` places."""
    return [
        snap_to_grid("lat", decimals).alias("lat_cell"),
        snap_to_grid("lon", decimals).alias("lon_cell"),
    ]


def degree_cell() -> list[Column]:
    """Return `lat_deg` and `lon_deg`, the coordinates rounded down to whole degrees."""
    return [
        floor_to_degree("lat").alias("lat_deg"),
        floor_to_degree("lon").alias("lon_deg"),
    ]


def map_tile(degrees: int = 3) -> Column:
    """Return the tile ID for `lat_cell` and `lon_cell`. Tiling limits how much data a cell update rewrites."""
    tile_row, tile_col = (
        f"floor((greatest(-{bound}, least({bound}, {cell_col})) + {bound}) / {degrees})"
        for cell_col, bound in (("lat_cell", 90), ("lon_cell", 180))
    )
    return expr(f"int({tile_row} * 1000 + {tile_col})")


def cell_position() -> list[Column]:
    """Convert the cell indices `y` and `x` to `lat_cell` and `lon_cell`."""
    return [expr("y / 10 AS lat_cell"), expr("x / 10 AS lon_cell")]


def cell_mean_states(df: DataFrame, measure: str) -> DataFrame:
    """Aggregate non-null `measure` values into a mean state per cell, returning `y, x, tally`."""
    valid_df = filter_not_null(df, measure, "lat", "lon")
    cell_keys = [cell_index("lat").alias("y"), cell_index("lon").alias("x")]
    return valid_df.groupBy(*cell_keys).agg(tally(measure).alias("tally"))


def daily_degree_mean_states(df: DataFrame, measure: str) -> DataFrame:
    """Aggregate non-null `measure` values into a mean state (`tally`) per `lat_deg`, `lon_deg` and `day`."""
    valid_df = filter_not_null(df, measure, "lat", "lon", "pollution_dt")
    return valid_df.groupBy(*degree_cell(), epoch_to_utc_date().alias("day")).agg(
        tally(measure).alias("tally")
    )


def neighbourhood_sums(cells: DataFrame, value_col: str, radius: int) -> DataFrame:
    """Add the count (`neighbours`) and `neighbour_sum` of cells within `radius` steps, including the cell itself.

    Cells are replicated to nearby grid rows and summed with a window along each row. This shuffles
    2 * radius + 1 copies per cell rather than the square of that.
    """
    replicated = cells.selectExpr(
        "*", f"explode(sequence(y - {radius}, y + {radius})) AS _line"
    )
    window = Window.partitionBy("_line").orderBy("x").rangeBetween(-radius, radius)
    sums = {
        "neighbours": count("*").over(window),
        "neighbour_sum": F.sum(value_col).over(window),
    }
    return replicated.withColumns(sums).filter("_line = y").drop("_line")


def fill_from_neighbours(
    cells: DataFrame, value_col: str, bbox: Box, steps: int
) -> DataFrame:
    """Iteratively fill empty cells in `bbox` with the mean of the populated cells among their eight neighbours.

    Each iteration fills one ring of cells and is recorded in `step`. Only the latest ring (the frontier) can
    border an empty cell, so only its values are propagated.
    """
    south, north, west, east = (
        round(bound * 10) for bound in (bbox.south, bbox.north, bbox.west, bbox.east)
    )
    in_bounds = f"y >= {south} AND y <= {north} AND x >= {west} AND x <= {east}"
    offsets = ", ".join(
        f"struct({dy} AS dy, {dx} AS dx)" for dy in (0, -1, 1) for dx in (0, -1, 1)
    )
    filled = cells.filter(in_bounds).selectExpr("y", "x", value_col, "0 AS step")
    for step in range(1, steps + 1):
        propagated = filled.selectExpr(
            "*", f"inline(slice(array({offsets}), 1, IF(step = {step - 1}, 9, 1)))"
        )
        propagated = propagated.selectExpr(
            "y + dy AS y",
            "x + dx AS x",
            value_col,
            "IF(dy = 0 AND dx = 0, step, NULL) AS own",
        )
        filled = (
            propagated.filter(in_bounds)
            .groupBy("y", "x")
            .agg(
                expr(
                    f"coalesce(max(IF(own IS NULL, NULL, {value_col})), avg({value_col})) AS {value_col}"
                ),
                expr(f"coalesce(max(own), {step}) AS step"),
            )
        )
    return filled
