"""Map layers: quadrants, a tile pyramid, hotspots and a gap-filled grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from hazeline import sql_fragments as sql
from hazeline.functions.geo import EUROPE, Box, tile_x, tile_y
from hazeline.functions.means import mean
from hazeline.operators.grid import (
    cell_position,
    cell_mean_states,
    fill_from_neighbours,
    neighbourhood_sums,
)
from hazeline.operators.selection import filter_not_null
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.tables import read_analysis_observations, read_table
from hazeline.workspace import checkpoint, new_scratch_path


def build_tile_pyramid(
    df: DataFrame, measure: str = "pm10", min_zoom: int = 2, max_zoom: int = 10
) -> DataFrame:
    """Compute count, mean and maximum per non-empty web map tile. Lower zooms are rolled up from `max_zoom`."""
    max_zoom_tiles = (
        filter_not_null(df, measure)
        .filter("lat >= -85 AND lat <= 85 AND lon >= -180 AND lon < 180")
        .groupBy(tile_x("lon", max_zoom).alias("x"), tile_y("lat", max_zoom).alias("y"))
        .agg(
            count("*").alias("n"),
            F.sum(measure).alias("total"),
            F.max(measure).alias("peak"),
        )
    )
    return (
        max_zoom_tiles.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        )
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.sum("n").alias("row_count"),
            expr(f"sum(total) / sum(n) AS mean_{measure}"),
            F.max("peak").alias(f"max_{measure}"),
        )
    )


def publish_tiles(df: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the PM10 tiles at `target_path`, partitioned by zoom level, and return them."""
    table = OverwriteTable(df.sparkSession, target_path, partition_by="zoom")
    table.replace(build_tile_pyramid(df))
    return table.read()


def _compute_cell_means(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    return cell_mean_states(df, measure).select(
        "y", "x", mean("tally").alias(output_col)
    )


def compute_hotspot_scores(
    df: DataFrame, measure: str = "pm10", radius: int = 3
) -> DataFrame:
    """Compute each grid cell's Getis-Ord Gi* z-score, which compares its neighbourhood with the global mean."""
    mean_col = f"mean_{measure}"
    cells = checkpoint(_compute_cell_means(df, measure, mean_col))
    cell_count, global_mean, global_stddev = cells.selectExpr(
        "count(*)",
        f"avg({mean_col})",
        f"IF(min({mean_col}) < max({mean_col}), stddev_pop({mean_col}), NULL)",
    ).first()
    neighbourhoods = neighbourhood_sums(
        cells.withColumn("excess", col(mean_col) - lit(global_mean)), "excess", radius
    )
    standard_error = lit(global_stddev) * expr(
        f"sqrt(try_divide(neighbours * ({cell_count}D - neighbours), {cell_count - 1}))"
    )
    z_score = try_divide("neighbour_sum", standard_error)
    return neighbourhoods.select(
        *cell_position(),
        mean_col,
        expr("int(neighbours) AS neighbours"),
        z_score.alias("z_score"),
    )


def fill_grid_gaps(
    df: DataFrame, measure: str = "pm10", bbox: Box = EUROPE, max_steps: int = 5
) -> DataFrame:
    """Interpolate cell means into empty cells up to `max_steps` cells away. Measured cells have `fill_round` 0."""
    filled = fill_from_neighbours(
        _compute_cell_means(df, measure, measure), measure, bbox, max_steps
    )
    return filled.select(*cell_position(), measure, col("step").alias("fill_round"))


def label_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation with its quadrant of the sampled area."""
    observations = read_table(spark, data_dir, "observations")
    return observations.select(
        "ts", "country", "lat", "lon", "pm10", EUROPE.quadrant().alias("quadrant")
    )


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build PM10 web map tiles for zoom levels 2 to 10, so that the heatmap loads only the visible tiles."""
    return publish_tiles(
        read_analysis_observations(spark, data_dir), new_scratch_path(spark, "tiles")
    )


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM10 hotspot score of each grid cell's neighbourhood."""
    return compute_hotspot_scores(read_analysis_observations(spark, data_dir))


def fill_heatmap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM10 heatmap with gaps filled from neighbouring cells."""
    return fill_grid_gaps(read_analysis_observations(spark, data_dir))


LABEL_QUADRANTS_SQL = f"""
SELECT ts, country, lat, lon, pm10, CASE WHEN {sql.all_not_null("lat", "lon")} THEN
    if(lat < ({EUROPE.north}e0 - {EUROPE.south}e0) / 2 + {EUROPE.south}e0, 'south_', 'north_')
    || if(lon < ({EUROPE.east}e0 - ({EUROPE.west}e0)) / 2 + {EUROPE.west}e0, 'west', 'east') END AS quadrant
FROM observations
"""

HEATMAP_PYRAMID_SQL = f"""
SELECT zoom, floor(2 ^ zoom * (lon + 180) / 360)::INT AS tile_x,
    floor(2 ^ zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS tile_y,
    count(*) AS row_count, avg(pm10) AS mean_pm10, max(pm10) AS max_pm10
FROM (SELECT lat, lon, pm10, unnest(range(2, 11))::INT AS zoom FROM {sql.ANALYSIS_OBSERVATIONS}
      WHERE pm10 IS NOT NULL AND lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180)
GROUP BY ALL
"""

GRID_HOTSPOTS_SQL = f"""
WITH cells AS (
    SELECT *, count(*) OVER () AS n, avg(mean_pm10) OVER () AS m, stddev_pop(mean_pm10) OVER () AS s
    FROM {sql.PM10_CELLS})
SELECT c.y / 10 AS lat_cell, c.x / 10 AS lon_cell, c.mean_pm10, count(*)::INT AS neighbours,
    (sum(o.mean_pm10) - count(*) * c.m)
        / nullif(c.s * sqrt(count(*) * (c.n - count(*)) / nullif(c.n - 1, 0)), 0) AS z_score
FROM cells c JOIN cells o ON o.y BETWEEN c.y - 3 AND c.y + 3 AND o.x BETWEEN c.x - 3 AND c.x + 3
GROUP BY c.y, c.x, c.mean_pm10, c.n, c.m, c.s
"""

_IN_MAP_BOUNDS_SQL = "y BETWEEN 361 AND 671 AND x BETWEEN -56 AND 414"
_GAP_FILL_CTES = ", ".join(
    f"""map_{step} AS MATERIALIZED (
        FROM map_{step - 1} UNION ALL
        SELECT y, x, avg(pm10), {step}
        FROM (SELECT y + unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS y, x + unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS x, pm10
              FROM map_{step - 1})
        ANTI JOIN map_{step - 1} USING (y, x) WHERE {_IN_MAP_BOUNDS_SQL} GROUP BY y, x)"""
    for step in range(1, 6)
)

FILL_HEATMAP_GAPS_SQL = f"""
WITH map_0 AS (SELECT y, x, mean_pm10 AS pm10, 0 AS fill_round FROM {sql.PM10_CELLS} WHERE {_IN_MAP_BOUNDS_SQL}),
{_GAP_FILL_CTES}
SELECT y / 10 AS lat_cell, x / 10 AS lon_cell, pm10, fill_round FROM map_5
"""
