"""Connected-component analysis of polluted grid cells: spatial regions and spatiotemporal plumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date

from hazeline import sql_fragments as sql
from hazeline.functions.means import mean, is_mean_above
from hazeline.operators.components import label_components
from hazeline.operators.grid import (
    cell_position,
    cell_mean_states,
    daily_degree_mean_states,
)
from hazeline.operators.joins import join_lookup
from hazeline.operators.selection import filter_not_null
from hazeline.schemas import PM10_LIMIT
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint

# The limit for the long-term mean of PM10, in µg/m³.
PM10_LONG_TERM_LIMIT = 40


def find_regions(
    df: DataFrame,
    measure: str = "pm10",
    limit: float = PM10_LONG_TERM_LIMIT,
    max_distance: int = 3,
) -> DataFrame:
    """Return each map cell with a mean above `limit`, labelled with its connected region and that region's size.

    Cells up to `max_distance` grid steps apart are connected, which bridges gaps left by unsampled cells.
    A region is identified by its southernmost, then westernmost cell.
    """
    mean_col = f"mean_{measure}"
    polluted_df = cell_mean_states(df, measure).filter(is_mean_above("tally", limit))
    labelled_df = label_components(
        polluted_df.select("y", "x", mean("tally").alias(mean_col)),
        ["y", "x"],
        max_distance,
    )
    region_cols = {
        "region_lat": expr("root[0] / 10"),
        "region_lon": expr("root[1] / 10"),
    }
    cells_df = checkpoint(
        labelled_df.withColumns(region_cols).select(
            *cell_position(), mean_col, *region_cols
        )
    )
    sizes_df = cells_df.groupBy(*region_cols).agg(count("*").alias("region_cells"))
    return join_lookup(cells_df, sizes_df, list(region_cols)).select(
        *cells_df.columns, "region_cells"
    )


def track_plumes(
    df: DataFrame, measure: str = "pm10", limit: float = PM10_LIMIT
) -> DataFrame:
    """Return the daily cell count, centroid and peak of each plume.

    A plume is a connected component of one-degree cells with a daily mean above `limit`, adjacent in space or
    across consecutive days. It is identified by its starting day and cell.
    """
    polluted_df = (
        filter_not_null(
            daily_degree_mean_states(df, measure), "day", "lat_deg", "lon_deg"
        )
        .filter(is_mean_above("tally", limit))
        .select(
            "day",
            unix_date("day").alias("day_no"),
            "lat_deg",
            "lon_deg",
            mean("tally").alias("level"),
        )
    )
    plume_keys = (
        "date_from_unix_date(int(root[0])) AS start_day",
        "int(root[1]) AS start_lat",
        "int(root[2]) AS start_lon",
    )
    return (
        label_components(polluted_df, ["day_no", "lat_deg", "lon_deg"])
        .groupBy(*map(expr, plume_keys), "day")
        .agg(
            count("*").alias("cell_count"),
            expr("avg(lat_deg) + 0.5D AS centre_lat"),
            expr("avg(lon_deg) + 0.5D AS centre_lon"),
            F.max("level").alias(f"peak_{measure}"),
        )
    )


def polluted_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of high long-term PM10, regardless of country borders."""
    return find_regions(read_analysis_observations(spark, data_dir))


def plume_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily size and position of plumes above the PM10 limit."""
    return track_plumes(read_analysis_observations(spark, data_dir))


# Label propagation over `nodes(id, ...)` and `links(a, b)`: propagate the minimum root ID until convergence.
_CONNECTED_COMPONENTS_CTE = """roots(id, root) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT b, min(changed.root) FROM roots changed JOIN links ON a = changed.id
    JOIN recurring.roots known ON known.id = b WHERE changed.root < known.root GROUP BY b)"""

POLLUTED_REGIONS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT *, row_number() OVER (ORDER BY y, x) AS id FROM {sql.PM10_CELLS} WHERE above_40),
links AS MATERIALIZED (
    SELECT p.id AS a, q.id AS b FROM nodes p JOIN nodes q ON abs(p.y - q.y) <= 3 AND abs(p.x - q.x) <= 3),
{_CONNECTED_COMPONENTS_CTE}
SELECT n.y / 10 AS lat_cell, n.x / 10 AS lon_cell, n.mean_pm10, r.y / 10 AS region_lat, r.x / 10 AS region_lon,
    count(*) OVER (PARTITION BY root) AS region_cells
FROM nodes n JOIN roots ON roots.id = n.id JOIN nodes r ON r.id = root
"""

PLUME_TRACKS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY day, lat_deg, lon_deg) AS id FROM {sql.PM10_DAILY_DEGREE_CELLS} WHERE above_50),
links AS MATERIALIZED (
    SELECT p.id AS a, q.id AS b FROM nodes p
    JOIN nodes q ON abs(p.day - q.day) <= 1 AND abs(p.lat_deg - q.lat_deg) <= 1 AND abs(p.lon_deg - q.lon_deg) <= 1),
{_CONNECTED_COMPONENTS_CTE}
SELECT r.day AS start_day, r.lat_deg AS start_lat, r.lon_deg AS start_lon, n.day, count(*) AS cell_count,
    avg(n.lat_deg) + 0.5 AS centre_lat, avg(n.lon_deg) + 0.5 AS centre_lon, max(n.mean_pm10) AS peak_pm10
FROM nodes n JOIN roots ON roots.id = n.id JOIN nodes r ON r.id = root GROUP BY ALL
"""
