"""Daily PM10 surfaces with uncertainty, using simple kriging of log PM10 around the daily mean.

Readings are pre-aggregated by day and grid cell, which bounds the downstream cost: the variogram pairs each cell
with a fixed set of neighbours, and each map tile is predicted from at most a few hundred cells. Tiles overlap by
50% and are blended to avoid discontinuities. Far from any reading, the prediction reverts to the daily mean and the
interval is widest.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, floor, log1p

from hazeline.functions.clock import epoch_to_utc_date
from hazeline.functions.geo import (
    EARTH_RADIUS_KM,
    EUROPE,
    Box,
    chord_distance,
    unit_vector,
)
from hazeline.operators.selection import filter_not_null
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint

# All measured in grid cells: the variogram lags, the tile stride (half the tile width), and the margin around each
# tile from which observations are also used.
LAGS = (1, 2, 3, 5, 8, 12)
TILE_STEP = 8
MARGIN = 3
# Z-score for a two-sided 95% interval.
Z_95 = 1.959964


@dataclass(frozen=True)
class CovarianceModel:
    """Exponential covariance model: `sill` decays on the scale `range_km`, and `nugget` is per-cell noise variance."""

    nugget: float
    sill: float
    range_km: float

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the covariance matrix between two sets of unit vectors, excluding the nugget."""
        distance_km = EARTH_RADIUS_KM * np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))
        return self.sill * np.exp(-distance_km / self.range_km)


def daily_cells(df: DataFrame, spacing: float) -> DataFrame:
    """Return the centroid and `level`, log(1 + mean PM10), per day and grid cell (y, x) of `spacing` degrees."""
    return (
        filter_not_null(df, "lat", "lon", "pollution_dt")
        .filter("pm10 >= 0 AND abs(lat) <= 90 AND abs(lon) <= 180")
        .withColumns(
            {
                "day": epoch_to_utc_date(),
                "y": floor(col("lat") / spacing),
                "x": floor(col("lon") / spacing),
            }
        )
        .groupBy("day", "y", "x")
        .agg(
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
            log1p(avg("pm10")).alias("level"),
        )
    )


def empirical_variogram(cells_df: DataFrame, bin_km: float) -> DataFrame:
    """Compute the semivariance per distance bin from same-day cell pairs at northward and eastward lags."""
    located_df = cells_df.select(
        "day", "y", "x", "level", unit_vector("lat", "lon").alias("at")
    )
    offsets = ", ".join(
        f"struct({dy} AS dy, {dx} AS dx)"
        for lag in LAGS
        for dy, dx in ((lag, 0), (0, lag))
    )
    shifted_df = located_df.selectExpr("*", f"inline(array({offsets}))").selectExpr(
        "day", "y + dy AS y", "x + dx AS x", "level AS other_level", "at AS other_at"
    )
    return (
        located_df.join(shifted_df.hint("merge"), ["day", "y", "x"])
        .withColumn("km", chord_distance("at", "other_at") * EARTH_RADIUS_KM)
        .groupBy(floor(col("km") / bin_km).alias("bin"))
        .agg(
            avg("km").alias("km"),
            expr("avg(pow(level - other_level, 2)) / 2 AS gamma"),
            count("*").alias("pairs"),
        )
    )


def overall_variance(cells_df: DataFrame) -> DataFrame:
    """Return the overall variance of `level` as a variogram bin at a distance where cells are uncorrelated.

    The result is empty if there are fewer than two cells.
    """
    variance_df = cells_df.selectExpr(
        f"{math.pi * EARTH_RADIUS_KM}D AS km",
        "variance(level) AS gamma",
        "count(*) AS pairs",
    )
    return variance_df.filter("pairs > 1")


def fit_covariance(variogram_df: DataFrame) -> CovarianceModel | None:
    """Fit a covariance model to a variogram by weighted least squares, favouring short-range bins with many pairs."""
    bins = variogram_df.select("km", "gamma", "pairs").collect()
    if not bins:
        return None
    km, gamma, pair_counts = np.array(sorted(bins), dtype=float).T
    weight = np.sqrt(pair_counts / np.maximum(km, 1))

    def fit_for_range(range_km: float) -> tuple[float, CovarianceModel]:
        design = (
            np.column_stack([np.ones_like(km), 1 - np.exp(-km / range_km)])
            * weight[:, None]
        )
        params = np.maximum(np.linalg.lstsq(design, gamma * weight)[0], 1e-6)
        return np.square(design @ params - gamma * weight).sum(), CovarianceModel(
            *params, range_km
        )

    return min(
        map(fit_for_range, np.geomspace(10, 5000, 60)),
        key=lambda candidate: candidate[0],
    )[1]


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def simple_kriging(
    model: CovarianceModel,
    observed_points: np.ndarray,
    residuals: np.ndarray,
    target_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kriging estimate and variance at `target_points`, given residuals from the mean at `observed_points`.

    Both sets of points are unit vectors.
    """
    cross_cov = model.between(observed_points, target_points)
    weights = np.linalg.solve(
        model.between(observed_points, observed_points)
        + model.nugget * np.eye(len(observed_points)),
        cross_cov,
    )
    return residuals @ weights, np.maximum(
        model.sill + model.nugget - (weights * cross_cov).sum(axis=0), 0
    )


def _predict_tile(
    key: tuple, table: pa.Table, model: CovarianceModel | None, spacing: float
) -> pa.Table:
    """Predict a tile's cells, with blending weights that taper towards the edge and sum to 1 across tiles."""
    day, tile_y, tile_x = key
    offsets = np.arange(-TILE_STEP, TILE_STEP)
    y, x = (
        axis.ravel()
        for axis in np.meshgrid(
            *(tile.as_py() * TILE_STEP + offsets for tile in (tile_y, tile_x))
        )
    )
    taper = 1 - np.abs(offsets + 0.5) / TILE_STEP
    (day_stats,) = table.filter(table["level"].is_null()).to_pylist()
    level = np.full(len(y), day_stats["day_level"])
    std_error = pa.nulls(len(y), pa.float64())
    if model:
        observations = table.filter(table["level"].is_valid())
        observed_points = _unit_vectors(
            observations["lat"].to_numpy(), observations["lon"].to_numpy()
        )
        target_points = _unit_vectors((y + 0.5) * spacing, (x + 0.5) * spacing)
        residual, variance = simple_kriging(
            model,
            observed_points,
            observations["level"].to_numpy() - day_stats["day_level"],
            target_points,
        )
        level = level + residual
        std_error = np.sqrt(variance * (1 + 1 / day_stats["day_cells"]))
    weight = np.outer(taper, taper).ravel()
    return pa.table(
        {
            "day": pa.repeat(day, len(y)),
            "y": y,
            "x": x,
            "weight": weight,
            "level": level,
            "error": std_error,
        }
    )


def predict_surface(
    cells_df: DataFrame, model: CovarianceModel | None, spacing: float, bbox: Box
) -> DataFrame:
    """Predict the median and 95% interval at every cell centre in `bbox`, for each day with readings.

    The interval bounds are null if `model` is None.
    """
    day_stats_df = cells_df.groupBy("day").agg(
        avg("level").alias("day_level"), count("*").alias("day_cells")
    )
    radius = TILE_STEP + MARGIN
    for axis, low, high in (("y", bbox.south, bbox.north), ("x", bbox.west, bbox.east)):
        first_tile = math.floor(low / spacing / TILE_STEP)
        last_tile = math.floor(high / spacing / TILE_STEP) + 1
        day_stats_df = day_stats_df.selectExpr(
            "*", f"explode(sequence({first_tile}L, {last_tile}L)) AS tile_{axis}"
        )
        tile_range_expr = f"sequence(floor(({axis} - {radius}) / {TILE_STEP}) + 1, floor(({axis} + {radius}) / {TILE_STEP}))"
        cells_df = cells_df.selectExpr(
            "*", f"explode({tile_range_expr}) AS tile_{axis}"
        )
        cells_df = cells_df.filter(col(f"tile_{axis}").between(first_tile, last_tile))
    # Tiles are small but compute-heavy, so set an explicit partition count to prevent AQE from coalescing partitions.
    tile_keys = ["day", "tile_y", "tile_x"]
    num_partitions = 4 * cells_df.sparkSession.sparkContext.defaultParallelism
    grouped_by_tile = (
        cells_df.unionByName(day_stats_df, allowMissingColumns=True)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
    )
    predictions_df = grouped_by_tile.applyInArrow(
        lambda key, table: _predict_tile(key, table, model, spacing),
        "day date, y bigint, x bigint, weight double, level double, error double",
    )
    located_df = predictions_df.selectExpr(
        "*", f"(y + 0.5D) * {spacing}D AS lat", f"(x + 0.5D) * {spacing}D AS lon"
    )
    weighted_sums = (
        expr(f"sum(weight * {name}) AS {name}") for name in ("level", "error")
    )
    return (
        located_df.filter(bbox.contains())
        .groupBy("day", "lat", "lon")
        .agg(*weighted_sums)
        .selectExpr(
            "day",
            "lat",
            "lon",
            "greatest(expm1(level), 0) AS pm10",
            f"IF(level < {Z_95} * error, 0, expm1(level - {Z_95} * error)) AS pm10_low",
            f"IF(level < -{Z_95} * error, 0, expm1(level + {Z_95} * error)) AS pm10_high",
        )
    )


def krige(df: DataFrame, spacing: float = 0.5, bbox: Box = EUROPE) -> DataFrame:
    """Fit one covariance model across all days and predict each day's surface on a grid of `spacing` degrees."""
    cells_df = checkpoint(daily_cells(df, spacing))
    variogram_df = empirical_variogram(
        cells_df, bin_km=math.radians(spacing) * EARTH_RADIUS_KM / 2
    ).drop("bin")
    return predict_surface(
        cells_df,
        fit_covariance(variogram_df.union(overall_variance(cells_df))),
        spacing,
        bbox,
    )


def kriged_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM10 on a half-degree grid over the sampled area, with a 95% prediction interval."""
    return krige(read_analysis_observations(spark, data_dir))
