"""Clustering of map cells into pollution regimes by pollutant profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MaxAbsScaler, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit

from hazeline.functions.statistics import steady_mean
from hazeline.operators.grid import map_cell
from hazeline.operators.selection import filter_not_null
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint

PROFILE_POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")


def cluster_cells(
    df: DataFrame,
    pollutants: Sequence[str] = PROFILE_POLLUTANTS,
    regimes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Assign each map cell a zero-based `regime` using k-means on its standardised pollutant means."""
    means = array(*map(steady_mean, pollutants))
    cells_df = checkpoint(
        filter_not_null(df, "lat", "lon", *pollutants)
        .groupBy(*map_cell())
        .agg(count("*").alias("row_count"), array_to_vector(means).alias("means"))
    )
    if cells_df.isEmpty():
        return cells_df.select(
            "lat_cell", "lon_cell", "row_count", lit(0).alias("regime")
        )
    # Apply max-abs scaling first so that corrupt, extreme means cannot overflow the variance calculation.
    scaled_df = (
        MaxAbsScaler(inputCol="means", outputCol="bounded")
        .fit(cells_df)
        .transform(cells_df)
    )
    features_df = (
        StandardScaler(withMean=True, inputCol="bounded", outputCol="features")
        .fit(scaled_df)
        .transform(scaled_df)
    )
    model = KMeans(
        k=regimes, seed=seed, maxIter=100, tol=0.02, predictionCol="regime"
    ).fit(features_df)
    return model.transform(features_df).select(
        "lat_cell", "lon_cell", "row_count", "regime"
    )


def pollution_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster map cells into six pollution regimes."""
    return cluster_cells(read_analysis_observations(spark, data_dir))
