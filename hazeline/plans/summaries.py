"""Approximate summaries of the full history: percentile sketches, distinct-site sketches and a stratified sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    row_number,
    xxhash64,
)

from hazeline.functions.clock import timestamp_to_utc_date, week_start
from hazeline.operators.grid import degree_cell
from hazeline.operators.sampling import sample_per_group, parquet_row_id
from hazeline.operators.selection import filter_not_null
from hazeline.schemas import PM10_LIMIT, POLLUTANTS
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import new_scratch_path

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_percentiles(
    df: DataFrame, pollutants: Sequence[str] = POLLUTANTS, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate percentiles per country and pollutant, with rank error bounded by `relative_error`."""
    percentile_args = f"array({', '.join(map(str, PERCENTILES.values()))}), {round(1 / relative_error)}"
    agg_exprs = (
        f"struct(count({name}) AS n, percentile_approx({name}, {percentile_args}) AS at) AS {name}"
        for name in pollutants
    )
    return (
        df.groupBy("country")
        .agg(*map(expr, agg_exprs))
        .unpivot("country", list(pollutants), "pollutant", "sketch")
        .filter("sketch.n > 0")
        .selectExpr(
            "country",
            "pollutant",
            "sketch.n AS value_count",
            *(
                f"sketch.at[{index}] AS {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def store_site_sketches(df: DataFrame, target_path: str) -> DataFrame:
    """Write a HyperLogLog sketch of the sampled points per country and week, and return all stored sketches.

    `df` must cover complete weeks because their partitions are overwritten. Other partitions are preserved.
    """
    weekly_df = (
        filter_not_null(df, "lat", "lon")
        .groupBy("country", week_start(timestamp_to_utc_date()).alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("lat", "lon"), SKETCH_BITS).alias("sites"),
        )
    )
    table = OverwriteTable(df.sparkSession, target_path, partition_by="week_start")
    table.replace_partitions(weekly_df)
    return table.read()


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_site_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct point counts per country using only the sketches."""
    cumulative_sketch = hll_union_agg("sites").over(
        Window.partitionBy("country").orderBy("week_start")
    )
    return sketches.select(
        "country",
        "week_start",
        "row_count",
        _estimate_distinct_count(col("sites")).alias("week_sites"),
        _estimate_distinct_count(cumulative_sketch).alias("sites_to_date"),
    )


def draw_stratified_sample(
    df: DataFrame, marked: Column, rows_per_cell: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to `rows_per_cell` random rows from each one-degree cell and add their sampling `weight`.

    A few sampled rows can carry much of the total weight, so each cell is stratified by `marked` to reduce variance.
    Allocation is proportional, with stochastic rounding so that all rows in a cell have the same inclusion
    probability. `df` must not contain duplicate rows.
    """
    cell_keys = ["lat_deg", "lon_deg"]
    gridded_df = filter_not_null(df, "lat", "lon").select(
        *degree_cell(), marked.eqNullSafe(True).alias("marked"), "*"
    )
    rounding_offset = f"pmod(xxhash64(lat_deg, lon_deg, {seed}), cell_rows)"
    quotas_df = (
        gridded_df.groupBy(*cell_keys)
        .agg(count("*").alias("cell_rows"), count_if("marked").alias("marked_rows"))
        .withColumn("draws", least("cell_rows", lit(rows_per_cell)))
        .withColumn(
            "marked_draws",
            expr(f"(draws * marked_rows + {rounding_offset}) div cell_rows"),
        )
    )
    random_order_window = Window.partitionBy(*cell_keys).orderBy(
        xxhash64(*cell_keys, "marked", "draw_no", lit(seed))
    )
    return (
        sample_per_group(gridded_df, [*cell_keys, "marked"], rows_per_cell, seed)
        .join(quotas_df, cell_keys)
        .filter("draw_no <= IF(marked, marked_draws, draws - marked_draws)")
        .withColumn("draw_no", row_number().over(random_order_window))
        .selectExpr(
            *cell_keys,
            "draw_no",
            "cell_rows",
            "cell_rows / draws AS weight",
            *df.columns,
        )
    )


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each pollutant per country."""
    return estimate_percentiles(read_analysis_observations(spark, data_dir))


def approx_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct points sampled per country."""
    return estimate_site_coverage(
        store_site_sketches(
            read_analysis_observations(spark, data_dir),
            new_scratch_path(spark, "site-sketches"),
        )
    )


def balanced_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spatially stratified, weighted sample of PM10 readings that is small enough to plot."""
    readings_df = filter_not_null(read_analysis_observations(spark, data_dir), "pm10")
    indexed_df = readings_df.select(
        "ts", "lat", "lon", "pm10", parquet_row_id().alias("position")
    )
    return draw_stratified_sample(indexed_df, marked=col("pm10") > PM10_LIMIT).drop(
        "position"
    )
