"""Uncertainty estimates for the country ranking, using a block bootstrap over days.

Weather makes readings from the same day correlated, so the resampling unit is the day rather than the row. Rows are
pre-aggregated by country and day, and each resample only reweights those aggregates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, unix_date

from hazeline.functions.clock import timestamp_to_utc_date
from hazeline.functions.means import mean, merge_mean_states, tally
from hazeline.operators.joins import replace_country_codes
from hazeline.operators.selection import filter_not_null
from hazeline.sources.tables import read_analysis_observations, read_table
from hazeline.workspace import checkpoint


def _resample_country(
    daily_stats: pa.Table, days: np.ndarray, num_resamples: int, seed: int
) -> pa.Table:
    """Compute one country's mean for the original data (resample 0) and each resample containing any of its days.

    Every task generates the same draws from `seed`, so resamples are consistent across countries without a join.
    """
    daily_stats = daily_stats.sort_by("day")
    draws = np.random.default_rng(seed).multinomial(
        len(days), np.full(len(days), 1 / len(days)), num_resamples
    )
    day_counts = np.vstack([np.ones(len(days), np.int64), draws])[
        :, np.searchsorted(days, daily_stats["day"])
    ]
    weights = day_counts * daily_stats["rows"].to_numpy()
    row_counts = weights.sum(axis=1)
    resample_ids = np.flatnonzero(row_counts)
    means = (
        weights[resample_ids]
        / row_counts[resample_ids, None]
        * daily_stats["mean"].to_numpy()
    ).sum(axis=1)
    country = pa.repeat(daily_stats["country"][0], len(resample_ids))
    return pa.table(
        {
            "country": country,
            "resample": resample_ids,
            "rows": row_counts[resample_ids],
            "mean": means,
        }
    )


def ranking_intervals(
    df: DataFrame,
    country_codes_df: DataFrame,
    measure: str = "pm10",
    k: int = 10,
    num_resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return the row count, mean and 95% confidence interval of `measure` per country name.

    `chance` is the bootstrap probability of ranking among the `k` highest means.
    """
    grouped_by_code = filter_not_null(df, measure).groupBy(
        "country", unix_date(timestamp_to_utc_date()).alias("day")
    )
    grouped_by_name = replace_country_codes(
        grouped_by_code.agg(tally(measure).alias("tally")), country_codes_df
    ).groupBy("country", "day")
    merged_df = grouped_by_name.agg(merge_mean_states("tally").alias("tally"))
    daily_df = checkpoint(
        merged_df.select(
            "country", "day", col("tally.n").alias("rows"), mean("tally").alias("mean")
        )
    )
    days = np.sort([day for (day,) in daily_df.select("day").distinct().collect()])
    means_df = daily_df.groupBy("country").applyInArrow(
        lambda daily_stats: _resample_country(daily_stats, days, num_resamples, seed),
        "country string, resample bigint, rows bigint, mean double",
    )
    # Round before ranking so that means differing only by floating-point error tie.
    rank = F.rank().over(
        Window.partitionBy("resample").orderBy(rint(col("mean") * 1e9).desc())
    )
    resample_filter = "FILTER (WHERE resample > 0)"
    return (
        means_df.withColumn("place", rank)
        .groupBy("country")
        .agg(
            expr("min_by(rows, resample) AS row_count"),
            expr(f"min_by(mean, resample) AS {measure}"),
            expr(f"percentile(mean, 0.025) {resample_filter} AS {measure}_low"),
            expr(f"percentile(mean, 0.975) {resample_filter} AS {measure}_high"),
            expr(
                f"count_if(resample > 0 AND place <= {k}) / {num_resamples} AS chance"
            ),
        )
    )


def ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's confidence interval for mean PM10 and its probability of ranking in the ten highest."""
    intervals_df = ranking_intervals(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "country_codes"),
    )
    return intervals_df.withColumnRenamed("chance", "top_ten_chance")
