"""Next-day forecast of mean PM10 per country.

Pollution builds up and clears over several days, so each day is modelled as a blend of the previous day and the
country's historical mean. One regression pooled across countries learns the weights, on a log scale to limit the
influence of spikes. A ridge penalty shrinks the coefficients towards a fixed prior, so no minimum history is required:
with less data, the fit stays closer to the prior.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, struct, unix_date

from hazeline.functions.clock import DAY, epoch_to_utc_date
from hazeline.operators.selection import filter_not_null
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint

HOLDOUT_FROM = date(2024, 3, 4)

# Predictor expressions and their prior coefficients. The prior blends the previous day's level (weighted by `trust`)
# with the historical mean, and adds half of the previous day's late-day drift.
_PREDICTORS = {
    "1": 0.0,
    "usual": 1.0,
    "last_week - usual": 0.0,
    "yesterday.level - usual": 0.0,
    "yesterday.late_level - yesterday.level": 0.5,
    "yesterday.trust": 0.0,
    "yesterday.trust * (yesterday.level - usual)": 1.0,
    "coalesce(yesterday.wind - usual_wind, 0)": 0.0,
}
# Approximately the ratio of the daily error variance to the prior variance of a coefficient.
_RIDGE_PENALTY = 2.0


def build_daily_features(df: DataFrame) -> DataFrame:
    """Return actual and previous-day mean PM10 per country and day, with `features` built from earlier days only.

    Days with no data for the previous day are dropped.
    """
    log_pm10 = "log1p(greatest(pm10, 0))"
    recency_weight = f"pow(pmod(pollution_dt, {DAY}) + 1, 2)"
    daily_df = (
        filter_not_null(df, "pm10", "pollution_dt")
        .groupBy("country", epoch_to_utc_date().alias("day"))
        .agg(
            avg("pm10").alias("actual_pm10"),
            # The weight grows with the reading count but saturates, so high-volume days cannot dominate.
            expr("count(*) / (count(*) + 5) AS trust"),
            expr(f"avg({log_pm10}) AS level"),
            expr(
                f"sum({log_pm10} * {recency_weight}) / sum({recency_weight}) AS late_level"
            ),
            expr("avg(log1p(wind_speed)) AS wind"),
        )
    )
    country_window = Window.partitionBy("country").orderBy(unix_date("day"))

    def trailing_mean_level(frame_start: int) -> Column:
        trailing_window = country_window.rangeBetween(frame_start, -1)
        return F.sum(col("level") * col("trust")).over(trailing_window) / F.sum(
            "trust"
        ).over(trailing_window)

    history_cols = {
        "yesterday": lag(struct(*daily_df.columns)).over(country_window),
        "usual": trailing_mean_level(Window.unboundedPreceding),
        "last_week": trailing_mean_level(-7),
        "usual_wind": avg("wind").over(
            country_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
    }
    return (
        daily_df.withColumns(history_cols)
        .filter("datediff(day, yesterday.day) = 1")
        .select(
            "country",
            "day",
            "actual_pm10",
            col("yesterday.actual_pm10").alias("previous_pm10"),
            expr(f"array({', '.join(_PREDICTORS)}) AS features"),
        )
    )


def fit_coefficients(features_df: DataFrame) -> np.ndarray:
    """Fit ridge regression coefficients for log(1 + PM10) by solving the normal equations."""
    num_features = len(_PREDICTORS)
    prior = np.array(list(_PREDICTORS.values()))
    vectors_df = features_df.selectExpr(
        "array_append(features, log1p(greatest(actual_pm10, 0))) AS v"
    )
    sums_df = vectors_df.selectExpr(
        *(
            f"coalesce(sum(v[{i}] * v[{j}]), 0)"
            for i in range(num_features)
            for j in range(num_features + 1)
        )
    )
    products = np.array(sums_df.first()).reshape(num_features, num_features + 1)
    return np.linalg.solve(
        products[:, :num_features] + _RIDGE_PENALTY * np.eye(num_features),
        products[:, num_features] + _RIDGE_PENALTY * prior,
    )


def backtest(df: DataFrame, holdout_from: date = HOLDOUT_FROM) -> DataFrame:
    """Fit on the days before `holdout_from` and produce a one-day-ahead forecast for each holdout day."""
    features_df = checkpoint(build_daily_features(df))
    coefficients = fit_coefficients(features_df.filter(col("day") < holdout_from))
    log_forecast_expr = " + ".join(
        f"features[{index}] * double('{value}')"
        for index, value in enumerate(coefficients)
    )
    forecast_expr = (
        f"greatest(expm1(least({log_forecast_expr}, 700)), 0) AS forecast_pm10"
    )
    return features_df.filter(col("day") >= holdout_from).selectExpr(
        *features_df.drop("features").columns, forecast_expr
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts and actuals of each country's mean PM10 for the holdout period."""
    return backtest(read_analysis_observations(spark, data_dir))
