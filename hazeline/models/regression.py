"""Linear regression models of PM10: joint weather effects and weather-adjusted trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions.clock import DAY
from hazeline.operators.moments import fit_least_squares
from hazeline.schemas import WEATHER_FACTORS
from hazeline.sources.tables import read_analysis_observations

TREND_CONTROLS = ("temperature", "pressure", "wind_speed")


def fit_weather_effects(
    df: DataFrame, measure: str = "pm10", factors: Sequence[str] = WEATHER_FACTORS
) -> DataFrame:
    """Regress `measure` on `factors` by least squares and return one row per term, with unstandardised coefficients."""
    fit_df = fit_least_squares(df, measure, factors)
    terms = [
        "'intercept', intercept",
        *(f"'{name}', slopes[{index}]" for index, name in enumerate(factors)),
    ]
    return fit_df.selectExpr(
        f"stack({len(terms)}, {', '.join(terms)}) AS (term, coefficient)",
        "row_count",
        "r_squared",
    )


def fit_country_trends(
    df: DataFrame,
    measure: str = "pm10",
    controls: Sequence[str] = TREND_CONTROLS,
    min_rows: int = 30,
) -> DataFrame:
    """Estimate each country's daily trend in `measure`, both raw and adjusted for the weather in `controls`."""
    fits_df = fit_least_squares(
        df, measure, ["pollution_dt", *controls], by=["country"]
    )
    return fits_df.filter(col("row_count") >= min_rows).selectExpr(
        "country",
        "row_count",
        f"lone_slopes[0] * {DAY} AS raw_trend",
        f"slopes[0] * {DAY} AS adjusted_trend",
    )


def pm10_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of the six weather factors on PM10."""
    return fit_weather_effects(read_analysis_observations(spark, data_dir))


def weather_adjusted_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's PM10 trend, controlling for weather."""
    return fit_country_trends(read_analysis_observations(spark, data_dir))
