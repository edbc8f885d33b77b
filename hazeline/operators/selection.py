"""Filters and cleaning rules applied to observations before analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Non-European countries that overlap the sampled bounding box.
EXCLUDED_COUNTRIES = ("DZ", "IQ", "TN")


def exclude_countries(
    df: DataFrame, codes: Sequence[str] = EXCLUDED_COUNTRIES
) -> DataFrame:
    """Drop rows whose country is null or exactly matches one of `codes`. Offshore rows (`no country`) are kept."""
    return df.filter(col("country").isNotNull() & ~col("country").isin(*codes))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
    )


def nullify_negative_concentrations(df: DataFrame, *pollutants: str) -> DataFrame:
    """Replace negative concentrations, which the provider uses as error sentinels, with null."""
    return df.withColumns(
        {name: expr(f"IF({name} >= 0, {name}, NULL)") for name in pollutants}
    )
