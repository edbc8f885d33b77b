"""Country and capital lookup tables, read from CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.geo import parse_coordinate


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV fields as untrimmed strings. Missing fields become null and extra fields are ignored."""
    return spark.read.csv(path, header=True, quote='"', escape='"', mode="PERMISSIVE")


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the `Code` and `Country` columns as `code` and `country`."""
    return _read_csv(spark, path).selectExpr("Code AS code", "Country AS country")


def read_capitals(spark: SparkSession, path: str) -> DataFrame:
    """Read `capital`, `capital_lat` and `capital_lng`, parsing the coordinates as numbers."""
    return cast_capital_coordinates(_read_csv(spark, path))


def cast_capital_coordinates(capitals_df: DataFrame) -> DataFrame:
    """Cast the capital lookup's coordinates to numbers. Non-numeric values become null."""
    return capitals_df.select(
        "capital",
        parse_coordinate("capital_lat").alias("capital_lat"),
        parse_coordinate("capital_lng").alias("capital_lng"),
    )
