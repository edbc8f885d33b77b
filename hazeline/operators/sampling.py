"""Deterministic random sampling that depends only on the data and seed, not on partitioning or task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64


def parquet_row_id() -> Column:
    """Return a row ID for a Parquet scan that distinguishes duplicates and is independent of input splits."""
    return xxhash64("_metadata.file_name", "_metadata.row_index")


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per group without replacement and add a 1-based `draw_no`.

    The rows with the lowest hashes are selected, so duplicates need a distinguishing column such as
    `parquet_row_id`. Each task shuffles at most `sample_size` rows per group.
    """
    draw_no = row_number().over(
        Window.partitionBy(*keys).orderBy(xxhash64(*df.columns, lit(seed)))
    )
    return df.withColumn("draw_no", draw_no).filter(col("draw_no") <= sample_size)
