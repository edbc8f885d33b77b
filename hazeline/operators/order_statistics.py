"""Exact quantiles and ranks without sorting an entire group in a single task.

Rows are first counted per distinct value. Values are then assigned to log-scale buckets with a relative width of
about 0.1%, which bounds the number of buckets per group. A cumulative count across buckets plus a cumulative
count within each bucket gives the exact position of every value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazeline.operators.joins import null_safe_join_condition
from hazeline.operators.selection import filter_not_null

_BUCKETS_PER_LOG_UNIT = 1024


def _build_histogram(
    df: DataFrame, keys: Sequence[str | Column], value_col: str, weight: str = "1L"
) -> DataFrame:
    histogram = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(expr(f"sum({weight}) AS _copies"))
    )
    bucket_expr = f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BUCKETS_PER_LOG_UNIT}) AS _band"
    return histogram.selectExpr("*", bucket_expr)


def _compute_bucket_ranges(
    histogram: DataFrame, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute each bucket's position range, `_before` + 1 to `_through`, along with its group's totals."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_copies").over(group_window.orderBy("_band"))
    bucket_counts = histogram.groupBy(*keys, "_band").agg(
        F.sum("_copies").alias("_copies"),
        *(expr(f"sum(IF({name}, _copies, 0)) AS {name}") for name in counts),
    )
    return bucket_counts.select(
        *keys,
        "_band",
        (cumulative_count - col("_copies")).alias("_before"),
        cumulative_count.alias("_through"),
        F.sum("_copies").over(group_window).alias("n"),
        *(F.sum(name).over(group_window).alias(name) for name in counts),
    )


def _compute_last_positions(
    histogram: DataFrame, buckets: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each value in `buckets` with `_last`, the sorted position of its last occurrence."""
    bucket_keys = [*keys, "_band"]
    joined = histogram.alias("v").join(
        buckets.alias("b"), null_safe_join_condition("v", "b", bucket_keys)
    )
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    return joined.select("b.*", f"v.{value_col}", "v._copies").withColumn(
        "_last", col("_before") + cumulative_count
    )


def quantile_position(quantile: float) -> str:
    """Return SQL for the position of a quantile using the nearest-rank method (no interpolation)."""
    return f"ceil({quantile} * n)"


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    counts: Mapping[str, Column] | None = None,
    weight: str = "1L",
) -> DataFrame:
    """Return each group's non-null count `n` and the values at the given positions in ascending order.

    `positions` maps output columns to 1-based positions, written as SQL in terms of `n`. `counts` maps additional
    output columns to conditions whose matching rows are counted in the same pass. `weight` names a frequency
    weight column. Only buckets that contain a requested position are sorted.
    """
    counts = counts or {}
    flags = [condition.alias(name) for name, condition in counts.items()]
    histogram = _build_histogram(df, [*keys, *flags], value_col, weight)
    contains_position = " OR ".join(
        f"(_before < {pos} AND {pos} <= _through)" for pos in positions.values()
    )
    buckets = _compute_bucket_ranges(histogram, keys, list(counts)).filter(
        contains_position
    )
    return (
        _compute_last_positions(histogram, buckets, keys, value_col)
        .groupBy(*keys, "n", *counts)
        .agg(
            *(
                expr(f"min(IF(_last >= {pos}, {value_col}, NULL)) AS {name}")
                for name, pos in positions.items()
            )
        )
    )


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str = "1L",
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values when the count is even."""
    middle = get_values_at_positions(
        df,
        keys,
        value_col,
        {"_low": "(n + 1) div 2", "_high": "n div 2 + 1"},
        weight=weight,
    )
    return middle.selectExpr(*keys, f"_low / 2 + _high / 2 AS {output_col}")


def compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `rank` of each distinct non-null value per group, giving ties their average rank."""
    histogram = _build_histogram(df, keys, value_col)
    positions = _compute_last_positions(
        histogram, _compute_bucket_ranges(histogram, keys, []), keys, value_col
    )
    return positions.selectExpr(*keys, value_col, "_last - (_copies - 1) / 2 AS rank")
