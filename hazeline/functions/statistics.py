"""Statistical aggregates that return null, rather than fail, where they are undefined."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def steady_mean(column: str) -> Column:
    """Compute the mean like `avg`, but exactly when all values are equal, so a constant column stays constant."""
    return expr(f"IF(min({column}) = max({column}), min({column}), avg({column}))")


def pearson(x: str, y: str) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null; null if either column is constant.

    Constant columns are detected by comparing min and max, because merging partial variances can leave a small
    rounding error. For many pairs over many rows, `operators.moments.compute_co_moments` is much faster.
    """
    xs = f"IF({y} IS NULL, NULL, {x})"
    ys = f"IF({x} IS NULL, NULL, {y})"
    correlation = (
        f"try_divide(covar_pop({x}, {y}), stddev_pop({xs}) * stddev_pop({ys}))"
    )
    both_vary = f"min({xs}) < max({xs}) AND min({ys}) < max({ys})"
    return when(expr(both_vary), clamp_coefficient(correlation))


def clamp_coefficient(value: str) -> Column:
    """Clamp a coefficient to [-1, 1] to correct for rounding error; null for NaN."""
    return expr(
        f"CASE WHEN abs({value}) <= 1 THEN {value} WHEN NOT isnan({value}) THEN signum({value}) END"
    )
