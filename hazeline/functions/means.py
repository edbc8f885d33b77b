"""Exact decimal means.

Each reading is treated as its printed decimal value. Summing doubles depends on row order, so a mean such as
10.05 could round either way and a mean of exactly 50 might exceed a threshold of 50.
A *mean state* is a struct that holds the count and the exact sum instead. States are mergeable, so they can be
pre-aggregated before a join, kept as streaming state or persisted between loads.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SUM_TYPE = "DECIMAL(35, 18)"


def tally(column: str) -> Column:
    """Aggregate the non-null values of `column` into a mean state.

    Nearly all values have at most four decimal places and are summed as integers, several times faster than
    decimals. The exact `total` holds up to 1e17. Only a value or sum beyond that is stored as a double, in `excess`,
    so that a corrupt reading is included without failing the job.
    """
    scaled = f"rint({column} * 1e4)"
    fits_fixed_point = f"abs({column}) < 1e6 AND {scaled} / 1e4 = {column}"
    in_range = f"abs({column}) < 1e17"
    fixed_point_sum = f"CAST(coalesce(sum(IF({fits_fixed_point}, bigint({scaled}), 0)), 0) * 0.0001 AS {_SUM_TYPE})"
    needs_decimal = f"NOT ({fits_fixed_point}) AND {in_range}"
    decimal_sum = _exact_sum(
        f"IF({needs_decimal}, CAST({column} AS {_SUM_TYPE}), NULL)",
        f"count_if({needs_decimal})",
    )
    total = f"try_cast({fixed_point_sum} + {decimal_sum} AS {_SUM_TYPE})"
    return _build_mean_state(
        f"count({column})",
        total,
        f"sum(IF({in_range}, NULL, double({column})))",
        f"sum(double({column}))",
    )


def merge_mean_states(column: str, over: str = "") -> Column:
    """Merge a column of mean states into one, or into one per window frame if given an `OVER` clause."""
    total = _exact_sum(f"{column}.total", f"count({column}.total) {over}", over)
    approx_sum = f"sum(double({column}.total) + coalesce({column}.excess, 0)) {over}"
    return _build_mean_state(
        f"coalesce(sum({column}.n) {over}, 0)",
        total,
        f"sum({column}.excess) {over}",
        approx_sum,
    )


def _exact_sum(values: str, count: str, over: str = "") -> str:
    """Build SQL for the sum of `count` decimals, which is null only on overflow."""
    return f"IF({count} = 0, 0, try_cast(try_sum({values}) {over} AS {_SUM_TYPE}))"


def _build_mean_state(count: str, total: str, excess: str, approx_sum: str) -> Column:
    return expr(
        f"struct({count} AS n, coalesce({total}, 0) AS total, IF({total} IS NULL, {approx_sum}, {excess}) AS excess)"
    )


def _mean_with_overflow(column: str) -> str:
    return f"(double({column}.total) + {column}.excess) / {column}.n"


def mean(column: str) -> Column:
    """Return the unrounded mean from a mean state; null if the state is empty."""
    return expr(f"""CASE
        WHEN {column}.excess != 0 THEN {_mean_with_overflow(column)}
        WHEN {column}.n > 0 THEN double({column}.total / {column}.n) END""")


def rounded_mean(column: str) -> Column:
    """Return a state's mean rounded to one decimal place, ties away from zero; null if the state is empty."""
    tenths = f"(floor(abs({column}.total) * 20) + {column}.n) div (2 * {column}.n)"
    return expr(
        f"""CASE
        WHEN {column}.excess != 0 THEN round({_mean_with_overflow(column)}, 1)
        WHEN {column}.n > 0 THEN IF({column}.total < 0, -1, 1) * ({tenths}) / 1e1 END"""
    )


def is_mean_above(column: str, threshold: float) -> Column:
    """Check whether a state's mean is strictly greater than `threshold`; false if the state is empty."""
    return expr(f"""CASE
        WHEN {column}.excess != 0 THEN {_mean_with_overflow(column)} > {threshold}
        ELSE {column}.total > CAST({threshold} * {column}.n AS {_SUM_TYPE}) END""")
