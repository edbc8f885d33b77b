"""Skew-resistant window operations over ordered rows.

Partitioning a window by key alone would send a hot key to a single task. Instead, the ordering range is split into
bounded blocks, windows run per block, and only state that crosses a block boundary is carried over.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    last,
    lead,
    shiftright,
    struct,
)

BLOCK_BITS = 14


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Mapping[str, Callable[[str], Column]],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Merge rows with consecutive integer positions into runs with `first`, `last` and `length` (gaps and islands).

    Positions must be unique per key. `measures` maps other columns to an aggregate function: sum, min or max.
    """
    aggregations = {"first": F.min, "last": F.max, "length": F.sum, **measures}

    def merge_adjacent_runs(runs: DataFrame, partition_expr: str) -> DataFrame:
        cumulative_length = F.sum("length").over(
            Window.partitionBy(*keys, "_stretch").orderBy("first")
        )
        return (
            runs.selectExpr("*", f"{partition_expr} AS _stretch")
            .withColumn("_run", col("last") - cumulative_length)
            .groupBy(*keys, "_stretch", "_run")
            .agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
            .drop("_stretch", "_run")
        )

    unit_runs = df.selectExpr(
        *keys,
        f"{position_col} AS first",
        f"{position_col} AS last",
        "1L AS length",
        *measures,
    )
    block_runs = merge_adjacent_runs(unit_runs, f"shiftright(first, {block_bits})")
    # At most two runs per block touch a boundary. Only those share a window partition; the rest are complete.
    size = 2**block_bits
    return merge_adjacent_runs(
        block_runs,
        f"IF(pmod(first, {size}) = 0 OR pmod(last, {size}) = {size - 1}, NULL, first)",
    )


def add_running_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the running maximum of `value_col` as `output_col`. Positions must be integers and unique per key."""
    block_keys = [*keys, "_block"]
    blocked = df.withColumn("_block", shiftright(position_col, block_bits))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        blocked.groupBy(*block_keys)
        .agg(F.max(value_col).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_blocks))
    )
    block_max = F.max(value_col).over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return blocked.join(preceding_max, block_keys).select(
        *df.columns, greatest(block_max, "_carried").alias(output_col)
    )


def compute_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    columns: Sequence[str],
) -> DataFrame:
    """Replace `columns` with their rolling sums over the interval (`time_col` - `window_size`, `time_col`].

    Times must be integers and unique per key. A sliding frame would recompute the whole window for each row.
    Instead, time is split into periods of `window_size`, so each window is a prefix of the current period plus
    a suffix of the previous one, which takes only two running sums.
    """
    replicated = df.selectExpr(
        "*",
        f"pmod({time_col}, {window_size}) AS _phase",
        "explode(array(false, true)) AS _carried",
    )
    replicated = replicated.selectExpr(
        "*",
        f"{time_col} div {window_size} - int({time_col} % {window_size} < 0) + int(_carried) AS _period",
    )
    period_window = f"PARTITION BY {', '.join([*keys, '_period'])} ORDER BY _phase"
    prefix_window = f"{period_window} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    suffix_window = (
        f"{period_window} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    sum_exprs = [
        f"sum(IF(_carried, 0, {name})) OVER ({prefix_window})"
        f" + coalesce(sum(IF(_carried, {name}, 0)) OVER ({suffix_window}), 0) AS {name}"
        for name in columns
    ]
    return (
        replicated.selectExpr(*keys, time_col, "_carried", *sum_exprs)
        .filter("NOT _carried")
        .drop("_carried")
    )


def forward_fill_missing(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, tolerance: int
) -> DataFrame:
    """Return only the rows with a null `value_col`, forward-filled per key, with the source time in `donor_time`.

    This is an as-of join on integer times, looking back at most `tolerance`. Ties on time are broken by the
    lowest value. Both columns are null if there is no match.
    """
    timeline = (
        df.groupBy(*keys, time_col, isnull(value_col).alias("_asks"))
        .agg(F.min(value_col).alias(value_col))
        .selectExpr("*", f"floor({time_col} / {max(tolerance, 1)}) AS _period")
    )
    # Only the last non-null value of a period can fill rows in the next one.
    carryover = (
        timeline.groupBy(*keys, (col("_period") + 1).alias("_period"))
        .agg(
            expr(
                f"max(IF(_asks, NULL, struct({time_col}, _asks, {value_col}))) AS _last"
            )
        )
        .filter("_last IS NOT NULL")
        .select(*keys, "_period", "_last.*")
    )
    fill_source = expr(
        f"IF(_asks, NULL, struct({time_col} AS donor_time, {value_col}))"
    )
    latest = last(fill_source, ignorenulls=True).over(
        Window.partitionBy(*keys, "_period").orderBy(time_col)
    )
    fill_values = (
        timeline.unionByName(carryover)
        .withColumn("_donor", latest)
        .filter(f"_asks AND {time_col} - _donor.donor_time <= {tolerance}")
        .select(*keys, time_col, "_donor.*")
    )
    # Fill values are unique per key and time, so adaptive query execution can split skewed partitions at no cost.
    return (
        df.filter(f"{value_col} IS NULL")
        .drop(value_col)
        .join(fill_values, [*keys, time_col], "left")
    )


def interpolate_missing_days(
    daily: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Fill date gaps within each key, linearly interpolating `value_col` and setting `count_col` to 0."""
    next_row = lead(struct("day", value_col)).over(
        Window.partitionBy(*keys).orderBy("day")
    )
    intervals = daily.withColumn("_next", next_row).selectExpr(
        "*", "coalesce(datediff(_next.day, day), 1) AS _days"
    )
    return intervals.selectExpr(
        "*", "explode(sequence(0, _days - 1)) AS _step"
    ).selectExpr(
        *keys,
        "date_add(day, _step) AS day",
        f"IF(_step = 0, {count_col}, 0) AS {count_col}",
        f"IF(_step = 0, {value_col}, {value_col} + (_next.{value_col} - {value_col}) * _step / _days) AS {value_col}",
    )
