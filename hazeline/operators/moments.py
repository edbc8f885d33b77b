"""Correlations and least-squares fits from sufficient statistics, so only a few rows per group are shuffled.

A built-in aggregate per column pair would repeat each column's work and exceed whole-stage code generation limits.
Instead, rows are grouped by null pattern, each sum is computed once per pattern, and each pair then merges the
patterns in which both of its columns are non-null.

Sums of squares suffer catastrophic cancellation for columns like pressure, whose spread is small relative to the
mean. Each pattern therefore shifts its columns by an origin taken from its own values, so a pair is not affected
by rows excluded from it.
"""

from collections.abc import Callable, Sequence
from itertools import product
from statistics import median_low
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.statistics import clamp_coefficient
from hazeline.operators.joins import fits_broadcast, join_lookup
from hazeline.operators.selection import filter_not_null
from hazeline.workspace import checkpoint

# A feature is treated as collinear once the others explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-10
# When all rows form a single group, the origin is the median of this many rows.
ORIGIN_ROWS = 31

# Null handling: drop the row from affected pairs (pairwise), drop it from all pairs (listwise), or fill with 0.
NullRule = Literal["pairwise", "listwise", "zero"]
Pair = tuple[str, str]
Transformation = Callable[[DataFrame], DataFrame]


def compute_co_moments(
    df: DataFrame,
    pairs: Sequence[Pair],
    by: Sequence[str] = (),
    nulls: NullRule = "pairwise",
    from_zero: bool = False,
) -> DataFrame:
    """Compute means, centred sums and the Pearson correlation for each group and column pair.

    The result has the column names in `x` and `y`, the index into `pairs` in `pair_no`, `n`, `mean_x`, `mean_y`,
    `sxx`, `syy`, `sxy`, and `pearson`, which is null if either column is constant. Rows with a null in `by` are
    dropped. Set `from_zero` to skip the job that computes origins when the columns need no shifting.
    """
    if nulls not in get_args(NullRule):
        raise ValueError(f"nulls must be one of {get_args(NullRule)}, not {nulls!r}")
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    product_pairs = list(dict.fromkeys(tuple(sorted(pair)) for pair in pairs))
    df = filter_not_null(df, *by).selectExpr(
        *by, *(f"double({name}) AS {name}" for name in columns)
    )
    keys = list(by)
    if nulls == "pairwise":
        bitmask_expr = " + ".join(
            f"IF({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(columns)
        )
        df = df.withColumn("_pattern", expr(bitmask_expr))
        keys = [*by, "_pattern"]
    else:
        df = df.fillna(0) if nulls == "zero" else filter_not_null(df, *columns)

    if keys and not from_zero:
        add_origin = _add_group_mean_origin(df, columns, keys)
    else:
        first_rows = [] if from_zero else df.take(ORIGIN_ROWS)
        add_origin = _add_fixed_origin(
            [*map(median_low, zip(*first_rows))] or [0] * len(columns)
        )

    sums = add_origin(
        _sum_by_null_pattern(add_origin(df), columns, product_pairs, keys)
    )
    if keys and not by:
        # Add a zero-count pattern so that empty input still yields one row per pair.
        sums = sums.unionByName(
            df.sparkSession.sql("SELECT 0L AS _rows"), allowMissingColumns=True
        )
    pair_structs = ", ".join(
        f"struct({pair_no} AS pair_no, '{x}' AS x, '{y}' AS y, {columns.index(x)} AS _x, {columns.index(y)} AS _y, "
        f"{product_pairs.index(tuple(sorted((x, y))))} AS _xy)"
        for pair_no, (x, y) in enumerate(pairs)
    )
    return _merge_pattern_moments(
        sums.selectExpr("*", f"inline(array({pair_structs}))"),
        by,
        several="_pattern" in keys,
    )


def _add_fixed_origin(values: Sequence[float | None]) -> Transformation:
    literals = ", ".join(f"double('{value or 0}')" for value in values)
    return lambda df: df.selectExpr("*", f"array({literals}) AS _origin")


def _add_group_mean_origin(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> Transformation:
    mean_exprs = ", ".join(f"coalesce(avg({name}), 0)" for name in columns)
    origins = checkpoint(df.groupBy(*by).agg(expr(f"array({mean_exprs}) AS _origin")))
    can_broadcast = fits_broadcast(origins)
    return lambda target_df: join_lookup(target_df, origins, by, small=can_broadcast)


def _sum_by_null_pattern(
    df: DataFrame,
    columns: Sequence[str],
    product_pairs: Sequence[Pair],
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate the row count (`_rows`), per-column statistics (`_sides`) and cross-product sums (`_products`).

    Statistics are null for columns that are null in the pattern.
    """
    shifted = df.selectExpr(
        "*",
        *(
            f"{name} - _origin[{index}] AS _d_{name}"
            for index, name in enumerate(columns)
        ),
    )
    column_stats = (
        f"struct(sum(_d_{x}) AS total, sum(_d_{x} * _d_{x}) AS squares, min({x}) AS low, max({x}) AS high)"
        for x in columns
    )
    return shifted.groupBy(*keys).agg(
        expr("count(*) AS _rows"),
        expr(f"array({', '.join(column_stats)}) AS _sides"),
        expr(
            f"array({', '.join(f'sum(_d_{x} * _d_{y})' for x, y in product_pairs)}) AS _products"
        ),
    )


def _merge_pattern_moments(
    pattern_sums: DataFrame, by: Sequence[str], several: bool
) -> DataFrame:
    """Merge the partial moments of each pair by adding within-pattern and between-pattern variation."""
    keys = [*by, "pair_no", "x", "y"]
    pair_window = f"OVER (PARTITION BY {', '.join(keys)})"
    centre_template = (
        f"sum(n * origin_{{0}} + {{0}}s.total) {pair_window} / sum(n) {pair_window}"
        if several
        else "origin_{0}"
    )
    partial_moments = (
        pattern_sums.selectExpr(
            *keys,
            "IF(_products[_xy] IS NULL, NULL, _rows) AS n",
            "_products[_xy] AS products",
            *(
                f"IF(_products[_xy] IS NULL, NULL, _sides[_{side}]) AS {side}s"
                for side in "xy"
            ),
            *(f"_origin[_{side}] AS origin_{side}" for side in "xy"),
        )
        .selectExpr(
            "*", *(f"{centre_template.format(side)} AS centre_{side}" for side in "xy")
        )
        .selectExpr(
            "*",
            *(
                f"origin_{side} - centre_{side} + {side}s.total / n AS d{side}"
                for side in "xy"
            ),
        )
    )
    agg_exprs = [
        "coalesce(sum(n), 0) AS n",
        "sum(products - xs.total * ys.total / n + n * dx * dy) - sum(n * dx) * sum(n * dy) / sum(n) AS sxy",
    ]
    for side in "xy":
        stats, delta = f"{side}s", f"d{side}"
        sum_of_squares = f"{stats}.squares - {stats}.total * {stats}.total / n + n * {delta} * {delta}"
        agg_exprs += [
            f"max(centre_{side}) + sum(n * {delta}) / sum(n) AS mean_{side}",
            f"sum({sum_of_squares}) - pow(sum(n * {delta}), 2) / sum(n) AS s{side}{side}",
            f"min({stats}.low) < max({stats}.high) AS {side}_varies",
        ]
    return (
        partial_moments.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *keys,
            "n",
            "mean_x",
            "mean_y",
            "IF(x_varies, sxx, 0) AS sxx",
            "IF(y_varies, syy, 0) AS syy",
            "IF(x_varies AND y_varies, sxy, 0) AS sxy",
        )
        .withColumn(
            "pearson", clamp_coefficient("try_divide(sxy, sqrt(sxx) * sqrt(syy))")
        )
    )


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit an ordinary least squares regression of `target` on `features`, with an intercept, for each group.

    Rows with a null in any of these columns are dropped. The result has `row_count`, `intercept`, `r_squared`,
    the `slopes` array, and the `lone_slopes` array of univariate slopes. A fit with no unique solution yields
    nulls, and `r_squared` is null for a constant target.
    """
    columns, k = [*features, target], len(features)
    feature_indices = f"sequence(0, {k - 1})"
    normal_equations = (
        compute_co_moments(df, list(product(columns, columns)), by, "listwise")
        .groupBy(*by)
        .agg(
            expr("max(n) AS row_count"),
            expr("sort_array(collect_list(struct(pair_no, mean_y, sxy))) AS cells"),
        )
        .selectExpr(
            *by,
            "row_count",
            f"slice(cells.mean_y, 1, {k + 1}) AS means",
            f"transform(sequence(0, {k}), i -> slice(cells.sxy, i * {k + 1} + 1, {k + 1})) AS matrix",
        )
    )
    # Gauss-Jordan elimination leaves the slopes and the residual sum of squares in the last column.
    pivot = f"IF(m[p][p] > {COLLINEARITY_TOLERANCE} * matrix[p][p], m[p][p], NULL)"
    solution = f"""aggregate({feature_indices}, CAST(matrix AS ARRAY<ARRAY<DOUBLE>>),
        (m, p) -> transform(m, (line, i) -> transform(line, (cell, j) ->
            IF(i = p, cell / {pivot}, cell - line[p] * m[p][j] / {pivot}))),
        m -> transform(m, line -> line[{k}])) AS solution"""
    return normal_equations.selectExpr("*", solution).selectExpr(
        *by,
        "row_count",
        f"aggregate({feature_indices}, means[{k}], (rest, i) -> rest - solution[i] * means[i]) AS intercept",
        f"slice(solution, 1, {k}) AS slopes",
        f"transform({feature_indices}, i -> try_divide(matrix[i][{k}], matrix[i][i])) AS lone_slopes",
        f"1 - try_divide(solution[{k}], matrix[{k}][{k}]) AS r_squared",
    )
