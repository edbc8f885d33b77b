"""Tests comparing the distributed operators with brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import groupby, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from hazeline.operators.components import label_components
from hazeline.operators.joins import BROADCAST_SETTING, fits_broadcast, join_lookup
from hazeline.operators.lattice import lattice_points
from hazeline.operators.moments import compute_co_moments, fit_least_squares
from hazeline.operators.order_statistics import (
    compute_average_ranks,
    compute_medians,
    quantile_position,
    get_values_at_positions,
)
from hazeline.operators.sampling import sample_per_group
from hazeline.operators.selection import exclude_countries
from hazeline.operators.sequences import (
    find_consecutive_runs,
    forward_fill_missing,
    add_running_max,
    compute_rolling_sums,
)
from hazeline.operators.spatial import box_join, nearest_join, radius_join
from tests.builders import create_df
from tests.comparing import assert_same_rows, collect_rows

PLACES_SCHEMA = "name string, place_lat double, place_lon double"


@pytest.fixture
def draw():
    return random.Random(5)


def haversine_km(lat, lon, other_lat, other_lon):
    lat, lon, other_lat, other_lon = map(math.radians, (lat, lon, other_lat, other_lon))
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    )
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
    )


def generate_points(rng, count):
    """Generate random points in Europe, near the North Pole, along the antimeridian and worldwide."""
    regions = [
        (50, 53, -2, 2),
        (88, 90, -180, 180),
        (0, 2, 179, 180),
        (0, 2, -180, -179),
        (-90, 90, -180, 180),
    ]
    return [
        (rng.uniform(s, n), rng.uniform(w, e))
        for s, n, w, e in rng.choices(regions, k=count)
    ]


def test_exclude_countries_uses_exact_match(spark):
    df = create_df(
        spark, "country string", [("PL",), ("DZ",), ("dz",), ("no country",), (None,)]
    )
    assert_same_rows(exclude_countries(df), [("PL",), ("dz",), ("no country",)])


def test_lattice_sizes(spark):
    sweeps = create_df(
        spark, "sweeps", enumerate([500 / 700, 1.0, 1499 / 700, 100.0, 0.0, -1.0])
    )
    assert_same_rows(
        lattice_points(sweeps).groupBy("sweep_id").count(),
        enumerate([2904, 1457, 330, 1]),
    )


@pytest.mark.parametrize("small", [True, False])
def test_lookup_join_with_skewed_key(spark, small):
    df = create_df(spark, "k string", [("hot",)] * 50 + [("lone",), (None,)])
    lookup = create_df(spark, "k string, v int", [("hot", 1), ("hot", 2), (None, 3)])
    matched = [("hot", 1), ("hot", 2)] * 50
    assert_same_rows(join_lookup(df, lookup, ["k"], small=small), matched)
    assert_same_rows(
        join_lookup(df, lookup, ["k"], "left", small),
        [*matched, ("lone", None), (None, None)],
    )


def test_large_lookup_join_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 24}
    )
    df = spark.range(0, 24_000, numPartitions=24).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k"
    )
    joined = join_lookup(df, spark.range(24_000).toDF("k"), ["k"], small=False)
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 24_000 / 6


def test_broadcast_check_counts_bytes_not_rows(spark, configure):
    configure({BROADCAST_SETTING: 1000})
    assert fits_broadcast(create_df(spark, "v string", [("short",)] * 10))
    assert not fits_broadcast(create_df(spark, "v string", [("x" * 2000,)]))
    assert not fits_broadcast(create_df(spark, "v array<string>", [(["x" * 2000],)]))


@pytest.mark.parametrize("half", [0.1, 0.35])
def test_box_join(spark, draw, half):
    points = [
        (lat / 20, lon / 20) for lat in range(1035, 1055) for lon in range(-10, 10)
    ] + [(52.31, 0.0)]
    places = [(str(index), *draw.choice(points)) for index in range(20)] + [
        ("edge", 52.2, 0.0)
    ] * 2
    expected = [
        (lat, lon, name, y, x)
        for (lat, lon), (name, y, x) in product(points, places)
        if y - half <= lat <= y + half and x - half <= lon <= x + half
    ]
    df = create_df(spark, "lat double, lon double", [*points, (None, 0.0)])
    lookup = create_df(
        spark, PLACES_SCHEMA, [*places, ("nowhere", None, 0.0), ("far", 1e300, -1e300)]
    )
    assert_same_rows(box_join(df, lookup, "place_lat", "place_lon", half), expected)


@pytest.mark.parametrize("km", [80, 9000])
def test_radius_join(spark, draw, km):
    points = generate_points(draw, 200)
    places = [
        (str(index), *point) for index, point in enumerate(generate_points(draw, 40))
    ]
    pairs = [
        (*point, *place, haversine_km(*point, *place[1:]))
        for point, place in product(points, places)
    ]
    df = create_df(spark, "lat double, lon double", points)
    lookup = create_df(spark, PLACES_SCHEMA, places)
    assert_same_rows(
        radius_join(df, lookup, "place_lat", "place_lon", km),
        [p for p in pairs if p[-1] <= km],
    )


@pytest.mark.parametrize(
    ("place_count", "depth"), [(1, 8), (150, 8), (150, 12), (20, 3)]
)
def test_nearest_join(spark, draw, place_count, depth):
    places = [
        (f"p{index}", *point)
        for index, point in enumerate(generate_points(draw, place_count))
    ]
    places += [("a twin that wins ties", *places[0][1:]), places[0]]
    points = generate_points(draw, 300) + [(0.0, 0.0), (90.0, 0.0)] * 2
    expected = [
        (
            *point,
            *min((haversine_km(*point, y, x), name) for name, y, x in places)[::-1],
        )
        for point in points
    ]
    df = create_df(spark, "lat double, lon double", [*points, (None, 1.0)])
    lookup = create_df(spark, PLACES_SCHEMA, places)
    assert_same_rows(
        nearest_join(df, lookup, "place_lat", "place_lon", "name", depth), expected
    )


def test_quantiles_medians_and_ranks(spark, draw):
    groups = {
        "wide": [
            draw.uniform(-1, 1) * 10 ** draw.randrange(-5, 12) for _ in range(400)
        ],
        "narrow": [1000 + draw.random() / 1000 for _ in range(101)],
        "ties": [7.0] * 95 + [0.0, 0.0, 9.0, 9.0, 9.0],
        None: [4.0],
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    df = create_df(spark, "k string, v double", [*data, ("wide", None), ("void", None)])
    positions = {"low": "1", "p95": quantile_position(0.95)}
    assert_same_rows(
        get_values_at_positions(df, ["k"], "v", positions, {"negative": col("v") < 0}),
        [
            (
                k,
                len(v),
                sum(x < 0 for x in v),
                min(v),
                sorted(v)[-(-95 * len(v) // 100) - 1],
            )
            for k, v in groups.items()
        ],
    )
    assert_same_rows(
        compute_medians(df, ["k"], "v", "m"),
        [(k, float(np.median(v))) for k, v in groups.items()],
    )
    ranks = {
        (k, x, rank)
        for k, v in groups.items()
        for x, rank in zip(v, pd.Series(v).rank())
    }
    assert_same_rows(compute_average_ranks(df, ["k"], "v"), ranks)


@pytest.mark.parametrize("block_bits", [0, 2, 14])
def test_consecutive_runs_merge_across_block_boundaries(spark, draw, block_bits):
    positions = {
        key: [n for n in range(-40, 80) if draw.random() < density]
        for key, density in enumerate([1, 0.8, 0.3])
    }
    runs = [
        (key, [position for _, position in run])
        for key, group_positions in positions.items()
        for _, run in groupby(
            enumerate(group_positions), lambda pair: pair[1] - pair[0]
        )
    ]
    df = create_df(
        spark,
        "k int, p bigint, v bigint",
        [(k, p, p * p) for k, run in runs for p in run],
    )
    expected = [
        (key, run[0], run[-1], len(run), sum(p * p for p in run)) for key, run in runs
    ]
    assert_same_rows(
        find_consecutive_runs(df, ["k"], "p", {"v": F.sum}, block_bits), expected
    )


def test_running_max_carries_across_block_boundaries(spark, draw):
    data = [
        (key, p, p + draw.randrange(60))
        for key in (1, 2)
        for p in draw.sample(range(-50, 300), 80)
    ]
    expected = [
        (k, p, v, max(w for j, q, w in data if j == k and q <= p)) for k, p, v in data
    ]
    assert_same_rows(
        add_running_max(
            create_df(spark, "k int, p bigint, v int", data), ["k"], "p", "v", "m", 3
        ),
        expected,
    )


def test_rolling_sums(spark, draw):
    data = [
        (key, t, draw.randrange(100))
        for key in (1, 2)
        for t in draw.sample(range(-60, 90), 70)
    ]
    expected = [
        (k, t, sum(w for j, u, w in data if j == k and t - 10 < u <= t))
        for k, t, _ in data
    ]
    assert_same_rows(
        compute_rolling_sums(
            create_df(spark, "k int, t bigint, v bigint", data), ["k"], "t", 10, ["v"]
        ),
        expected,
    )


def test_forward_fill_uses_latest_non_null_value(spark, draw):
    data = [
        (draw.randrange(2), draw.randrange(-50, 50), draw.choice([None] * 9 + [1, 2]))
        for _ in range(300)
    ]

    def find_latest_non_null(key, time):
        candidates = [
            (u, w)
            for j, u, w in data
            if j == key and w is not None and time - 5 <= u <= time
        ]
        return max(
            candidates,
            key=lambda candidate: (candidate[0], -candidate[1]),
            default=(None, None),
        )

    filled = forward_fill_missing(
        create_df(spark, "k int, t bigint, v int", data), ["k"], "t", "v", 5
    )
    assert_same_rows(
        filled, [(k, t, *find_latest_non_null(k, t)) for k, t, v in data if v is None]
    )


@pytest.mark.parametrize(
    ("axes", "reach", "share"), [("yx", 1, 0.42), ("yx", 3, 0.07), ("tyx", 1, 0.1)]
)
def test_connected_components_span_multiple_tiles(spark, draw, axes, reach, share):
    axis_range = range(-20, 20) if len(axes) == 2 else range(-7, 7)
    cells = sorted(
        cell for cell in product(axis_range, repeat=len(axes)) if draw.random() < share
    )
    unvisited, roots = set(cells), {}
    for start in cells:
        frontier = [start] if start in unvisited else []
        while frontier:
            neighbours = unvisited.intersection(
                product(
                    *(
                        range(coord - reach, coord + reach + 1)
                        for coord in frontier.pop()
                    )
                )
            )
            unvisited -= neighbours
            roots |= dict.fromkeys(neighbours, list(start))
            frontier += neighbours
    df = create_df(spark, ", ".join(f"{axis} int" for axis in axes), cells)
    labelled = label_components(df, list(axes), reach, cells_per_tile=9)
    assert_same_rows(labelled, [(*cell, roots[cell]) for cell in cells])


def test_long_winding_path_is_one_connected_component(spark):
    turns = [(y, 0 if y % 4 == 3 else 299) for y in range(1, 20, 2)]
    path_cells = [(y, x) for y in range(0, 21, 2) for x in range(300)] + turns
    labelled = label_components(
        create_df(spark, "y int, x int", path_cells), ["y", "x"], cells_per_tile=100
    )
    assert collect_rows(labelled.select("root").distinct()) == [([0, 0],)]


@pytest.mark.parametrize("by", [[], ["k"]])
def test_co_moments_are_numerically_stable_with_large_means(spark, draw, by):
    data = pd.DataFrame(
        {
            "a": [1e9 + draw.random() for _ in range(200)],
            "b": [draw.random() for _ in range(200)],
        }
    )
    data["c"] = data.a + data.b
    data.loc[1::5, "a"], data.loc[2::7, "c"] = None, None
    df = spark.createDataFrame(data).replace(math.nan, None).withColumn("k", lit(1))
    for row in compute_co_moments(
        df, [("a", "b"), ("c", "a"), ("b", "c")], by
    ).collect():
        complete_pairs = data[[row.x, row.y]].dropna()
        assert (row.n, row.mean_x) == (
            len(complete_pairs),
            pytest.approx(complete_pairs[row.x].mean(), rel=1e-12),
        )
        assert row.pearson == pytest.approx(
            (complete_pairs - complete_pairs.iloc[0]).corr().iloc[0, 1], abs=1e-12
        )


def test_least_squares_matches_numpy_and_handles_degenerate_inputs(spark, draw):
    noisy = [(a, b, 3 * a - b + draw.gauss(0, 1)) for a, b in generate_points(draw, 60)]
    groups = {
        "sound": noisy,
        "collinear": [(a, 0.1 * a + 7, y) for a, _, y in noisy],
        "constant feature": [(a, 0.1, y) for a, _, y in noisy],
        "too few rows": noisy[:2],
        "constant target": [(a, b, 0.1) for a, b, _ in noisy],
    }
    data = [(key, *row) for key, group_rows in groups.items() for row in group_rows] + [
        ("sound", None, 1.0, 1e6)
    ]
    df = create_df(spark, "k string, a double, b double, y double", data)
    fits = {
        fit.k: fit for fit in fit_least_squares(df, "y", ["a", "b"], ["k"]).collect()
    }

    a, b, y = np.array(noisy).T
    coefficients, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(60), a, b]), y
    )
    assert [fits["sound"].intercept, *fits["sound"].slopes] == pytest.approx(
        coefficients
    )
    assert fits["sound"].r_squared == pytest.approx(1 - residual / (60 * y.var()))
    assert fits["collinear"].lone_slopes[0] == pytest.approx(np.polyfit(a, y, 1)[0])
    for key in ("collinear", "constant feature", "too few rows"):
        assert (fits[key].intercept, fits[key].slopes, fits[key].r_squared) == (
            None,
            [None, None],
            None,
        )
    constant_fit = fits["constant target"]
    assert (constant_fit.intercept, constant_fit.slopes, constant_fit.r_squared) == (
        pytest.approx(0.1),
        [0, 0],
        None,
    )


def test_sample_per_group_is_uniform_with_duplicate_rows(spark):
    values = [0] * 15 + [1, 1, 2, 3, 4]
    df = create_df(
        spark, "k int, v int", [*product(range(1500), values), (-1, 9), (-1, 9)]
    )
    df = df.withColumn("position", monotonically_increasing_id())
    sample = collect_rows(sample_per_group(df, ["k"], 4).drop("position"))

    assert sorted(sample) == sorted(
        collect_rows(sample_per_group(df.repartition(5), ["k"], 4).drop("position"))
    )
    assert sorted(row for row in sample if row[0] == -1) == [(-1, 9, 1), (-1, 9, 2)]
    sample = [row for row in sample if row[0] >= 0]
    assert sorted((k, draw_number) for k, _, draw_number in sample) == list(
        product(range(1500), [1, 2, 3, 4])
    )
    assert all(
        count <= values.count(v)
        for (_, v), count in Counter(row[:2] for row in sample).items()
    )
    for value, count in Counter(row[1] for row in sample).items():
        assert count / len(sample) == pytest.approx(values.count(value) / 20, abs=0.015)
