"""Small test cases with hand-calculated expected results, independent of the reference SQL."""

from datetime import date

import pytest

from hazeline.functions.geo import Box
from hazeline.operators.grid import fill_from_neighbours
from hazeline.operators.joins import BROADCAST_SETTING
from hazeline.operators.sequences import interpolate_missing_days
from hazeline.plans import (
    correlations,
    maps,
    places,
    profiles,
    quality,
    rankings,
    standards,
    sweep_status,
    time_series,
    topic_audits,
)
from tests.builders import T0, at, create_df, messages, observations
from tests.comparing import assert_same_rows

HOUR, DAY = 3600, 86400
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


def test_redelivery_is_not_counted_as_revision(spark):
    revised_rows = [
        {"ts": at(0), "pm10": 10.0},
        {"ts": at(60), "pm10": 14.0},
        {"ts": at(3 * DAY), "pm10": 14.0},
    ]
    duplicate_rows = [
        {"lat": 1.0, "ts": at(seconds), "pm10": 5.0} for seconds in (0, 999)
    ]
    assert_same_rows(
        quality.compute_revision_stats(
            observations(spark, revised_rows + duplicate_rows)
        ),
        [(MONDAY, 2, 1, 4.0, 4.0, 60)],
    )


def test_index_uses_24h_rolling_mean_for_particulates_and_hourly_value_for_gases(spark):
    # The 24-hour rolling means of PM10 are 10, 40, 40, 70 and 5.
    readings_by_hour = {
        0: {"pm10": 10.0},
        1: {"pm10": 70.0},
        23: {"no2": 121.0},
        24: {"no2": 1.0},
        25: {"pm10": 5.0, "o3": -9.0},
    }
    rows = [
        values | {"pollution_dt": T0 + HOUR * hour}
        for hour, values in readings_by_hour.items()
    ]
    level_counts = [(1, "pm10", 2), (2, "pm10", 1), (4, "no2", 1), (4, "pm10", 1)]
    expected = [
        ("PL", level, pollutant, count, count / 5)
        for level, pollutant, count in level_counts
    ]
    assert_same_rows(
        standards.count_index_level_hours(observations(spark, rows)), expected
    )


def test_daily_mean_equal_to_guideline_is_not_a_breach(spark):
    rows = [
        {"pm10": 44.9},
        {"pm10": 45.1},
        {"pm10": -9999.0},
        {"lat": 60.0, "pm10": 45.01, "no2": 1.0},
    ]
    expected = [("PL", "pm10", 2, 1, 0.5), ("PL", "no2", 1, 0, 0.0)]
    assert_same_rows(
        standards.count_guideline_breaches(observations(spark, rows)), expected
    )


def test_call_budget_includes_every_hour_until_backlog_is_cleared(spark):
    # A sweep of a 4x3 grid requires 24 API calls.
    sweeps_df = create_df(
        spark, "sweeps", [(1, 1.0, at(5)), (2, 1.0, at(HOUR)), (3, 1.0, at(9 * HOUR))]
    )
    hourly_counts = [
        (0, 1, 14),
        (1, 1, 28),
        (2, 0, 18),
        (3, 0, 8),
        (4, 0, 0),
        (9, 1, 14),
        (10, 0, 4),
        (11, 0, 0),
    ]
    expected = [
        (at(HOUR * hour), sweep_count, 24 * sweep_count, backlog)
        for hour, sweep_count, backlog in hourly_counts
    ]
    assert_same_rows(
        sweep_status.compute_call_budget(sweeps_df, 10, Box(0, 4, 0, 3)), expected
    )


def test_rollup_counts_distinct_sites_at_each_level(spark):
    rows = [
        {"pm10": 10.0},
        {"pm10": 20.0, "pollution_dt": T0 + DAY},
        {"pm10": 60.0, "country": "DE"},
    ]
    month = date(2024, 2, 1)
    expected = [
        ("day", "PL", month, MONDAY, 1, 1, 10.0, 10.0),
        ("day", "PL", month, TUESDAY, 1, 1, 20.0, 20.0),
        ("month", "PL", month, None, 2, 1, 15.0, 20.0),
        ("country", "PL", None, None, 2, 1, 15.0, 20.0),
        ("day", "DE", month, MONDAY, 1, 1, 60.0, 60.0),
        ("month", "DE", month, None, 1, 1, 60.0, 60.0),
        ("country", "DE", None, None, 1, 1, 60.0, 60.0),
        ("total", None, None, None, 3, 1, 30.0, 60.0),
    ]
    assert_same_rows(
        profiles.compute_calendar_rollup(observations(spark, rows)).drop("mean_no2"),
        expected,
    )


def test_rollup_returns_grand_total_when_no_rows_are_valid(spark):
    invalid_df = observations(spark, [{"pollution_dt": None}])
    assert_same_rows(
        profiles.compute_calendar_rollup(invalid_df),
        [("total", None, None, None, 0, 0, None, None, None)],
    )


def test_wind_sectors_wrap_around_north(spark):
    rows = [(338, 1.0, 10), (22, 0.5, 30), (23, 1.0, 5), (180, 0.49, 7), (361, 1.0, 99)]
    readings_df = create_df(
        spark,
        "wind_deg int, wind_speed double, pm10 double, country string",
        [(*row, "PL") for row in rows],
    )
    expected = [
        ("PL", "N", 2, 0.5, 20.0),
        ("PL", "NE", 1, 0.25, 5.0),
        ("PL", "calm", 1, 0.25, 7.0),
    ]
    assert_same_rows(profiles.compute_wind_rose(readings_df), expected)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_spearman_correlation_uses_average_rank_for_ties(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_SETTING: broadcast_bytes})
    # The humidity ranks are 1, 2.5, 2.5, 4 and the PM10 ranks are 1, 2, 3, 4.
    readings_df = create_df(
        spark,
        "humidity int, pm10 double",
        [(1, 1), (5, 2), (5, 3), (9, 1e6), (None, 0)],
    )
    result_df = correlations.compute_spearman_correlations(
        readings_df, ["humidity"], ["pm10"]
    )
    assert_same_rows(result_df, [("humidity", "PM10", 4, 4.5 / (4.5 * 5) ** 0.5)])


def test_lagged_correlations_measure_lag_in_calendar_days(spark):
    readings_by_day = {0: (1, 30.0), 1: (2, 10.0), 2: (3, 20.0), 4: (2, 20.0)}
    rows = [
        {"pollution_dt": T0 + DAY * day, "humidity": humidity, "pm10": pm10}
        for day, (humidity, pm10) in readings_by_day.items()
    ]
    result_df = correlations.compute_lagged_correlations(
        observations(spark, rows), factors=["humidity"], max_lag=2
    )
    assert_same_rows(
        result_df,
        [("humidity", 0, 4, -0.5), ("humidity", 1, 2, 1.0), ("humidity", 2, 2, None)],
    )


def test_ozone_rolling_mean_spans_midnight_and_ignores_missing_hours(spark):
    hourly_readings = [(20, 100.0), (20, 140.0), (27, 60.0), (28, 20.0)]
    observations_df = observations(
        spark,
        [{"pollution_dt": T0 + HOUR * hour, "o3": o3} for hour, o3 in hourly_readings],
    )
    assert_same_rows(
        time_series.compute_daily_peaks(observations_df),
        [(52, 21, MONDAY, 1, 120.0), (52, 21, TUESDAY, 2, 90.0)],
    )


def test_missing_days_are_linearly_interpolated(spark):
    daily_df = create_df(
        spark,
        "k int, day date, n int, v double",
        [(1, MONDAY, 2, 10), (1, date(2024, 2, 8), 5, 40)],
    )
    expected = [
        (1, date(2024, 2, 5 + day_offset), n, 10.0 + 10 * day_offset)
        for day_offset, n in enumerate([2, 0, 0, 5])
    ]
    assert_same_rows(interpolate_missing_days(daily_df, ["k"], "v", "n"), expected)


def test_missing_cells_are_iteratively_filled_with_neighbour_mean(spark):
    cells_df = create_df(spark, "y int, x int, v double", [(0, 0, 10), (0, 4, 30)])
    expected_cells = [
        (10.0, 0),
        (10.0, 1),
        (20.0, 2),
        (30.0, 1),
        (30.0, 0),
        (30.0, 1),
        (30.0, 2),
    ]
    assert_same_rows(
        fill_from_neighbours(cells_df, "v", Box(0, 0.01, 0, 1), 2),
        [(0, x, *cell) for x, cell in enumerate(expected_cells)],
    )


def test_tile_pyramid_aggregates_child_tiles(spark):
    points = [
        (52.2, 21.0, 10.0),
        (70.0, 100.0, 30.0),
        (-1.0, -1.0, 5.0),
        (86.0, 0.0, 99.0),
    ]
    observations_df = observations(
        spark, [{"lat": lat, "lon": lon, "pm10": pm10} for lat, lon, pm10 in points]
    )
    parent_tiles = [(1, 1, 0, 2, 20.0, 30.0), (1, 0, 1, 1, 5.0, 5.0)]
    child_tiles = [
        (2, 2, 1, 1, 10.0, 10.0),
        (2, 3, 0, 1, 30.0, 30.0),
        (2, 1, 2, 1, 5.0, 5.0),
    ]
    assert_same_rows(
        maps.build_tile_pyramid(observations_df, min_zoom=1, max_zoom=2),
        parent_tiles + child_tiles,
    )


def test_partition_health_reports_offset_gaps_late_messages_and_hot_key(spark):
    records = [(3, 9, "b", "ż"), (4, 1, "a", None), (7, 5, "b", "{}"), (8, 9, "a", "")]
    rows = [
        {"offset_no": offset, "msg_ts": at(ts), "msg_key": key, "msg_value": value}
        for offset, ts, key, value in records
    ]
    assert_same_rows(
        topic_audits.compute_partition_health(messages(spark, rows)),
        [(0, 4, 3, 8, 2, 2, 4, "a", 2)],
    )


def test_tied_countries_share_a_weekly_rank(spark):
    readings = [
        ("a", 0, 9.0),
        ("b", 6, 5.0),
        ("a", 7, 5.04),
        ("b", 7, 5.0),
        ("c", 7, 1.0),
    ]
    observations_df = observations(
        spark,
        [
            {"country": code, "pollution_dt": T0 + DAY * day, "pm10": pm10}
            for code, day, pm10 in readings
        ],
    )
    ranks_df = rankings.compute_weekly_ranks(
        observations_df, create_df(spark, "country_codes", zip("abc", "ABC"))
    )
    first_week = [(MONDAY, "A", 9.0, 1, None, None), (MONDAY, "B", 5.0, 2, None, None)]
    second_week = [("A", 5.0, 1, 1, 0), ("B", 5.0, 1, 2, 1), ("C", 1.0, 3, None, None)]
    assert_same_rows(
        ranks_df, first_week + [(date(2024, 2, 12), *row) for row in second_week]
    )


def test_exposure_weights_cells_by_population(spark):
    observations_df = observations(spark, [{"pm10": 50.0}, {"lat": 60.5, "pm10": 90.0}])
    population_by_lat = {52.9: 300, 60.0: 100, 10.0: 7000}
    towns_df = create_df(
        spark,
        "towns",
        [
            (population, "Town", "X", lat, 21.5, population)
            for lat, population in population_by_lat.items()
        ],
    )
    assert_same_rows(
        places.compute_exposure(observations_df, towns_df),
        [("X", MONDAY, 400, 100, 60.0)],
    )
