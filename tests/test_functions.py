import json
import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import count

from hazeline.functions import clock, geo
from hazeline.functions.documents import (
    mask_values,
    is_json,
    narrow,
    find_undeclared_paths,
)
from hazeline.functions.means import (
    mean,
    is_mean_above,
    merge_mean_states,
    rounded_mean,
    tally,
)
from hazeline.functions.responses import outcome, redact_api_key
from hazeline.functions.statistics import pearson
from hazeline.schemas import ENVELOPE_SCHEMA
from tests.builders import at, create_df
from tests.comparing import collect_rows


def evaluate_column(spark, schema, rows, column):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in collect_rows(create_df(spark, schema, rows).select(column))
    ]


def round_to_tenth(number: Decimal) -> float:
    return float(number.quantize(Decimal("0.1"), ROUND_HALF_UP)) + 0.0


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([10.0, 10.1, None], 10.1),
        ([-10.0, -10.1], -10.1),
        ([10.00001, 10.09999], 10.1),
        ([10.049999999999999], 10.0),
        ([-0.04], 0.0),
        ([None], None),
        ([1000000.1, 1000000.2], 1000000.2),
        ([123456789012.35, -123456789012.25], 0.1),
        ([9e16] * 2000, 9e16),
        ([1e300, 1.0], 5e299),
        ([1e30, -1e30, 0.15], 0.1),
    ],
)
def test_rounded_mean(spark, values, expected):
    totals = create_df(spark, "v double", [(value,) for value in values]).agg(
        tally("v").alias("t")
    )
    assert repr(totals.select(rounded_mean("t")).first()[0]) == repr(expected)


def test_merged_mean_states_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    rows = [
        (n % 300, rng.randrange(3), round(rng.uniform(-3, 9), rng.choice([1, 1, 2, 9])))
        for n in range(1200)
    ]
    partials = (
        create_df(spark, "key int, part int, v double", rows)
        .groupBy("key", "part")
        .agg(tally("v").alias("t"))
    )
    means = dict(
        partials.groupBy("key")
        .agg(merge_mean_states("t").alias("t"))
        .select("key", rounded_mean("t"))
        .collect()
    )
    assert means == {
        key: round_to_tenth(sum(Decimal(repr(row[2])) for row in rows[key::300]) / 4)
        for key in range(300)
    }


def test_is_mean_above_is_false_at_threshold(spark):
    totals = create_df(spark, "v double", [(0.1,)] * 3).agg(tally("v").alias("t"))
    assert totals.select(
        mean("t"), is_mean_above("t", 0.1), is_mean_above("t", 0.0999)
    ).first() == (0.1, False, True)


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_snap_to_grid_matches_decimal_half_up_rounding(spark, decimals):
    ties = [float(Decimal(2 * n + 1) / 2 / 10**decimals) for n in range(-1800, 1800, 7)]
    values = [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, 2 * tie))
    ]
    values += [0.0, -0.0, -0.004, 52.0, 52.3]
    step = Decimal(10) ** -decimals
    expected = [
        float(Decimal(repr(value)).quantize(step, ROUND_HALF_UP)) + 0.0
        for value in values
    ]
    assert repr(
        evaluate_column(spark, "v double", values, geo.snap_to_grid("v", decimals))
    ) == repr(expected)


def test_quadrants(spark):
    points = [
        (5.0, 10.0),
        (4.9, 10.0),
        (5.0, 9.9),
        (-80.0, -80.0),
        (None, 1.0),
        (1.0, None),
    ]
    quadrants = evaluate_column(
        spark, "lat double, lon double", points, geo.Box(0, 10, 0, 20).quadrant()
    )
    assert quadrants == [
        "north_east",
        "south_east",
        "north_west",
        "south_west",
        None,
        None,
    ]


def test_bounding_box_requires_positive_area():
    with pytest.raises(ValueError, match="no area"):
        geo.Box(south=10, north=0, west=0, east=1)


def test_parse_coordinate_accepts_only_finite_decimal_numbers(spark):
    texts = [
        " 48.09 ",
        "-5",
        "+.5",
        "1e1",
        "n/a",
        "4,44",
        "59.9°N",
        "52d",
        "NaN",
        "Infinity",
        "1e999",
        "",
        None,
    ]
    assert (
        evaluate_column(spark, "v string", texts, geo.parse_coordinate("v"))
        == [48.09, -5, 0.5, 10] + [None] * 9
    )


def test_epoch_to_utc_date_handles_negative_and_out_of_range_values(spark):
    days = evaluate_column(
        spark, "pollution_dt bigint", [0, -1, 86399, 2**62], clock.epoch_to_utc_date()
    )
    assert days == [date(1970, 1, 1), date(1969, 12, 31), date(1970, 1, 1), None]


def test_local_time_and_duration_across_dst_transition(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/London"})
    interval = (
        datetime(2024, 3, 31, 0, 59, 7, 900000, UTC),
        datetime(2024, 3, 31, 1, 1, 7, tzinfo=UTC),
    )
    columns = [clock.format_local_time(name, "Europe/Warsaw") for name in "ab"] + [
        clock.minutes_between("a", "b")
    ]
    actual = (
        create_df(spark, "a timestamp, b timestamp", [interval])
        .select(*columns)
        .first()
    )
    assert actual == ("2024-03-31 01:59:07", "2024-03-31 03:01:07", 1)


def test_hour_start(spark):
    assert evaluate_column(
        spark, "t timestamp", [at(3599.9), at(3600)], clock.hour_start("t")
    ) == [at(0), at(3600)]


def test_json_must_be_one_complete_value(spark):
    valid = ["{}", " [1] \n", "5", '"a"', "null", '{"a": 1, "a": 2}']
    # Intentionally malformed JSON.
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{}}",
        "{},{}",
        "{'a': 1}",
        '{"a": 1,}',
        "[01]",
        "NaN",
        '"\t"',
    ]
    assert evaluate_column(spark, "v string", valid + invalid, is_json("v")) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_mask_values_preserves_keys_and_nesting(spark):
    document = {
        'a"1': 'x": 5, \\',
        ":": [1, -2.5e-9, "z", {"k2": None}, True],
        "long": "y" * 100_000,
        "o": {},
    }
    (masked,) = evaluate_column(
        spark, "v string", [json.dumps(document, indent=1)], mask_values("v")
    )
    assert json.loads(masked) == {
        'a"1': 0,
        ":": [0, 0, 0, {"k2": None}, True],
        "long": 0,
        "o": {},
    }


def test_undeclared_paths_are_deduplicated_and_exclude_descendants(spark):
    text = '{"new": {"inner": 1}, "new": 2, "pollution": {"list": [{"DT": 1}, 4, {"DT": null, "main": {"x": 0}}]}}'
    (paths,) = evaluate_column(
        spark, "v string", [text], find_undeclared_paths("v", ENVELOPE_SCHEMA)
    )
    assert sorted(paths) == ["new", "pollution.list.DT", "pollution.list.main.x"]


def test_narrow_prunes_schema_to_requested_paths():
    pruned = narrow(ENVELOPE_SCHEMA, ["pollution.list.dt", "weather.wind.deg"])
    assert pruned == {
        "pollution": {"list": [{"dt": "bigint"}]},
        "weather": {"wind": {"deg": "int"}},
    }


def test_outcome_classifies_http_responses(spark):
    responses = [
        (200, "[]"),
        (200, "<html>"),
        (200, None),
        (None, "{}"),
        (429, "{}"),
        (204, None),
        (600, "{}"),
    ]
    expected = ["ok", "failed", "failed", "failed", "failed", "empty", "empty"]
    assert (
        evaluate_column(spark, "http_status int, body string", responses, outcome())
        == expected
    )


def test_redacts_api_keys(spark):
    # These are dummy API keys.
    texts = ["a?APPID=k1&b appid=k2\nAppId=k3", "no key", None]
    assert evaluate_column(spark, "v string", texts, redact_api_key("v")) == [
        "a?APPID=***&b appid=***\nAppId=***",
        "no key",
        None,
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 8.0)], 1.0),
        ([(0.1, float(n)) for n in range(50)] + [(7.0, None)], None),
        ([(1.0, 2.0)], None),
        ([], None),
    ],
)
def test_pearson(spark, pairs, expected):
    result = (
        create_df(spark, "x double, y double", pairs)
        .agg(pearson("x", "y"), count("*"))
        .first()[0]
    )
    assert result == (None if expected is None else pytest.approx(expected))
