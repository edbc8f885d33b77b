"""Synthetic tables covering edge cases: ties, rounding midpoints, thresholds, poles, the date line and hot keys."""

import random
from pathlib import Path

from pyspark.sql import SparkSession

from hazeline.schemas import POLLUTANTS
from hazeline.sources.tables import table_path
from tests.builders import (
    ABSENT,
    T0,
    at,
    call,
    envelope,
    create_df,
    item,
    messages,
    pollution_payload,
    weather_payload,
)

COUNTRIES = ["PL"] * 5 + [
    "DE",
    "AT",
    "CH",
    "DZ",
    "dz",
    " de",
    "no country",
    "",
    "007",
    "a/b}*",
    None,
]
POSITIONS = [(52.2, 21.0)] * 5 + [
    (52.25, 21.05),
    (52.1, 20.9),
    (52.31, 21.0),
    (52.6, 21.4),
    (53.0, 22.0),
    (51.5, -0.04),
    (51.45, -0.25),
    (36.1, -5.6),
    (67.15, 41.4),
    (-33.87, 151.21),
    (65.0, 179.95),
    (65.0, -179.9),
    (89.9, 10.0),
]
POLLUTION_LEVELS = [
    10.0,
    10.1,
    49.9,
    50.0,
    50.1,
    40.0,
    0.0,
    -0.05,
    33.333333,
    66.666667,
    75.25,
    900.5,
]
TIME_OFFSETS = [
    0,
    1,
    3599,
    3600,
    28800,
    86399,
    86400,
    86401,
    172800,
    345600,
    604799,
    604800,
    2160000,
    -432001,
]

COUNTRY_CODES = [
    ("PL", "Polia"),
    ("DE", "Twinland"),
    ("AT", "Twinland"),
    ("AT", "Östmark"),
    ("CH", None),
    ("PL", "Polia"),
    ("DZ", "Southland"),
    (None, "Nowhere"),
    ("", "Blankia"),
    ("007", "Numeria"),
    ("a/b}*", "Slashia"),
]
CAPITALS = [
    ("Alpha", "52.2", "21.0"),
    ("Alpha", "52.2", "21.0"),
    ("Alpha", "52.25", "21.1"),
    ("Aardvark", " 52.2 ", "21"),
    ("Zero", "51.5", "0"),
    (None, "53", "22"),
    ("Typo", "52,2", "21"),
    ("Dateline", "65.05", "-179.95"),
    ("Unplaced", None, "n/a"),
]


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        (lat, lon), offset_seconds = rng.choice(POSITIONS), rng.choice(TIME_OFFSETS)
        row = {
            "country": rng.choice(COUNTRIES),
            "location_name": rng.choice(["", "Żary", "żary"]),
            "lat": lat,
            "lon": lon,
            **{name: rng.choice(POLLUTION_LEVELS) for name in POLLUTANTS},
            "pollution_dt": T0 + offset_seconds,
            "weather_lat": lat + rng.choice([0, 0.1, 0.3]),
            "weather_lon": lon,
            "weather_description": rng.choice(
                ["névé", " NÉVÉ ", "", "  ", "open  sky"]
            ),
            "temperature": rng.choice([280.01, 280.02, 291.5]),
            "pressure": rng.choice([1013, 1014, 990]),
            "humidity": rng.choice([0, 100, 101]),
            "visibility": rng.choice([10000, 300, None]),
            "wind_speed": rng.choice([0.0, 0.5, 7.25]),
            "cloudiness": rng.choice([-1, 0, 75]),
            "sys_country": rng.choice(COUNTRIES),
            "sunrise": rng.choice([0, T0 + 3600]),
            "sunset": rng.choice([0, T0 + 86400]),
            "timezone": rng.choice([-3600, 0, 19800]),
        }
        rows.append({name: value for name, value in row.items() if rng.random() > 0.06})
        rows[-1]["ts"] = at(
            offset_seconds + rng.choice([-0.5, 0, 3600.9, 3601, 200000])
        )
    return rows + rows[:20] + [row | {"ts": at(5)} for row in rows[:10]]


def _generate_messages(rng: random.Random) -> list[dict]:
    payload_overrides = [{}] * 8 + [
        {"pollution.list": [item(), None, item(), item(T0 - 3600, no2=40.01)]},
        {"pollution.list": [5, item(no2=99.0), [1], "text"]},
        {"pollution.list": []},
        {"pollution.list": {"dt": 1}},
        {"pollution": [1]},
        {"pollution": None},
        {"pollution.coord": ABSENT},
        {"weather": None},
        {"weather.weather": [7, {"description": "second", "extra": {"deep": 1}}]},
        {"weather.weather": []},
        {"weather.main": [1], "weather.visibility": 2**40},
        {
            "weather.main.pressure": 1013.0,
            "weather.main.humidity": "7",
            "weather.main.temp": "NaN",
        },
        {"Weather": {}, "weather.wind.gust": None, 'weather.say "1":': 'a", "b": 2'},
    ]
    malformed_values = [
        None,
        "",
        " ",
        "plain text",
        "[1, 2]",
        "null",
        "{}",
        envelope()[:-1],
        envelope() + "x",
        f"[{envelope()}]",
    ]
    values = []
    for _ in range(200):
        lat, lon = rng.choice(POSITIONS)
        wind = {
            "speed": rng.choice([0.49, 0.5, 4]),
            "deg": rng.choice([-1, 0, 22, 23, 337, 338, 360, 361]),
        }
        reading = {
            "dt": T0 + rng.choice(TIME_OFFSETS),
            "pm10": rng.choice(POLLUTION_LEVELS),
            "no2": rng.choice(POLLUTION_LEVELS),
        }
        values.append(
            envelope(
                {"weather.wind": wind} | rng.choice(payload_overrides),
                lat=lat,
                lon=lon,
                **reading,
            )
        )
    return [
        {
            "msg_key": rng.choice(COUNTRIES),
            "msg_value": value,
            "partition_no": rng.choice([0, 0, 0, 1, 9]),
            "offset_no": index * 1000 + rng.randrange(1000),
            "msg_ts": at(rng.choice([0, 1800, 3600.000001, 5400, 90000])),
        }
        for index, value in enumerate(values + values[:10] + malformed_values)
    ]


def _calls(rng: random.Random, bodies: list) -> list[dict]:
    edge_case_bodies = [
        None,
        "",
        "<html>",
        '{"cut": ',
        "{} {}",
        "{'quotes': 1}",
        "null",
        "5",
        "[]",
        ' {\n "a": 1 }\n',
    ]
    rows = [
        call(
            point_no,
            rng.choice(
                [200] * 7 + [204, 304, 399, 600] + [None, 400, 429, 429, 599] * 2
            ),
            rng.choice(bodies * 4 + edge_case_bodies),
            sweep_id=sweep_id,
            # The API key in this error message is fake.
            error_text=rng.choice(
                [
                    None,
                    "failed at /x?appid=made-up&lat=1 then APPID=made-up\tand APPID=",
                ]
            ),
        )
        for sweep_id in (1, 2, 99)
        for point_no in range(-2, 60)
        if rng.random() > 0.1
    ]
    return rows + rows[::7]


def write_edge_case_tables(spark: SparkSession, folder: Path) -> None:
    rng = random.Random(11)
    towns = [
        (
            town_id,
            rng.choice(["Twin", None]),
            rng.choice(COUNTRIES),
            lat,
            lon,
            rng.choice([None, 0, 7, 10**12]),
        )
        for town_id, (lat, lon) in enumerate(
            [*POSITIONS, *POSITIONS, (None, 1.0), (0.0, 0.0), (89.95, -170.0)]
        )
    ]
    weather_bodies = [
        weather_payload(),
        weather_payload(None),
        weather_payload("ż"),
        {"sys": {}},
        {"sys": 3},
        {"sys": None},
    ]
    tables = {
        "observations": _generate_observations(rng),
        "sweeps": [
            (1, 5.0, at(0)),
            (2, 9.0, at(10)),
            (3, 0.0, at(3600)),
            (4, -1.0, at(7200)),
            (5, 0.6, at(20)),
        ],
        "pollution_calls": _calls(
            rng, [pollution_payload(), {"list": [None, item()]}, {"list": []}]
        ),
        "weather_calls": _calls(rng, weather_bodies),
        "geocode_calls": _calls(
            rng,
            [
                [{"name": ' Ż"ary ', "country": "pl"}, {"name": "Other"}],
                [None],
                [{}],
                [1],
            ],
        ),
        "country_codes": COUNTRY_CODES,
        "capitals": CAPITALS,
        "towns": towns,
    }
    dataframes = {name: create_df(spark, name, rows) for name, rows in tables.items()}
    dataframes["topic_messages"] = messages(spark, _generate_messages(rng))
    for name, df in dataframes.items():
        df.repartition(3).write.parquet(table_path(str(folder), name))
