"""Tests for flattening message envelopes. The invalid values are synthetic."""

import json
import random

import pytest

from hazeline.functions.documents import is_json, parse_json_document
from hazeline.operators.messages import to_readings
from hazeline.schemas import OBSERVATION_COLUMNS, STORED_FIELDS, get_field_type
from hazeline.streaming.ingest import get_rejected_messages
from tests.builders import ABSENT, START, T0, envelope, create_df, item, messages
from tests.comparing import assert_same_rows, collect_rows

VALID_OBSERVATION = dict(
    zip(
        OBSERVATION_COLUMNS,
        (
            START,
            "PL",
            "Testville",
            21.0,
            52.2,
            250.3,
            0.0,
            12.5,
            60.1,
            3.2,
            9.8,
            14.6,
            1.1,
            T0,
            21.01,
            52.21,
        )
        + (
            "clear sky",
            275.4,
            1013,
            80,
            10000,
            3.6,
            5,
            "PL",
            T0 + 21600,
            T0 + 57600,
            3600,
        ),
        strict=True,
    )
)
NUMERIC_FIELDS = [name for name in STORED_FIELDS if get_field_type(name) != "string"]


def flatten(spark, *values):
    return [
        dict(zip(OBSERVATION_COLUMNS, row))
        for row in collect_rows(to_readings(messages(spark, values)))
    ]


def test_readings_match_observations_schema(spark):
    assert (
        to_readings(messages(spark, [])).dtypes
        == create_df(spark, "observations", []).dtypes
    )


@pytest.mark.parametrize(
    ("changes", "lost"),
    [
        ({}, []),
        ({"weather.undeclared": {"name": "x"}}, []),
        (
            {
                "weather.weather": [
                    {"description": "clear sky"},
                    {"description": "second"},
                ]
            },
            [],
        ),
        ({"weather.weather": []}, ["weather_description"]),
        ({"weather.weather": [3, {"description": "second"}]}, ["weather_description"]),
        ({"weather.weather": "rain"}, ["weather_description"]),
        ({"weather.visibility": ABSENT, "weather.Visibility": 5}, ["visibility"]),
        ({"weather.visibility": 2**31}, ["visibility"]),
        ({"weather.main.pressure": 1013.0}, ["pressure"]),
        ({"weather.main.humidity": "7"}, ["humidity"]),
        ({"weather.main.temp": "NaN"}, ["temperature"]),
        ({"weather.main": [{"temp": 1}]}, ["temperature", "pressure", "humidity"]),
        ({"pollution.coord": 5}, ["lat", "lon"]),
        ({"pollution.list": [item(so2="n/a", co=True)]}, ["so2", "co"]),
    ],
)
def test_invalid_field_becomes_null_without_affecting_other_fields(
    spark, changes, lost
):
    assert flatten(spark, envelope(changes)) == [
        VALID_OBSERVATION | dict.fromkeys(lost)
    ]


def test_explodes_pollution_list_into_one_reading_per_item(spark):
    rows = flatten(
        spark, envelope({"pollution.list": [item(pm10=1), None, 7, item(pm10=2)]})
    )
    assert [row["pm10"] for row in rows] == [1, None, None, 2]
    assert {row["temperature"] for row in rows} == {275.4}


def test_preserves_duplicates_and_null_keys(spark):
    rows = flatten(
        spark, envelope(), envelope(), {"msg_key": None, "msg_value": envelope()}
    )
    assert rows == [
        VALID_OBSERVATION,
        VALID_OBSERVATION,
        VALID_OBSERVATION | {"country": None},
    ]


def test_message_without_readings_is_rejected_with_original_payload(spark):
    reasons = {
        None: "empty",
        b"": "empty",
        b" ": "unreadable",
        b"\xff\xfe": "unreadable",
        b"[1, 2]": "unreadable",
        envelope()[:-1].encode(): "unreadable",
        (envelope() + " x").encode(): "unreadable",
        envelope().replace('"all": 5', '"all": 5,').encode(): "unreadable",
        envelope().replace('"all": 5', '"all": 05').encode(): "unreadable",
        b"{}": "no_pollution",
        envelope({"pollution": [1]}).encode(): "no_pollution",
        envelope({"pollution": {}}).encode(): "no_readings",
        envelope({"pollution.list": []}).encode(): "no_readings",
        envelope({"pollution.list": "none"}).encode(): "no_readings",
    }
    assert flatten(spark, *reasons) == []
    rejected = get_rejected_messages(
        messages(
            spark, [*reasons, envelope({"weather": None, "pollution.list": [None]})]
        )
    )
    assert dict(collect_rows(rejected.select("msg_value", "reason"))) == reasons


def parse_reference_readings(text: str) -> list[tuple]:
    """Return the numeric fields of each reading in a message, using Python's JSON parser as a reference."""

    def get_nested_value(value, path):
        for name in path.split("."):
            value = value.get(name) if isinstance(value, dict) else None
        return value

    def cast_numeric(value, data_type):
        if data_type == "double":
            return float(value) if type(value) in (int, float) else None
        limit = 2**31 if data_type == "int" else 2**63
        return value if type(value) is int and -limit <= value < limit else None

    try:
        document = json.loads(text)
    except ValueError:
        return []
    items = get_nested_value(document, "pollution.list")
    if not isinstance(items, list):
        return []
    exploded = [
        document | {"pollution": document["pollution"] | {"list": entry}}
        for entry in items
    ]
    return [
        tuple(
            cast_numeric(
                get_nested_value(doc, STORED_FIELDS[name]), get_field_type(name)
            )
            for name in NUMERIC_FIELDS
        )
        for doc in exploded
    ]


def test_fuzzed_messages_match_python_reference_parser(spark):
    rng = random.Random(3)
    fuzz_values = [
        None,
        True,
        0,
        -7,
        1.5,
        2**40,
        10**30,
        "",
        "7",
        "}]",
        [],
        [None],
        [[1], 2],
        {},
        {"dt": {}},
        [{"dt": 1}],
    ]
    fuzz_values += ['{"dt": 1}', ['{"dt": 1}']]

    def fuzz(value):
        if rng.random() < 0.06:
            return rng.choice(fuzz_values)
        if isinstance(value, dict):
            return {
                name: fuzz(value[name]) for name in rng.sample(list(value), len(value))
            }
        return [fuzz(entry) for entry in value] if isinstance(value, list) else value

    valid_json = envelope({"pollution.list": [item(), item(pm10=2)]})
    payloads = [json.dumps(fuzz(json.loads(valid_json))) for _ in range(1500)]
    for index in range(len(valid_json)):
        payloads += [
            valid_json[:index],
            valid_json[index:],
            valid_json[:index] + valid_json[index + 1 :],
        ]
        payloads += [
            valid_json[:index] + delimiter + valid_json[index:]
            for delimiter in '{}[],:"'
        ]
    expected = [
        (offset, *reading)
        for offset, text in enumerate(payloads)
        for reading in parse_reference_readings(text)
    ]
    assert_same_rows(
        to_readings(messages(spark, payloads), ["offset_no", *NUMERIC_FIELDS]), expected
    )


def test_json_validation_matches_python_on_misplaced_delimiters(spark):
    def get_json_type(text):
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    rng = random.Random(4)
    valid_json = '{"a":{"b":[1,{"c":2}]},"d":[{"e":null},{}],"doc":{"whole":true}}'
    texts = [
        '{"a":1},"b":2',
        '1,"x":2',
        "{},{}",
        '{}],"x":[{}',
        "{}]}",
        '{},"whole":true}',
        '{},{"',
        "null",
        "",
        "[]",
    ]
    for _ in range(6000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            delimiter = chars.pop(
                rng.choice(
                    [index for index, char in enumerate(chars) if char in "{}[],"]
                )
            )
            chars.insert(rng.randint(0, len(chars)), delimiter)
        texts.append("".join(chars))
    parsed = create_df(spark, "text string", zip(texts)).withColumn(
        "doc", parse_json_document("text", {"d": [{"e": "int"}]})
    )
    actual = parsed.select("text", is_json("text"), parsed.doc.isNotNull())
    assert_same_rows(
        actual,
        [
            (text, get_json_type(text) is not None, get_json_type(text) is dict)
            for text in texts
        ],
    )
