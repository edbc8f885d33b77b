"""Tests for the collector and its providers. No network requests are made; the API key and all responses are fake."""

import json
from contextlib import nullcontext
from dataclasses import replace
from types import SimpleNamespace

import pytest
import requests

from hazeline.functions.geo import Box
from hazeline.operators.calls import fetch_endpoints
from hazeline.plans.collector import (
    collect,
    collect_points,
    collect_sweep,
    choose_random_step,
    reconcile_sweeps,
    find_unfinished_sweeps,
)
from hazeline.plans.collector_log import CollectorLog
from hazeline.plans.fetching import fetch_and_store_responses
from hazeline.plans.provider_status import compute_hourly_health
from hazeline.plans.sweep_status import (
    backlog,
    get_latest_sweeps,
    build_visits_from_calls,
)
from hazeline.schemas import CALLS_SCHEMA
from hazeline.sources.providers import HttpProvider, RecordedProvider
from hazeline.sources.topics import FolderTopic
from tests.builders import at, call, create_df, pollution_payload, weather_payload
from tests.comparing import assert_same_rows, collect_rows

BOUNDING_BOX = Box(south=0, north=1, west=0, east=10)
API_KEY = "made up/key"


def make_mock_provider(request_log_path, **overrides) -> HttpProvider:
    """Build a mock provider that logs requests to a file. Pollution calls at longitudes 1-3 each fail differently."""

    def mock_get(url, params, timeout):
        endpoint = url.rsplit("/", 1)[1]
        lon = params["lon"]
        with open(request_log_path, "a") as log_file:
            log_file.write(f"{endpoint} {lon:g}\n")
        if lon == 1:
            raise requests.ConnectionError(
                requests.Request("GET", url, params=params).prepare().url
            )
        body = (
            '{"sys": {"country": "Ż"}}'
            if endpoint == "weather"
            else "<html>" if lon == 3 else '{"list": []}'
        )
        return SimpleNamespace(
            status_code=429 if lon == 2 else 200, headers={}, content=body.encode()
        )

    provider = HttpProvider(
        "https://provider.invalid",
        API_KEY,
        calls_per_second=1e6,
        workers=3,
        pause_seconds=0,
    )
    return replace(
        provider,
        open_session=lambda: nullcontext(SimpleNamespace(get=mock_get)),
        **overrides,
    )


def create_points_df(spark, longitudes):
    return create_df(
        spark,
        "sweep_id int, point_no int, lat double, lon double",
        [(1, n, 0, n) for n in longitudes],
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def log(spark, tmp_path):
    return CollectorLog(spark, str(tmp_path / "log"))


@pytest.fixture
def recorded(spark):
    pollution = pollution_payload() | {"undeclared": [1.50]}
    weather = weather_payload()
    responses = [
        ((200, pollution), (200, weather)),
        ((204, "ignored"), (200, {"sys": {}})),
        ((200, pollution), (200, weather_payload(None))),
        ((503, None), (200, weather)),
        ((200, '{"cut'), (200, weather)),
        ((200, pollution), (200, [])),
        ((200, pollution), (304, None)),
        ((200, pollution), (None, None)),
    ]
    pollution_calls, weather_calls = (
        [call(point_no, *pair[i]) for point_no, pair in enumerate(responses)]
        for i in (0, 1)
    )
    out_of_grid_calls = [call(10, 200, weather)]
    return RecordedProvider(
        {
            "pollution": create_df(
                spark, CALLS_SCHEMA, pollution_calls * 2 + out_of_grid_calls
            ),
            "weather": create_df(
                spark, CALLS_SCHEMA, weather_calls * 3 + out_of_grid_calls
            ),
        }
    )


def test_sweep_publishes_response_pairs_and_logs_failures(spark, recorded, topic, log):
    collect_sweep(spark, BOUNDING_BOX, 1.0, recorded, topic, log, sweep_id=1)

    pollution = pollution_payload() | {"undeclared": [1.5]}
    assert {
        row.offset_no: (row.msg_key, json.loads(row.msg_value))
        for row in topic.read().collect()
    } == {
        0: (b"PL", {"pollution": pollution, "weather": weather_payload()}),
        1: (b"no country", {"pollution": None, "weather": {"sys": {}}}),
        2: (None, {"pollution": pollution, "weather": weather_payload(None)}),
    }
    assert_same_rows(
        log.failed_points().select("point_no", "endpoint", "cause"),
        [
            (3, "pollution", "error_status"),
            (4, "pollution", "bad_payload"),
            (5, "weather", "bad_payload"),
            (6, "weather", "no_payload"),
            (7, "weather", "no_response"),
            (8, "pollution", "no_response"),
            (9, "pollution", "no_response"),
        ],
    )
    summary = "3 messages were sent to Kafka at 2024-02-05 01:00:00, finished at 2024-02-05 01:00:07, lasted <b>0</b>"
    assert_same_rows(
        log.sweeps(), [(1, 3, 7, at(0), at(7.25), 0, f"{summary} minutes")]
    )


def test_sweep_is_not_logged_as_sent_if_publish_fails(spark, recorded, log, tmp_path):
    def failing_publish(_messages_df, _name):
        raise ConnectionError("made-up broker outage")

    with pytest.raises(ConnectionError):
        collect_sweep(
            spark,
            BOUNDING_BOX,
            1.0,
            recorded,
            SimpleNamespace(publish=failing_publish),
            log,
            sweep_id=1,
        )
    assert log.sweeps().isEmpty()


@pytest.mark.parametrize("write_arrives", [False, True], ids=["refused", "unconfirmed"])
def test_sweep_resumes_after_outage_without_duplicate_calls_or_messages(
    spark, topic, log, tmp_path, write_arrives
):
    provider = make_mock_provider(tmp_path / "requests")
    writes = []

    def fail_on_second_write(messages_df, name):
        writes.append(name)
        if len(writes) == 1 or write_arrives:
            topic.publish(messages_df, name)
        if len(writes) == 2:
            raise ConnectionError("made-up broker outage")

    with pytest.raises(ConnectionError):
        failing_topic = SimpleNamespace(publish=fail_on_second_write)
        collect(
            create_df(spark, "sweeps", [(1, 1.0)]),
            provider,
            failing_topic,
            log,
            BOUNDING_BOX,
            chunks=3,
        )
    assert collect_rows(log.sweeps().select("messages", "skipped")) == [(1, 3)]
    assert "air_pollution 9" not in (tmp_path / "requests").read_text()
    for expected_unfinished in (1, 0):
        assert find_unfinished_sweeps(log, BOUNDING_BOX).count() == expected_unfinished
        collect(
            find_unfinished_sweeps(log, BOUNDING_BOX),
            provider,
            topic,
            log,
            BOUNDING_BOX,
        )

    logged_requests = (tmp_path / "requests").read_text().splitlines()
    assert len(logged_requests) == len(set(logged_requests)) == 17
    assert [row[:5] for row in collect_rows(reconcile_sweeps(log, topic))] == [
        (1, 10, 7, 7, 3)
    ]


def test_collect_without_sweeps_publishes_nothing(spark, recorded, topic, log):
    collect(create_df(spark, "sweeps", []), recorded, topic, log)
    assert topic.read().isEmpty() and log.visits().isEmpty()


def test_rate_limited_sweep_is_split_into_one_minute_chunks(
    spark, recorded, topic, log
):
    collect_sweep(
        spark,
        BOUNDING_BOX,
        1.0,
        replace(recorded, calls_per_second=1 / 6),
        topic,
        log,
        sweep_id=1,
    )
    assert (len(log.chunks(1, 1)), log.chunks(2, 9)) == (2, [])


def test_log_supports_backlog_health_report_and_replay(
    spark, recorded, topic, log, tmp_path
):
    collect_sweep(spark, BOUNDING_BOX, 1.0, recorded, topic, log, sweep_id=1)
    calls = {endpoint: log.calls(endpoint) for endpoint in ("pollution", "weather")}
    assert [
        row[0::2][:2] for row in sorted(collect_rows(compute_hourly_health(calls)))
    ] == [("pollution", 8), ("weather", 6)]

    replay_topic = FolderTopic(spark, str(tmp_path / "copy"))
    collect_sweep(
        spark,
        BOUNDING_BOX,
        1.0,
        RecordedProvider(calls),
        replay_topic,
        CollectorLog(spark, str(tmp_path / "other")),
        1,
    )
    assert_same_rows(replay_topic.read(), topic.read())

    backlog_df = backlog(log.planned(), log.points(), BOUNDING_BOX)
    collect_points(
        backlog_df,
        make_mock_provider(tmp_path / "requests"),
        topic,
        log,
        retry_failed=True,
    )
    assert collect_rows(
        backlog(log.planned(), log.points(), BOUNDING_BOX).select("point_no", "reason")
    ) == [(3, "failed")]


def test_collect_points_processes_sweep_backlog(spark, recorded, topic, log, tmp_path):
    backlog_df = backlog(
        create_df(spark, "sweeps", [(1, 1.0)]),
        build_visits_from_calls(*recorded.calls.values()),
        BOUNDING_BOX,
    )
    collect_points(backlog_df, make_mock_provider(tmp_path / "requests"), topic, log)
    assert_same_rows(
        topic.read().select("offset_no"), [(point,) for point in range(4, 10)]
    )


def test_http_sweep_requests_each_point_once_and_redacts_api_key(
    spark, topic, log, tmp_path
):
    provider = make_mock_provider(tmp_path / "requests")
    collect_sweep(spark, BOUNDING_BOX, 1.0, provider, topic, log, sweep_id=1)

    published_points = [0, *range(4, 10)]
    expected = [f"air_pollution {lon}" for lon in range(10)] + [
        f"weather {lon}" for lon in published_points
    ]
    assert sorted((tmp_path / "requests").read_text().splitlines()) == expected
    assert_same_rows(
        topic.read().select("offset_no", "msg_key"),
        [(point, "Ż".encode()) for point in published_points],
    )
    errors = dict(collect_rows(log.failed_points().select("point_no", "error")))
    assert errors[1].startswith("ConnectionError") and errors[1].endswith("APPID=***")
    assert "made" not in f"{errors} {provider}"


def test_weather_request_immediately_follows_pollution_request_per_point(
    spark, tmp_path
):
    provider = make_mock_provider(tmp_path / "requests", workers=1)
    fetch_endpoints(
        create_points_df(spark, range(4, 9)), provider, "pollution", "weather"
    ).collect()
    logged_requests = (tmp_path / "requests").read_text().splitlines()
    assert len(logged_requests) == 10
    assert [
        line.replace("air_pollution", "weather") for line in logged_requests[::2]
    ] == logged_requests[1::2]


def test_invalid_request_fails_point_without_failing_job(spark):
    provider = HttpProvider(
        "no-such-scheme://provider.invalid",
        API_KEY,
        calls_per_second=1e6,
        pause_seconds=0,
    )
    results = (
        fetch_endpoints(create_points_df(spark, range(2)), provider, "geocode")
        .select("geocode.*")
        .collect()
    )
    assert [(row.outcome, row.error.split(":")[0]) for row in results] == [
        ("failed", "InvalidSchema")
    ] * 2


def test_workers_share_the_rate_limit(spark, tmp_path):
    provider = make_mock_provider(tmp_path / "requests", calls_per_second=30)
    responses_df = fetch_endpoints(
        create_points_df(spark, range(10, 55)), provider, "weather"
    )
    request_times = sorted(
        time.timestamp()
        for (time,) in collect_rows(responses_df.select("weather.requested_at"))
    )
    max_calls_per_half_second = max(
        sum(start <= time < start + 0.5 for time in request_times)
        for start in request_times
    )
    assert max_calls_per_half_second <= 15 + provider.workers


def test_throttled_worker_backs_off(spark, tmp_path):
    provider = make_mock_provider(tmp_path / "requests", workers=1, pause_seconds=0.4)
    responses_df = fetch_endpoints(
        create_points_df(spark, [2, 2]), provider, "pollution"
    )
    (first,), (second,) = collect_rows(responses_df.select("pollution.requested_at"))
    assert (second - first).total_seconds() >= 0.4


def test_stored_responses_are_partitioned_by_result(spark, recorded, tmp_path):
    fetch_and_store_responses(
        create_points_df(spark, range(5)), recorded, "pollution", str(tmp_path / "out")
    )
    for result, expected_points in {"answered": [0, 1, 2], "failed": [3, 4]}.items():
        partition_df = spark.read.parquet(str(tmp_path / "out" / f"result={result}"))
        assert sorted(row.point_no for row in partition_df.collect()) == expected_points


def test_latest_sweeps_are_sorted_oldest_first(spark):
    sweeps_df = create_df(
        spark,
        "sweep_id int, finished_at timestamp, messages int",
        [(n, at(n // 2), 0) for n in range(6)],
    )
    assert collect_rows(
        get_latest_sweeps(sweeps_df, 3).select("position", "sweep_id")
    ) == [(1, 3), (2, 4), (3, 5)]


def test_random_steps_vary_within_bounds():
    steps = {choose_random_step(sweep_id) for sweep_id in range(200)}
    assert len(steps) > 100 and 500 / 700 <= min(steps) and max(steps) <= 1499 / 700
