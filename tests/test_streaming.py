"""Test streaming queries across multiple micro-batches, restarts and crashes."""

import os
import time

import pytest

from hazeline import sql_fragments as sql
from hazeline.plans.maintenance import compact_in_place
from hazeline.schemas import CALLS_SCHEMA
from hazeline.session import LARGE_STATE_SETTINGS, build_stream_session
from hazeline.sources.appended import CatalogTable, FolderTable
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.tables import append_parquet, read_table, stream_parquet
from hazeline.sources.topics import FolderTopic
from hazeline.streaming import ingest, live_reports, pairing, windows
from hazeline.streaming.running import CATCH_UP_TRIGGER, await_all_queries
from tests.builders import (
    T0,
    at,
    call,
    envelope,
    create_df,
    item,
    messages,
    observations,
    weather_payload,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def delete_last_commit(tmp_path):
    """Delete each checkpoint's latest commit to simulate a crash after a batch is written but before it commits."""
    for commits_dir in (tmp_path / "checkpoint").rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_ingest_preserves_history_and_reader_snapshots(
    spark, topic, target, checkpoint
):
    table = FolderTable(spark, target)
    table.load_history(observations(spark, [{"pm10": 1.0}]))
    snapshots = []
    for pm10 in (2.0, 3.0):
        topic.publish(messages(spark, [envelope(pm10=pm10)]))
        await_all_queries(
            ingest.start_ingest(topic, table, checkpoint, CATCH_UP_TRIGGER)
        )
        snapshots.append(ingest.compute_country_control_totals(table))
    assert_same_rows(
        snapshots[0].union(snapshots[1]), [("PL", 2, 3.0, at(0)), ("PL", 3, 6.0, at(0))]
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.start_ingest(topic, table, f"{checkpoint}-new", CATCH_UP_TRIGGER)


def test_ingest_includes_files_with_old_modification_times(
    spark, tmp_path, topic, target, checkpoint
):
    table = FolderTable(spark, target)
    for name, age_days in (("fresh", 0), ("restored", 8)):
        topic.publish(messages(spark, [envelope()]), name)
        for file in tmp_path.glob(f"topic/*{name}/part-*"):
            os.utime(file, (time.time() - age_days * 86400,) * 2)
        await_all_queries(
            ingest.start_ingest(topic, table, checkpoint, CATCH_UP_TRIGGER)
        )
    assert table.read().count() == 2


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_ingest_is_exactly_once_across_compaction_and_replay(
    spark, tmp_path, target, checkpoint, kind
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    table = (
        FolderTable(spark, target)
        if kind == "folder"
        else CatalogTable(spark, "compacted_ingest")
    )

    def publish_and_ingest(*pm10_values):
        for pm10 in pm10_values:
            records = [
                {"msg_value": envelope(pm10=pm10), "msg_ts": at(86400 * day)}
                for day in (0, 1)
            ]
            topic.publish(messages(spark, records).coalesce(1))
        await_all_queries(
            ingest.start_ingest(topic, table, checkpoint, CATCH_UP_TRIGGER)
        )

    publish_and_ingest(1.0, 2.0, 3.0)
    assert len(table.read().inputFiles()) == 6
    assert [compact_in_place(table) for _ in range(2)] == [
        ["day=2024-02-05", "day=2024-02-06"],
        [],
    ]
    assert len(table.read().inputFiles()) == 2
    delete_last_commit(tmp_path)
    publish_and_ingest(4.0)
    result_df = (
        spark.read.parquet(target)
        if kind == "folder"
        else spark.table("compacted_ingest")
    )
    assert_same_rows(result_df.select("pm10"), [(1.0,), (2.0,), (3.0,), (4.0,)] * 2)


def test_compaction_aborts_on_concurrent_append(spark, target, monkeypatch):
    table = FolderTable(spark, target)
    original_stage = OverwriteTable.stage
    for batch_id in (0, 1):
        table.append(observations(spark, [{}]), "stream", batch_id)

    def stage_with_concurrent_append(self, df):
        table.append(observations(spark, [{}]), "stream", 2)
        return original_stage(self, df)

    monkeypatch.setattr(OverwriteTable, "stage", stage_with_concurrent_append)
    with pytest.raises(RuntimeError, match="appended to"):
        compact_in_place(table)
    assert table.read().count() == 3


def test_single_message_rewrites_under_one_percent_of_grid(
    spark, data_root, topic, target, checkpoint
):
    grid = live_reports.LiveGrid(spark, target)
    grid.start_from(read_table(spark, str(data_root / "sf0.01"), "observations"))
    files_before = set(grid.read().inputFiles())
    topic.publish(messages(spark, [envelope()]))
    await_all_queries(grid.start_updates(topic, checkpoint, CATCH_UP_TRIGGER))
    rewritten_df = spark.read.parquet(*set(grid.read().inputFiles()) - files_before)
    assert 0 < rewritten_df.count() < grid.read().count() / 100


def test_ingest_processes_messages_published_while_running(spark, topic, checkpoint):
    table = CatalogTable(spark, "running_ingest")
    query = ingest.start_ingest(topic, table, checkpoint)
    try:
        topic.publish(messages(spark, [envelope(), envelope()]))
        deadline = time.monotonic() + 60
        while table.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert table.read().count() == 2
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("settings", "memory"),
    [({}, None), (LARGE_STATE_SETTINGS, "1 hour")],
    ids=["heap", "disk"],
)
def test_ingest_deduplicates_across_restarts(
    spark, configure, topic, target, checkpoint, settings, memory
):
    configure(settings)
    repeated_items_payload = envelope({"pollution.list": [item(pm10=1.0)] * 2})
    null_key_message = {"msg_key": None, "msg_value": envelope(pm10=2.0)}
    delayed_duplicate = {"msg_value": repeated_items_payload, "msg_ts": at(10**8)}
    empty_key_message = null_key_message | {"msg_key": ""}
    table = FolderTable(spark, target)
    for records in (
        [repeated_items_payload] * 40 + [null_key_message, None],
        [
            delayed_duplicate,
            null_key_message,
            empty_key_message,
            envelope(pm10=2.5),
            None,
        ],
    ):
        topic.publish(messages(spark, records))
        await_all_queries(
            query := ingest.start_deduplicated_ingest(
                topic, table, checkpoint, CATCH_UP_TRIGGER, memory
            )
        )
    assert count_state_rows(query) == 5
    expected = [("PL", 1.0), ("PL", 1.0), (None, 2.0), ("", 2.0), ("PL", 2.5)]
    assert_same_rows(table.read().select("country", "pm10"), expected)


def test_deduplicated_ingest_keeps_each_distinct_message(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    distinct_messages_sql = (
        f"(SELECT DISTINCT ON (msg_key, msg_value) * FROM {sql.PARSED_MESSAGES})"
    )
    reference_sql = f"SELECT country, lat, lon, pollution_dt, pm10, no2 FROM {sql.explode_readings(distinct_messages_sql)}"
    assert_matches_sql(
        ingest.stream_dedupe_readings(spark, data_dir).drop("ts"),
        reference_sql,
        data_dir,
    )


@pytest.fixture
def pair_up(spark, tmp_path, target, checkpoint):
    """Return a helper that appends API calls for the given points, runs pairing and returns the finished query."""

    def run_pairing(pollution_points, weather_points, state_ttl):
        pollution_calls = [call(point, 200, {}) for point in pollution_points]
        weather_calls = [
            call(point, 200, weather_payload(str(point))) for point in weather_points
        ]
        streams = []
        for name, calls in {"air": pollution_calls, "sky": weather_calls}.items():
            append_parquet(create_df(spark, CALLS_SCHEMA, calls), str(tmp_path / name))
            streams.append(stream_parquet(spark, str(tmp_path / name), CALLS_SCHEMA))
        query = pairing.start_pairing(
            *streams,
            FolderTable(spark, target, pairing.PAIRS_SCHEMA),
            checkpoint,
            CATCH_UP_TRIGGER,
            state_ttl,
        )
        await_all_queries(query)
        return query

    return run_pairing


@pytest.mark.parametrize("memory", [None, "1 hour"])
def test_pairing_buffers_unmatched_calls_across_restarts(
    spark, pair_up, target, memory
):
    for pollution_points, weather_points, expected_points in [
        ([0, 2, 2], [1, 2, 2], [2]),
        ([1, 2], [0, 2, 3], [0, 1, 2]),
    ]:
        pair_up(pollution_points, weather_points, memory)
        pairs_df = FolderTable(spark, target, pairing.PAIRS_SCHEMA).read()
        assert_same_rows(
            pairs_df.select("point_no", "msg_key"),
            [(point, str(point)) for point in expected_points],
        )


def test_pairing_keeps_one_state_row_per_point(pair_up):
    assert count_state_rows(pair_up([*range(100)] * 3, range(50, 120), None)) == 120


def test_pairing_evicts_expired_state(pair_up):
    initial_state_count = count_state_rows(
        pair_up(range(100), range(100), "100 milliseconds")
    )
    assert (
        count_state_rows(pair_up([100], [100], "100 milliseconds"))
        == initial_state_count / 100
    )


def test_late_message_merges_two_session_windows(spark, topic, target, checkpoint):
    batches = [
        ([0, 3600, 5400.001], [(0, 0, 1), (3600, 3600, 1), (5400.001, 5400.001, 1)]),
        ([1800], [(0, 3600, 3), (5400.001, 5400.001, 1)]),
    ]
    for event_times, expected_sessions in batches:
        topic.publish(
            messages(spark, [{"msg_ts": at(seconds)} for seconds in event_times])
        )
        await_all_queries(
            windows.start_feed_activity(topic, target, checkpoint, CATCH_UP_TRIGGER)
        )
        assert_same_rows(
            windows.read_sessions(spark, target),
            [
                ("PL", at(start), at(end), count)
                for start, end, count in expected_sessions
            ],
        )


def test_exceedance_clears_when_window_mean_drops_to_threshold(
    spark, topic, target, checkpoint
):
    for pm10, expected_count in ((50.1, 4), (49.9, 0)):
        topic.publish(messages(spark, [envelope(pm10=pm10)]))
        await_all_queries(
            windows.start_sliding_windows(topic, target, checkpoint, CATCH_UP_TRIGGER)
        )
        assert windows.read_exceedances(spark, target).count() == expected_count


@pytest.mark.parametrize("partitions", [None, 3])
def test_stream_session_isolates_state_store_config(
    spark, configure, topic, target, checkpoint, tmp_path, partitions
):
    spark.conf.unset("spark.sql.shuffle.partitions")
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    topic.publish(messages(spark, [envelope()]))
    session = build_stream_session(spark, partitions, large_state=True)
    await_all_queries(
        windows.start_hourly_means(
            FolderTopic(session, topic.path), target, checkpoint, CATCH_UP_TRIGGER
        )
    )

    changelog_files = list(tmp_path.glob("checkpoint/state/0/*/1.changelog"))
    assert len(changelog_files) == (partitions or spark.sparkContext.defaultParallelism)
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


def test_hourly_means_drop_only_events_older_than_watermark(
    spark, topic, target, checkpoint
):
    for hours in ([100], [101], [99, 0]):
        topic.publish(
            messages(spark, [envelope(dt=T0 + 3600 * hour) for hour in hours])
        )
        await_all_queries(
            windows.start_hourly_means(
                topic, target, checkpoint, CATCH_UP_TRIGGER, lateness="1 day"
            )
        )
    result_df = windows.read_hourly_means(spark, target).select("hour_start")
    assert_same_rows(result_df, [(at(3600 * hour),) for hour in (99, 100, 101)])
