from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from hazeline.sources.appended import DeltaTable, FolderTable
from hazeline.sources.folders import Folder
from hazeline.sources.lookups import read_capitals, read_country_codes
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.topics import FolderTopic, KafkaTopic, sasl_plain_options
from hazeline.workspace import get_shared_root, temporary_path
from tests.builders import START, at, create_df, messages, observations
from tests.comparing import assert_same_rows

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)
DAILY_SCHEMA = "day date, k string, v int"
RANKING_SCHEMA = "country string, pm10 double"


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs an action and simulates a crash before any rename to a name starting with `target_prefix`."""

    def run_with_crash(action, target_prefix):
        original_move = Folder.move

        def failing_move(self, source, target):
            if target.startswith(target_prefix):
                raise OSError("made-up crash")
            original_move(self, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(Folder, "move", failing_move)
            action()

    return run_with_crash


def test_read_country_codes_handles_irregular_csv_rows(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text(
        'Country,Code,Extra\n"Isles, League of",NA,x,surplus\n\n Żary , pl\nShort\n"",\n',
        "utf-8",
    )
    expected = [
        ("NA", "Isles, League of"),
        (" pl", " Żary "),
        (None, "Short"),
        (None, None),
    ]
    assert_same_rows(read_country_codes(spark, str(path)), expected)


def test_read_capitals_returns_null_for_malformed_coordinates(spark, tmp_path):
    path = tmp_path / "capitals.csv"
    path.write_text(
        'capital_lng,capital,capital_lat\n 21 ,Alpha,"52.2"\n"4,44",Beta,59.9°N\n',
        "utf-8",
    )
    assert_same_rows(
        read_capitals(spark, str(path)), [("Alpha", 52.2, 21.0), ("Beta", None, None)]
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), partition_by="day")
    table.replace(
        create_df(
            spark,
            DAILY_SCHEMA,
            [(MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, None, 3), (None, "a", 4)],
        )
    )
    files_before = set(table.read().inputFiles())
    updates_df = create_df(spark, DAILY_SCHEMA, [(TUESDAY, None, 30), (None, "b", 5)])
    for _ in range(2):
        table.upsert(updates_df, ["day", "k"])

    result_df = OverwriteTable(spark, str(tmp_path)).read()
    expected = [
        (MONDAY, "a", 1),
        (TUESDAY, "a", 2),
        (TUESDAY, None, 30),
        (None, "a", 4),
        (None, "b", 5),
    ]
    assert_same_rows(result_df, expected)
    assert [
        Path(file).parent.name for file in files_before & set(result_df.inputFiles())
    ] == ["day=2024-02-05"]


def test_staged_write_is_invisible_to_parquet_readers_until_committed(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    staged_write = table.stage(spark.range(2))
    assert spark.read.parquet(str(tmp_path)).count() == 1
    table.take_over(staged_write)
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_upsert_retry_loses_no_rows_after_crash_between_renames(spark, tmp_path, crash):
    def upsert(*rows):
        OverwriteTable(spark, str(tmp_path), "day").upsert(
            create_df(spark, DAILY_SCHEMA, rows), ["day", "k"]
        )

    existing_rows = [(MONDAY, "a", 1), (TUESDAY, "a", 2)]
    new_rows = [(MONDAY, "b", 3), (TUESDAY, "b", 4)]
    upsert(*existing_rows)
    crash(lambda: upsert(*new_rows), "day=2024-02-06")
    upsert(*new_rows)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("day", "k", "v"),
        existing_rows + new_rows,
    )


def test_replay_completes_append_after_crash_between_renames(spark, tmp_path, crash):
    batch_df = observations(spark, [{"ts": at(0)}, {"ts": at(86400)}])
    crash(
        lambda: FolderTable(spark, str(tmp_path)).append(batch_df, "stream", 0),
        "day=2024-02-06",
    )
    for _ in range(2):
        assert not FolderTable(spark, str(tmp_path)).append(batch_df, "stream", 0)
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("day"), batch_df)


def test_delta_append_sets_idempotent_write_options(spark):
    mock_df = MagicMock()
    DeltaTable(spark, "air.observations").append(mock_df, "stream", 7)
    expected = {"txnAppId": "stream", "txnVersion": 7}
    mock_df.write.saveAsTable.assert_called_once_with(
        "air.observations", "delta", "append", **expected
    )


def test_read_raises_for_missing_table_and_preserves_empty_table_columns(
    spark, tmp_path
):
    table = OverwriteTable(spark, str(tmp_path), partition_by="day")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_df(spark, DAILY_SCHEMA, []))
    assert (table.read().columns, table.read().count()) == (["day", "k", "v"], 0)


def test_replace_deletes_only_superseded_writes_from_current_run(spark, tmp_path):
    OverwriteTable(spark, str(tmp_path)).replace(spark.range(1))
    previous_run_files = {file.name for file in tmp_path.glob("part-*")}
    (tmp_path / "_notes.txt").touch()
    table = OverwriteTable(spark, str(tmp_path))
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    assert {file.name for file in tmp_path.glob("_*/**/part-*")} == previous_run_files
    assert (tmp_path / "_notes.txt").exists()
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_folder_rejects_deleting_or_overwriting_unowned_files(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_own("theirs")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_text("theirs", "mine")
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("theirs", "")
    ]


def test_temporary_path_is_under_shared_root_and_deleted_on_exit(spark):
    root = Folder(spark, get_shared_root(spark))
    with temporary_path(spark, "test") as path:
        spark.range(1).write.parquet(path)
        assert root.has(Path(path).name)
    assert not root.has(Path(path).name)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_kafka_stream_maps_records_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    mock_session = MagicMock()
    mock_options = mock_session.readStream.format.return_value.options
    mock_options.return_value.load.return_value = create_df(
        spark, schema, [(b"PL", b"{}", "air", 0, 0, START)]
    )
    # The broker address and credentials are dummy values.
    topic = KafkaTopic(
        mock_session,
        "broker.invalid:9093",
        "air",
        sasl_plain_options("user", 'made"up'),
    )

    assert topic.stream().dtypes == messages(spark, []).dtypes
    assert_same_rows(topic.stream(), messages(spark, ["{}"]))
    reader_options = mock_options.call_args.kwargs
    assert (reader_options["subscribe"], reader_options["startingOffsets"]) == (
        "air",
        "earliest",
    )
    assert int(reader_options["maxOffsetsPerTrigger"]) > 0
    assert reader_options["kafka.sasl.jaas.config"].endswith(
        'username="user" password="made\\"up";'
    )
    assert "made" not in repr(topic)


def test_kafka_publish_writes_key_and_value_columns(spark):
    mock_df = MagicMock()
    KafkaTopic(spark, "broker.invalid:9093", "air").publish(mock_df)
    mock_df.selectExpr.assert_called_once_with("msg_key AS key", "msg_value AS value")
    mock_options = mock_df.selectExpr.return_value.write.format.return_value.options
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "topic": "air",
    }


def test_concurrent_publishers_lose_no_messages(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                topic.publish,
                [messages(spark, ["{}"] * 50, first_offset=50 * n) for n in range(4)],
            )
        )
    assert_same_rows(topic.read().select("offset_no"), spark.range(200))
