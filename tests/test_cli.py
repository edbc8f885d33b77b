import pytest

from hazeline.cli import main, open_store, open_topic
from hazeline.sources.appended import FolderTable
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.topics import FolderTopic
from hazeline.streaming.conditions import ALERTS_SCHEMA
from tests.builders import call, envelope, messages, observations
from tests.comparing import assert_same_rows


def run(folder, command: str) -> None:
    main([arg.replace("~", str(folder)) for arg in command.split()])


def test_ingest_compact_and_report_from_catalog_to_custom_tables(spark, tmp_path):
    for pm10 in (10.0, 20.0):
        FolderTopic(spark, str(tmp_path / "topic")).publish(
            messages(spark, [envelope(pm10=pm10)])
        )
    (tmp_path / "lookup.csv").write_text(
        "Code,Country,capital,capital_lat,capital_lng\nPL,Polia,Alpha,52.2,21\n"
    )
    spark.sql("CREATE DATABASE served")
    spark.sql(
        "CREATE TABLE served.Worst (Level DOUBLE, Nation VARCHAR(64)) USING parquet"
    )
    report_command = "report catalog://served.air ~/lookup.csv ~/lookup.csv --serve-as countries=Worst:Nation,Level"
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name}"

    run(
        tmp_path,
        "ingest ~/topic catalog://served.air ~/state --trigger catch-up --topic-option maxFilesPerTrigger=1",
    )
    assert len(spark.table("served.air").inputFiles()) == 2
    run(tmp_path, "compact catalog://served.air")
    assert len(spark.table("served.air").inputFiles()) == 1
    run(tmp_path, f"{report_command} catalog://served")
    run(tmp_path, f"{report_command} {jdbc_url} --store-option create=true")
    assert_same_rows(spark.table("served.Worst"), [(15.0, "Polia")])
    assert_same_rows(
        open_store(spark, jdbc_url).read("Worst").select("level", "nation"),
        [(15.0, "Polia")],
    )


def test_options_are_passed_to_connectors(spark):
    topic = open_topic(
        spark, "kafka://broker.invalid:9093/air", [("maxOffsetsPerTrigger", "5")]
    )
    store = open_store(
        spark, "jdbc:derby:memory:unused", [("driver", "org.example.Driver")]
    )
    assert (topic.options, store.properties) == (
        {"maxOffsetsPerTrigger": "5"},
        {"driver": "org.example.Driver"},
    )


@pytest.mark.parametrize(
    ("result", "option", "table"),
    [
        ("countries", "--countries-csv=~/lookup.csv", "out/countries"),
        ("correlations", "", "out/live_correlations"),
        ("grid", "--history=~/history", "out"),
        ("alerts", "--capitals-csv=~/lookup.csv", None),
        ("latest", "", "out"),
    ],
)
def test_live_command_writes_results(spark, tmp_path, result, option, table):
    FolderTopic(spark, str(tmp_path / "topic")).publish(
        messages(spark, [envelope(no2=41.0)])
    )
    observations(spark, [{}]).write.parquet(str(tmp_path / "history"))
    (tmp_path / "lookup.csv").write_text(
        "Code,Country,capital,capital_lat,capital_lng\nPL,Polia,Alpha,52.2,21\n"
    )
    run(
        tmp_path,
        f"live {result} ~/topic ~/out ~/checkpoint --trigger catch-up {option}",
    )
    output_table = (
        OverwriteTable(spark, str(tmp_path / table))
        if table
        else FolderTable(spark, str(tmp_path / "out"), ALERTS_SCHEMA)
    )
    assert output_table.read().count() == (37 if result == "correlations" else 1)


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    assert "The ten countries with the highest mean PM10." in capsys.readouterr().out


def test_credentials_are_read_from_environment(spark, monkeypatch):
    # These are dummy credentials.
    monkeypatch.setenv("HAZELINE_DB_USER", "reader")
    monkeypatch.setenv("HAZELINE_DB_PASSWORD", "made-up")
    monkeypatch.setenv("HAZELINE_KAFKA_USER", "sender")
    monkeypatch.delenv("HAZELINE_KAFKA_PASSWORD", raising=False)
    assert open_store(spark, "jdbc:derby:memory:unused").properties == {
        "user": "reader",
        "password": "made-up",
    }
    with pytest.raises(SystemExit, match="HAZELINE_KAFKA_PASSWORD"):
        open_topic(spark, "kafka://broker.invalid:9093/air")
