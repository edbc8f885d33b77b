"""Run the air-quality jobs.

A TOPIC is a folder or kafka://HOST:PORT/NAME. A TABLE is a folder, catalog://NAME or delta://NAME. A STORE is a
folder, catalog://DATABASE or a JDBC URL. Secrets come from the environment: HAZELINE_API_KEY, HAZELINE_KAFKA_USER,
HAZELINE_KAFKA_PASSWORD, HAZELINE_DB_USER and HAZELINE_DB_PASSWORD.
"""

import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import SparkSession

from hazeline.catalogue import get_builtin_queries
from hazeline.functions.geo import EUROPE, Box
from hazeline.plans.collector import (
    collect,
    collect_sweep,
    choose_random_step,
    find_unfinished_sweeps,
)
from hazeline.plans.collector_log import CollectorLog
from hazeline.plans.loads import backfill
from hazeline.plans.maintenance import TARGET_FILE_BYTES, compact, compact_in_place
from hazeline.plans.provider_status import compute_hourly_health
from hazeline.plans.publishing import publish_reports
from hazeline.plans.sweep_status import backlog, get_latest_sweeps
from hazeline.session import build_session, build_stream_session
from hazeline.sources.appended import AppendTable, CatalogTable, DeltaTable, FolderTable
from hazeline.sources.lookups import read_capitals, read_country_codes
from hazeline.sources.providers import (
    HttpProvider,
    RecordedProvider,
    load_recorded_provider,
)
from hazeline.sources.report_stores import (
    CatalogStore,
    FolderStore,
    JdbcStore,
    RenamingStore,
    ReportStore,
    ServedTable,
)
from hazeline.sources.topics import FolderTopic, KafkaTopic, Topic, sasl_plain_options
from hazeline.streaming import conditions, ingest, live_reports, windows
from hazeline.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_TRIGGER,
    await_all_queries,
)

_STREAMING_JOBS = {
    "hourly": windows.start_hourly_means,
    "sliding": windows.start_sliding_windows,
    "sessions": windows.start_feed_activity,
    "latest": conditions.start_latest_conditions,
}
_STREAMING_INPUT_FLAGS = {
    "countries": "--countries-csv",
    "grid": "--history",
    "alerts": "--capitals-csv",
}
_ENDPOINTS = ("pollution", "weather")
_TRIGGER_HELP = f"an interval, or {CATCH_UP_TRIGGER} to stop when idle"


def _get_secret(name: str) -> str:
    if name not in os.environ:
        raise SystemExit(f"Set the environment variable {name}.")
    return os.environ[name]


def _get_credentials(service: str) -> tuple[str, str] | None:
    user = os.environ.get(f"HAZELINE_{service}_USER")
    return (user, _get_secret(f"HAZELINE_{service}_PASSWORD")) if user else None


def open_topic(
    spark: SparkSession, address: str, options: Iterable[tuple[str, str]] = ()
) -> Topic:
    """The topic at a folder path or a kafka:// address, with options for its connector."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, dict(options))
    servers, _, name = address.removeprefix("kafka://").partition("/")
    login = _get_credentials("KAFKA")
    return KafkaTopic(
        spark,
        servers,
        name,
        (sasl_plain_options(*login) if login else {}) | dict(options),
    )


def open_table(spark: SparkSession, address: str, create: bool = False) -> AppendTable:
    """The observations table at a folder path, a catalog:// or a delta:// address."""
    if address.startswith("catalog://"):
        return CatalogTable(spark, address.removeprefix("catalog://"), create)
    if address.startswith("delta://"):
        return DeltaTable(spark, address.removeprefix("delta://"))
    return FolderTable(spark, address)


def open_store(
    spark: SparkSession,
    address: str,
    options: Iterable[tuple[str, str]] = (),
    too_long: str | None = None,
) -> ReportStore:
    """The report store at a folder path, a catalog:// address or a JDBC URL, with options for its connector."""
    if address.startswith("jdbc:"):
        return JdbcStore(
            spark,
            address,
            dict(zip(("user", "password"), _get_credentials("DB") or ()))
            | dict(options),
        )
    if address.startswith("catalog://"):
        side_output = FolderStore(spark, too_long) if too_long else None
        return CatalogStore(
            spark, address.removeprefix("catalog://"), side_output, dict(options)
        )
    return FolderStore(spark, address)


def _open_serving_store(
    spark: SparkSession, address: str, args: Namespace
) -> ReportStore:
    tables = {}
    for report, layout in args.serve_as:
        name, _, columns = layout.partition(":")
        tables[report] = ServedTable(name, columns.split(",") if columns else ())
    return RenamingStore(
        open_store(spark, address, args.store_option, args.too_long), tables
    )


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Run one sweep, or resume the unfinished ones, and publish the messages."""
    if args.replay:
        provider = load_recorded_provider(spark, args.replay, *_ENDPOINTS)
    elif args.replay_log:
        provider = RecordedProvider(
            {
                name: CollectorLog(spark, args.replay_log).calls(name)
                for name in _ENDPOINTS
            }
        )
    else:
        provider = HttpProvider(
            args.url,
            _get_secret("HAZELINE_API_KEY"),
            args.calls_per_second,
            args.workers,
        )
    target = open_topic(spark, args.topic, args.topic_option)
    log = CollectorLog(spark, args.log)
    box = Box(*args.box)
    if args.resume:
        collect(find_unfinished_sweeps(log, box), provider, target, log, box)
    else:
        sweep_id = (
            time.time_ns() // 1_000_000 if args.sweep_id is None else args.sweep_id
        )
        step = choose_random_step(sweep_id) if args.step is None else args.step
        collect_sweep(spark, box, step, provider, target, log, sweep_id)


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the latest sweeps of a collector log, the provider's health, or the points without a message."""
    log = CollectorLog(spark, args.log)
    if args.show == "health":
        status = compute_hourly_health(
            {name: log.calls(name) for name in _ENDPOINTS}
        ).orderBy("hour_start", ascending=False)
    elif args.show == "backlog":
        owed = backlog(log.planned(), log.points(), Box(*args.box))
        status = (
            owed.groupBy("sweep_id", "reason")
            .count()
            .orderBy("sweep_id", ascending=False)
        )
    else:
        status = get_latest_sweeps(log.sweeps())
    status.show(truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into an observations table."""
    session = build_stream_session(spark, args.state_partitions, large_state=True)
    topic = open_topic(session, args.topic, args.topic_option)
    table = open_table(spark, args.table, create=True)
    if args.quarantine:
        quarantine = FolderTable(spark, args.quarantine, ingest.QUARANTINE_SCHEMA)
        await_all_queries(
            ingest.start_ingest_with_quarantine(
                topic, table, quarantine, args.checkpoint, args.trigger
            )
        )
    elif args.deduplicate:
        await_all_queries(
            ingest.start_deduplicated_ingest(
                topic, table, args.checkpoint, args.trigger, args.memory
            )
        )
    else:
        await_all_queries(
            ingest.start_ingest(topic, table, args.checkpoint, args.trigger)
        )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current from a topic."""
    session = build_stream_session(
        spark, args.state_partitions, large_state=args.result in _STREAMING_JOBS
    )
    topic = open_topic(session, args.topic, args.topic_option)
    running = (args.checkpoint, args.trigger)
    if args.result == "countries":
        codes = read_country_codes(spark, args.countries_csv)
        query = live_reports.start_country_ranking(
            topic, codes, _open_serving_store(spark, args.target, args), *running
        )
    elif args.result == "correlations":
        query = live_reports.start_correlations(
            topic, _open_serving_store(spark, args.target, args), *running
        )
    elif args.result == "grid":
        grid = live_reports.LiveGrid(spark, args.target)
        grid.start_from(open_table(spark, args.history).read())
        query = grid.start_updates(topic, *running)
    elif args.result == "alerts":
        alerts = FolderTable(spark, args.target, conditions.ALERTS_SCHEMA)
        query = conditions.start_capital_alerts(
            topic, read_capitals(spark, args.capitals_csv), alerts, *running
        )
    else:
        query = _STREAMING_JOBS[args.result](topic, args.target, *running)
    await_all_queries(query)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Compute the four reports and replace the served ones."""
    lookups = read_country_codes(spark, args.countries_csv), read_capitals(
        spark, args.capitals_csv
    )
    publish_reports(
        open_table(spark, args.table).read(),
        *lookups,
        _open_serving_store(spark, args.store, args),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay a range of days from a topic into daily folders."""
    backfill(
        open_topic(spark, args.topic, args.topic_option),
        args.target,
        args.first,
        args.last,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Replace the small files of an observations table by few files per day, while no stream appends to it."""
    table = open_table(spark, args.table)
    if args.target:
        compact(table.read(), args.target, args.file_bytes)
    elif isinstance(table, FolderTable):
        compact_in_place(table, args.file_bytes)
    else:
        raise SystemExit("Compact a Delta table with its own OPTIMIZE command.")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = get_builtin_queries()[args.name].run(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_key_value_option(
    parser: ArgumentParser, flag: str, meaning: str, form: str = "NAME=VALUE"
) -> None:
    parser.add_argument(
        flag, type=_assignment, action="append", default=[], metavar=form, help=meaning
    )


def _add_store_options(parser: ArgumentParser) -> None:
    _add_key_value_option(
        parser, "--store-option", "an option for the store's connector, such as driver"
    )
    _add_key_value_option(
        parser,
        "--serve-as",
        "the table, and its columns, that a report goes to",
        "REPORT=TABLE[:A,B]",
    )
    parser.add_argument(
        "--too-long",
        metavar="FOLDER",
        help="keep rows that a catalog table cannot hold here",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER, help=_TRIGGER_HELP)
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first run; by default one per core",
    )


def _add_positional_args(parser: ArgumentParser, *names: str) -> ArgumentParser:
    for name in names:
        parser.add_argument(name, metavar=name.upper())
    if "topic" in names:
        _add_key_value_option(
            parser,
            "--topic-option",
            "an option for the topic's connector, such as maxOffsetsPerTrigger",
        )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hazeline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        job: Callable[[SparkSession, Namespace], None], *positional: str
    ) -> ArgumentParser:
        arguments = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        arguments.set_defaults(job=job)
        return _add_positional_args(arguments, *positional)

    options = command(_collect, "topic", "log")
    provider = options.add_mutually_exclusive_group(required=True)
    provider.add_argument("--url", help="the provider's base URL")
    provider.add_argument(
        "--replay",
        metavar="DATA_DIR",
        help="answer from the call tables in this folder",
    )
    provider.add_argument(
        "--replay-log",
        metavar="LOG",
        help="answer from the calls in another collector log",
    )
    box = {
        "nargs": 4,
        "type": float,
        "default": astuple(EUROPE),
        "metavar": ("S", "N", "W", "E"),
    }
    options.add_argument("--box", **box)
    options.add_argument(
        "--resume",
        action="store_true",
        help="finish the log's stopped sweeps, while no other runs",
    )
    options.add_argument(
        "--step",
        type=float,
        help="degrees between points; by default drawn anew for each sweep",
    )
    options.add_argument(
        "--sweep-id", type=int, help="by default the current time in milliseconds"
    )
    options.add_argument(
        "--calls-per-second", type=float, default=HttpProvider.calls_per_second
    )
    options.add_argument("--workers", type=int, default=HttpProvider.workers)

    options = command(_status, "log")
    options.add_argument(
        "--show", choices=["sweeps", "health", "backlog"], default="sweeps"
    )
    options.add_argument("--box", **box)

    options = command(_ingest, "topic", "table", "checkpoint")
    _add_stream_options(options)
    variant = options.add_mutually_exclusive_group()
    variant.add_argument(
        "--quarantine", metavar="FOLDER", help="keep the messages without readings here"
    )
    variant.add_argument(
        "--deduplicate",
        action="store_true",
        help="drop messages that were delivered before",
    )
    options.add_argument(
        "--memory",
        metavar="INTERVAL",
        help="how long --deduplicate remembers; by default for good",
    )

    results = command(_live).add_subparsers(dest="result", required=True)
    for result in (*_STREAMING_INPUT_FLAGS, "correlations", *_STREAMING_JOBS):
        options = _add_positional_args(
            results.add_parser(result), "topic", "target", "checkpoint"
        )
        _add_stream_options(options)
        if result in ("countries", "correlations"):
            _add_store_options(options)
        if result in _STREAMING_INPUT_FLAGS:
            options.add_argument(
                _STREAMING_INPUT_FLAGS[result], metavar="PATH", required=True
            )

    _add_store_options(
        command(_report, "table", "countries_csv", "capitals_csv", "store")
    )

    options = command(_backfill, "topic", "target")
    options.add_argument("--first", type=date.fromisoformat, metavar="DAY")
    options.add_argument("--last", type=date.fromisoformat, metavar="DAY")

    options = command(_compact, "table")
    options.add_argument(
        "target",
        metavar="TARGET",
        nargs="?",
        help="write a compacted copy here instead",
    )
    options.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    options = command(_query)
    options.add_argument("name", metavar="NAME", choices=list(get_builtin_queries()))
    options.add_argument("data_dir", metavar="DATA_DIR")
    options.add_argument(
        "--out",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the command line names."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:32}{query.purpose}")
    else:
        args.job(build_session(), args)
