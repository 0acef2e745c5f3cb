"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.models.power_model import PowerModel
from gustline.operators.readings import preview
from gustline.plans import (
    compaction,
    curation,
    history,
    hourly,
    labelling,
    publishing,
    training,
)
from gustline.queries.catalog import all_queries
from gustline.session import FORMAT_SETTINGS, build_session
from gustline.sources.csv_files import read_csv
from gustline.sources.fleet import LOGGER_FILE_SCHEMA
from gustline.sources.running_hours import read_current_rows, running_hourly_table
from gustline.sources.tables import Table
from gustline.sources.topics import open_topic
from gustline.streaming import aggregates, alerts, ingest, learning, reprocessing
from gustline.streaming.runs import StreamRun

CommandResult = DataFrame | StreamingQuery | None


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Each name in ``arguments`` is either a key of ``_ARGUMENTS`` or a table path argument."""

    name: str
    summary: str
    arguments: str
    run: Callable[[SparkSession, argparse.Namespace], CommandResult]


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


_ARGUMENTS = {
    "csv": {"help": "a headered CSV file, or a folder of them"},
    "topic": {"help": "a folder, or kafka://host:port/name"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "folder": {"help": "the folder for the checkpoint and the tables"},
    "day": {"type": date.fromisoformat, "help": "as YYYY-MM-DD"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "see: gustline queries",
    },
    "data_dir": {"help": "the folder that holds the fleet's tables"},
    "--sender": {
        "type": int,
        "help": "the turbine of an export without a turbine_id column",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "--by-load-day": {
        "action": "store_true",
        "help": "lay a new table out in a folder per create_date",
    },
    "--rows": {"type": int, "default": 20},
    "--before": {
        "type": datetime.fromisoformat,
        "help": "take only the loads stored before this time",
    },
    "--lookback": {
        "type": lambda days: timedelta(float(days)),
        "help": "check only this many days for late loads",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "take only the messages published from this time on",
    },
    "--model": {"help": "the folder of the saved model"},
    "--output": {"help": "create this table instead of printing the rows"},
}
_TOPIC_OPTIONS = {
    "--topic-option": {
        "type": _parse_option,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an option for the topic's connector, such as startingOffsets or a credential; may be repeated",
    },
}
_STREAM_OPTIONS = {
    "--drain": {
        "action": "store_true",
        "help": "end once everything that has arrived is stored",
    },
    "--interval": {
        "default": StreamRun.interval,
        "help": "the time between micro-batches, such as '1 minute'",
    },
    "--batch-limit": {
        "type": int,
        "help": "the most messages (Kafka) or files (folder) per micro-batch",
    },
}


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model, metrics = training.train_power_model(spark, args.hourly)
    if args.model:
        model.save(args.model)
    return metrics


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = PowerModel.load(args.model) if args.model else None
    return training.predict_day(spark, args.hourly, args.day, model).orderBy("hour")


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stores = training.ChainStores.under(args.folder, args.topic, args.table_format)
    return training.csv_to_predictions(
        spark, args.csv, stores, args.day, args.multiline
    ).orderBy("hour")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    result = all_queries()[args.name](spark, args.data_dir)
    return (
        Table(args.output, args.table_format).create(result) if args.output else result
    )


COMMANDS = (
    Command(
        "publish",
        "publish every row of a CSV export as a JSON message",
        "csv topic --sender --multiline",
        lambda spark, args: publishing.publish_csv(
            spark, args.csv, args.topic, args.sender, args.multiline
        ),
    ),
    Command(
        "replay",
        "print every message of a topic",
        "topic",
        lambda spark, args: publishing.replay_text(spark, args.topic),
    ),
    Command(
        "ingest",
        "stream a topic into a readings table",
        "topic table checkpoint --by-load-day",
        lambda spark, args: ingest.start_ingest(
            spark, args.topic, args.table, args.stream, by_load_day=args.by_load_day
        ),
    ),
    Command(
        "preview",
        "print a few rows of a table",
        "table --rows",
        lambda spark, args: preview(read_current_rows(spark, args.table), args.rows),
    ),
    Command(
        "refresh-hourly",
        "replace the fleet's hourly table",
        "source target",
        lambda spark, args: hourly.refresh_hourly(spark, args.source, args.target),
    ),
    Command(
        "label",
        "create the table of banded, labelled signals",
        "source target",
        lambda spark, args: labelling.write_labelled_signals(
            spark, args.source, args.target
        ),
    ),
    Command(
        "train", "train the power model and print its errors", "hourly --model", _train
    ),
    Command(
        "predict",
        "print actual and predicted power for one day",
        "hourly day --model",
        _predict,
    ),
    Command(
        "chain",
        "publish, ingest, refresh, train and predict",
        "csv topic folder day --multiline",
        _run_pipeline,
    ),
    Command(
        "refresh-turbine-hourly",
        "replace the per-turbine hourly table",
        "source target",
        lambda spark, args: hourly.refresh_turbine_hourly(
            spark, args.source, args.target
        ),
    ),
    Command(
        "refresh-incrementally",
        "add newly stored readings to a per-turbine hourly table",
        "source target --before --lookback",
        lambda spark, args: hourly.refresh_incrementally(
            spark, args.source, args.target, args.before, args.lookback
        ),
    ),
    Command(
        "compact-hourly",
        "move the deferred changes of a running hourly table into its partitions",
        "table",
        lambda spark, args: running_hourly_table(spark, args.table).compact(),
    ),
    Command(
        "hourly-history",
        "replace the table of every daily version of each turbine-hour",
        "source target",
        lambda spark, args: history.write_hourly_history(
            spark, args.source, args.target
        ),
    ),
    Command(
        "hourly-as-of",
        "print the per-turbine hourly table as it stood at the end of a day",
        "history day",
        lambda spark, args: history.read_hourly_as_of(spark, args.history, args.day),
    ),
    Command(
        "rename",
        "copy a table under the column names of a mapping",
        "source mappings target",
        lambda spark, args: labelling.write_renamed(
            spark, args.source, args.mappings, args.target
        ),
    ),
    Command(
        "load-files",
        "load logger files into a typed table",
        "files mappings target",
        lambda spark, args: publishing.load_logger_files(
            spark, args.files, args.mappings, args.target
        ),
    ),
    Command(
        "store-typed",
        "store the readings as numbers, in a folder per day",
        "source target",
        lambda spark, args: curation.write_typed(spark, args.source, args.target),
    ),
    Command(
        "rewrite-day",
        "rebuild one day of a typed table",
        "source target day",
        lambda spark, args: curation.rewrite_typed_day(
            spark, args.source, args.target, args.day
        ),
    ),
    Command(
        "deduplicate",
        "keep the last stored version of each reading",
        "source target set_aside",
        lambda spark, args: curation.deduplicate(
            spark, args.source, args.target, args.set_aside
        ),
    ),
    Command(
        "upsert-readings",
        "merge stored readings into the table of current readings",
        "source target",
        lambda spark, args: curation.upsert_readings(
            args.source.read(spark), args.target
        ),
    ),
    Command(
        "upsert-messages",
        "merge a topic into the table of current readings",
        "topic target",
        lambda spark, args: curation.upsert_messages(
            args.topic.replay(spark), args.target
        ),
    ),
    Command(
        "compact-current",
        "move the deferred changes of the table of current readings into its partitions",
        "table",
        lambda spark, args: curation.current_readings_table(
            spark, args.table
        ).compact(),
    ),
    Command(
        "compact",
        "merge the small files of a partitioned table",
        "table",
        lambda spark, args: compaction.compact(spark, args.table),
    ),
    Command(
        "stream-decoded",
        "store every message as numbers, in a table that reprocess can repair",
        "topic table checkpoint",
        lambda spark, args: reprocessing.start_decoded_ingest(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "reprocess",
        "read a topic again and repair the rows of stream-decoded",
        "topic table --since",
        lambda spark, args: reprocessing.reprocess(
            spark, args.topic, args.table, args.since
        ),
    ),
    Command(
        "backfill",
        "append what an export has and a readings table lacks",
        "csv target --sender --multiline",
        lambda spark, args: curation.backfill(
            read_csv(spark, args.csv, args.multiline), args.target, args.sender
        ),
    ),
    Command(
        "stream-files",
        "publish the lines of arriving logger files",
        "files topic checkpoint",
        lambda spark, args: ingest.start_file_publisher(
            args.files.read_stream(spark, LOGGER_FILE_SCHEMA), args.topic, args.stream
        ),
    ),
    Command(
        "stream-validated",
        "ingest sound messages and quarantine the rest",
        "topic table quarantine checkpoint",
        lambda spark, args: ingest.start_validated_ingest(
            spark, args.topic, args.table, args.quarantine, args.stream
        ),
    ),
    Command(
        "stream-distinct",
        "ingest each different reading once",
        "topic table checkpoint",
        lambda spark, args: ingest.start_deduplicating_ingest(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "stream-hourly",
        "keep the per-turbine hourly table current",
        "topic table checkpoint",
        lambda spark, args: aggregates.start_hourly_status(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "stream-daily",
        "keep the daily counts current",
        "topic table checkpoint",
        lambda spark, args: aggregates.start_daily_counts(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "stream-latest",
        "keep each turbine's most recent reading",
        "topic table checkpoint",
        lambda spark, args: aggregates.start_latest_state(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "stream-sites",
        "track each site's power over a sliding hour",
        "topic turbines table late_counts checkpoint",
        lambda spark, args: aggregates.start_site_output(
            spark, args.topic, args.turbines, args.table, args.late_counts, args.stream
        ),
    ),
    Command(
        "stream-underperformance",
        "alert on turbines that give under half their curve",
        "topic table checkpoint",
        lambda spark, args: alerts.start_underperformance_alerts(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "stream-silence",
        "alert on turbines that have gone quiet",
        "topic table checkpoint",
        lambda spark, args: alerts.start_silence_alerts(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "stream-scores",
        "predict the power of every message",
        "topic readings model table checkpoint",
        lambda spark, args: learning.start_scoring(
            spark, args.topic, args.readings, args.model, args.table, args.stream
        ),
    ),
    Command(
        "stream-models",
        "keep each turbine's power model current",
        "topic table checkpoint",
        lambda spark, args: learning.start_model_updates(
            spark, args.topic, args.table, args.stream
        ),
    ),
    Command(
        "query",
        "run a ready-made query on a fleet's tables",
        "name data_dir --output",
        _query,
    ),
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gustline", description="Jobs on wind-turbine telemetry."
    )
    parser.add_argument(
        "--table-format",
        default="parquet",
        help="the Spark data source of tables, such as delta",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(command=command, batch_limit=None)
        arguments = {
            name: _ARGUMENTS.get(name, {"help": "a table"})
            for name in command.arguments.split()
        }
        if "topic" in arguments:
            arguments.update(_TOPIC_OPTIONS)
        if "checkpoint" in arguments:
            arguments.update(_STREAM_OPTIONS)
        for name, settings in arguments.items():
            subparser.add_argument(name, **settings)
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        command=None
    )
    return parser


def _resolve_storage_args(args: argparse.Namespace) -> None:
    """Resolve path arguments in place to ``Table``, topic and ``StreamRun`` objects."""
    for name in args.command.arguments.split():
        if name not in _ARGUMENTS:
            setattr(args, name, Table(getattr(args, name), args.table_format))
    if "topic" in args:
        args.topic = open_topic(args.topic, args.batch_limit, dict(args.topic_option))
    if "checkpoint" in args:
        args.stream = StreamRun(
            args.checkpoint, until_stopped=not args.drain, interval=args.interval
        )


def print_rows(df: DataFrame) -> None:
    """Print all rows as untruncated JSON lines, fetching one partition at a time."""
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming query or print the rows it returns."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    _resolve_storage_args(args)
    settings = FORMAT_SETTINGS.get(args.table_format)
    spark = SparkSession.getActiveSession() or build_session(
        f"gustline {args.command.name}", settings=settings
    )
    result = args.command.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print_rows(result)
