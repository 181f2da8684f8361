"""Load, maintain and query a lakehouse of listening events."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs import all_jobs
from tunelake.layers.raw import start_live_ingest
from tunelake.layers.tables import (
    BRONZE,
    DIM_USERS,
    FACT,
    INGEST_STATUS,
    PROGRESS,
    QUARANTINE,
)
from tunelake.layers.tracks import load_playable_tracks
from tunelake.layers.user_agents import load_user_agents
from tunelake.layers.users import USER_OBSERVATIONS, USER_CHANGE_POINTS
from tunelake.plans.fact_upkeep import rebuild_dates
from tunelake.plans.medallion import (
    RunSettings,
    count_rows,
    import_history,
    publish_layers,
    run_medallion,
)
from tunelake.plans.recovery import back_up, restore, validate_layers
from tunelake.quality.star_audit import count_stale_user_keys
from tunelake.schemas import LISTENS
from tunelake.session import build_session
from tunelake.sources.broker import Broker, FileBroker, KafkaBroker
from tunelake.storage.compaction import compact
from tunelake.storage.lakehouse import Lakehouse

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Tables that accumulate one small file per batch and are not used as streaming sources.
LOG_TABLES = (
    USER_OBSERVATIONS,
    USER_CHANGE_POINTS,
    INGEST_STATUS,
    *PROGRESS.values(),
    *QUARANTINE.values(),
)


def _get_session(arguments: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.local_cores)


def _build_lakehouse(arguments: Arguments) -> Lakehouse:
    return Lakehouse(
        _get_session(arguments), arguments.root, arguments.name, arguments.checkpoints
    )


def _build_broker(arguments: Arguments) -> Broker | None:
    if arguments.kafka:
        return KafkaBroker(arguments.kafka)
    return (
        FileBroker(arguments.messages, expires=arguments.expiring)
        if arguments.messages
        else None
    )


def run(arguments: Arguments) -> None:
    """Run an incremental load through all layers."""
    settings = RunSettings(
        arguments.catalog,
        arguments.state_codes,
        _build_broker(arguments),
        grow_calendar=arguments.grow_calendar,
        clean_song_artists=arguments.clean_song_artists,
    )
    if not arguments.grow_calendar:
        log.warning(
            "listens after %s stay out of the wide view; --grow-calendar adds them",
            settings.calendar.last_day,
        )
    run_medallion(_build_lakehouse(arguments), settings)


def backup(arguments: Arguments) -> None:
    """Back up all streaming checkpoints and record the state of all tables. Use between runs."""
    back_up(_build_lakehouse(arguments), arguments.folder)


def recover(arguments: Arguments) -> None:
    """Restore lost checkpoints from a backup; the next run reprocesses everything since that backup."""
    restore(_build_lakehouse(arguments), arguments.folder)


def verify(arguments: Arguments) -> None:
    """Validate that offsets are unique per Kafka partition in raw and bronze and each user has one current version."""
    validate_layers(_build_lakehouse(arguments))


def follow(arguments: Arguments) -> None:
    """Continuously ingest the four topics into the raw layer until a stream fails or the process is stopped."""
    lake = _build_lakehouse(arguments)
    start_live_ingest(lake, _build_broker(arguments), arguments.every)
    lake.spark.streams.awaitAnyTermination()


def adopt(arguments: Arguments) -> None:
    """Import the raw tables from an export directory into the raw layer."""
    import_history(_build_lakehouse(arguments), arguments.data_dir)


def tracks(arguments: Arguments) -> DataFrame:
    """Rebuild the playable track list from the analysis and listen count files."""
    return load_playable_tracks(
        _build_lakehouse(arguments), arguments.analysis, arguments.listen_counts
    )


def agents(arguments: Arguments) -> DataFrame:
    """Rebuild the user agent table from its CSV file."""
    return load_user_agents(_build_lakehouse(arguments), arguments.file)


def backfill(arguments: Arguments) -> None:
    """Rebuild the fact table for the given dates (default: all with stale user keys). Use after a completed run."""
    lake = _build_lakehouse(arguments)
    stale_dates = count_stale_user_keys(lake.read(FACT), lake.read(DIM_USERS)).filter(
        "outdated_rows + orphaned_rows > 0"
    )
    rebuild_dates(
        lake,
        lake.read(BRONZE[LISTENS]),
        arguments.dates or lake.table(FACT).partitions_of(stale_dates),
    )
    lake.publish(FACT)


def merge_files(arguments: Arguments) -> None:
    """Compact small files in the fact table and, optionally, the log tables."""
    lake = _build_lakehouse(arguments)
    compact(lake.table(FACT))
    lake.publish(FACT)
    for table in map(lake.table, LOG_TABLES if arguments.logs else ()):
        if table.exists():
            compact(table)


def counts(arguments: Arguments) -> DataFrame:
    """Count the rows of every table and of the wide view."""
    lake = _build_lakehouse(arguments)
    publish_layers(lake)
    return count_rows(lake)


def sql(arguments: Arguments) -> DataFrame:
    """Run a query on the published tables, such as tunelake_gold.wide_fact."""
    lake = _build_lakehouse(arguments)
    publish_layers(lake)
    return lake.spark.sql(arguments.query)


def list_jobs(_: Arguments) -> None:
    """List the built-in jobs."""
    for name, function in all_jobs().items():
        print(f"{name:30}{function.__doc__.splitlines()[0]}")


def run_job(arguments: Arguments) -> DataFrame:
    """Run a built-in job on an export directory."""
    return all_jobs()[arguments.job](_get_session(arguments), arguments.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunelake", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the spark-submit master",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if requires_lake:
            subparser.add_argument(
                "--root", required=True, help="folder of the lakehouse"
            )
            subparser.add_argument(
                "--name", default="tunelake", help="prefix of its catalog databases"
            )
            subparser.add_argument(
                "--checkpoints",
                help="folder for the progress of streams; default ROOT/checkpoints",
            )
        return subparser

    def add_broker_args(
        subparser: argparse.ArgumentParser, required: bool
    ) -> argparse.ArgumentParser:
        source_group = subparser.add_mutually_exclusive_group(required=required)
        source_group.add_argument(
            "--kafka", help="bootstrap servers of a Kafka cluster"
        )
        source_group.add_argument(
            "--messages", help="folder or pattern of Parquet files with broker messages"
        )
        subparser.add_argument(
            "--expiring",
            action="store_true",
            help="go on if retention deletes an unread message file",
        )
        return subparser

    run_parser = add_broker_args(add_command("run", run), required=False)
    run_parser.add_argument("--catalog", required=True, help="CSV file of songs")
    run_parser.add_argument(
        "--state-codes", required=True, help="CSV file of state codes and names"
    )
    run_parser.add_argument(
        "--grow-calendar",
        action="store_true",
        help="extend the calendar to the latest listen",
    )
    run_parser.add_argument(
        "--clean-song-artists",
        action="store_true",
        help="match songs of artists with quotes too",
    )
    add_broker_args(add_command("follow", follow), required=True).add_argument(
        "--every", default="5 minutes"
    )
    add_command("import", adopt).add_argument("data_dir")
    tracks_parser = add_command("tracks", tracks)
    tracks_parser.add_argument(
        "--analysis", required=True, help="tab-separated file, gzipped or not"
    )
    tracks_parser.add_argument(
        "--listen-counts", required=True, help="tab-separated file, gzipped or not"
    )
    add_command("agents", agents).add_argument("file")
    add_command("backfill", backfill).add_argument(
        "dates", nargs="*", type=date.fromisoformat
    )
    add_command("backup", backup).add_argument("folder")
    add_command("restore", recover).add_argument("folder")
    add_command("validate", verify)
    add_command("compact", merge_files).add_argument(
        "--logs", action="store_true", help="logs too; stop 'follow' first"
    )
    add_command("counts", counts)
    add_command("sql", sql).add_argument("query")
    add_command("jobs", list_jobs, requires_lake=False)
    job_parser = add_command("job", run_job, requires_lake=False)
    job_parser.add_argument("job", choices=all_jobs(), metavar="job")
    job_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    arguments = build_parser().parse_args(argv)
    result = arguments.handler(arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
