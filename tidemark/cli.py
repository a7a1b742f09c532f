"""The command line: ``python -m tidemark <command> <settings file>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import (
    BadSettings,
    ReplicaMismatch,
    NoSuchTable,
    RunFailed,
    SchemaMismatch,
    SyncError,
)
from tidemark.functions.times import Period, parse_time
from tidemark.jobs import maintenance
from tidemark.jobs.adoption import adopt_all
from tidemark.jobs.backfill import MonthlyBackfill
from tidemark.jobs.preview import detect_schema_drift, preview_all
from tidemark.jobs.repair import (
    recover_columns,
    resync_table,
    sweep_table,
    verify_table,
)
from tidemark.jobs.reports import RunReport
from tidemark.jobs.run import sync_all
from tidemark.jobs.table_sync import sync_table
from tidemark.operators.profile import profile_columns
from tidemark.runtime.frames import MAX_SMALL_ROWS, collect_as_frame
from tidemark.settings import Settings, load_settings
from tidemark.sinks import upkeep
from tidemark.sources.extract import extract
from tidemark.sources.watermark_files import (
    read_watermark_files,
    collect_valid_watermarks,
)
from tidemark.spec import Mode

log = logging.getLogger(__name__)


def plan(settings: Settings, mode: Mode) -> None:
    """Show what a run would do with each table."""
    _show_report(
        preview_all(settings.source, settings.specs.values(), settings.targets, mode)
    )


def drift(settings: Settings, accept: bool) -> None:
    """List the source columns that have changed since they were last accepted, and fail if there are any."""
    changes = collect_as_frame(
        detect_schema_drift(
            settings.source, settings.specs.values(), settings.targets, accept
        )
    )
    _show_report(changes.orderBy("table_name", "column_name"))
    if not accept and not changes.isEmpty():
        raise SchemaMismatch("the source's columns have changed")


def run(settings: Settings, mode: Mode, parallel_tables: int) -> None:
    """Sync every table of the source."""
    report = sync_all(
        settings.source,
        settings.specs.values(),
        settings.targets,
        mode,
        parallel_tables=parallel_tables,
    )
    _show_report(report.to_frame(settings.targets.lake.spark).drop("error_text"))
    report.raise_if_failed()


def sync(settings: Settings, table: str, mode: Mode, until: datetime | None) -> None:
    """Sync one table."""
    if table not in settings.source.table_names():
        raise NoSuchTable(f"the source has no table {table}")
    report = sync_table(
        settings.source, settings.spec(table), settings.targets, mode, until=until
    )
    _show_report(
        RunReport([report], {}).to_frame(settings.targets.lake.spark).drop("error_text")
    )


def adopt(settings: Settings, folder: str, file_name: str) -> None:
    """Take the tables over from another job at the watermarks that it has left in a folder."""
    marks = collect_valid_watermarks(
        read_watermark_files(settings.targets.lake.spark, folder, file_name)
    )
    if failed := adopt_all(
        settings.source, settings.specs.values(), settings.targets, marks
    ):
        raise RunFailed(f"the tables {failed} could not be taken over")


def backfill(settings: Settings, table: str, month_column: str, name: str) -> None:
    """Reload a large table month by month, or resume doing so."""
    MonthlyBackfill(
        settings.source, settings.spec(table), settings.targets, month_column, name
    ).run()


def sweep(settings: Settings, table: str) -> None:
    """Carry over the deletes that incremental runs cannot see."""
    sweep_table(settings.source, settings.spec(table), settings.targets)


def resync(
    settings: Settings, table: str, column: str, start: datetime, end: datetime
) -> None:
    """Reload the rows whose column lies from start up to but excluding end."""
    resync_table(
        settings.source,
        settings.spec(table),
        settings.targets,
        Period(column, start, end),
    )


def recover(settings: Settings, table: str) -> None:
    """Fill the table's readable_columns, which earlier loads stored as nulls, without extracting the others."""
    recover_columns(settings.source, settings.spec(table), settings.targets)


def verify(settings: Settings, table: str) -> None:
    """Compare a table's lake and warehouse copies with the source, and fail if one differs."""
    verdicts = collect_as_frame(
        verify_table(settings.source, settings.spec(table), settings.targets)
    )
    _show_report(verdicts)
    if not verdicts.filter("NOT is_match").isEmpty():
        raise ReplicaMismatch(f"a copy of {table} differs from the source")


def profile(settings: Settings, table: str) -> None:
    """Count the nulls, distinct values and text widths of each column of a table, as it would be extracted."""
    _show_report(
        profile_columns(extract(settings.source, settings.spec(table))).drop(
            "lost_rows"
        )
    )


def history(settings: Settings, table: str) -> None:
    """List the versions of a lake table."""
    for version in settings.targets.lake.table(table).history():
        print(
            f"{version.number}\t{version.operation}\t{version.rows} rows\t{len(version.parts)} parts"
        )


def restore(settings: Settings, table: str, version: int) -> None:
    """Take a table's lake copy, warehouse copy and watermark back to an earlier version."""
    maintenance.restore(settings.targets, settings.spec(table), version)


def compact(
    settings: Settings,
    table: str,
    everything: bool,
    cluster_by: list[str] | None,
    max_superseded_share: float,
) -> None:
    """Join a lake table's small files and drop its superseded rows, by default clustered by its business keys."""
    stored = settings.targets.lake.table(table)
    with stored.draft(stored.version()) as draft:
        upkeep.compact(
            draft,
            cluster_by or settings.spec(table).business_keys,
            everything,
            max_superseded_share,
        )


def expire(settings: Settings, table: str, keep_versions: int) -> None:
    """Give up all but the latest versions of a lake table, and list the paths that may now be deleted."""
    for path in upkeep.expire_versions(
        settings.targets.lake.table(table), keep_versions
    ).left:
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Keep lake and warehouse in step with a database."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., None], **positionals: Callable[[str], object]
    ) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        arguments.add_argument("settings", help="the settings file, in TOML")
        for name, parse in positionals.items():
            arguments.add_argument(name, type=parse)
        return arguments

    def with_mode(arguments: argparse.ArgumentParser) -> argparse.ArgumentParser:
        arguments.add_argument(
            "--mode", type=Mode, choices=list(Mode), default=Mode.INCREMENTAL
        )
        return arguments

    with_mode(add(plan))
    add(drift).add_argument(
        "--accept", action="store_true", help="compare with today's columns from now on"
    )
    with_mode(add(run)).add_argument(
        "--parallel-tables", type=int, default=8, help="tables to work on at once"
    )
    with_mode(add(sync, table=str)).add_argument(
        "--until", type=parse_time, help="leave later changes to a later run"
    )
    add(adopt, folder=str).add_argument(
        "--file-name", default="{table}.txt", help="name of a table's watermark file"
    )
    add(backfill, table=str, month_column=str).add_argument(
        "--name", default="initial", help="a new name starts anew"
    )
    add(sweep, table=str)
    add(resync, table=str, column=str, start=parse_time, end=parse_time)
    add(recover, table=str)
    add(verify, table=str)
    add(profile, table=str)
    add(history, table=str)
    add(restore, table=str, version=int)
    compaction = add(compact, table=str)
    compaction.add_argument(
        "--everything", action="store_true", help="rewrite the large files too"
    )
    compaction.add_argument(
        "--cluster-by",
        nargs="+",
        metavar="COLUMN",
        help="an id or time that grows with new rows",
    )
    compaction.add_argument(
        "--max-superseded-share",
        type=float,
        default=0.0,
        help="spare files with no more than it",
    )
    add(expire, table=str, keep_versions=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if it failed for any table, and 2 if arguments or settings are wrong."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tidemark").getOrCreate()
    command = arguments.pop("command")
    path = arguments.pop("settings")
    try:
        command(load_settings(spark, path), **arguments)
    except BadSettings as error:
        log.error("%s", error)
        return 2
    except SyncError as error:
        log.error("%s", error)
        return 1
    return 0


def _show_report(report: DataFrame) -> None:
    report.show(MAX_SMALL_ROWS, truncate=False)
