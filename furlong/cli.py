"""Run Furlong's jobs against a data lake.

Jobs read raw tables from the lake, so they see changes made by earlier jobs, and fall back to
--source for missing tables. Only pull, weekly and stream prefer --source. Each job writes to the
lake and prints a JSON report. The exit status is 1 if the job was rejected or failed.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from furlong.functions.racing import RUN_KEY
from furlong.jobs import (
    base_table,
    clean,
    current_form,
    export,
    incremental,
    monthly,
    patterns,
    positions,
    pull,
    push,
    rating_sync,
    ratings,
    rebuild,
    registry,
    repair,
    restore,
    upsert,
    versions,
    weekly,
)
from furlong.jobs.runlog import read_run_log
from furlong.jobs.stages import StageReport
from furlong.operators.profile import compare_tables
from furlong.plans.leakage import LeakageError
from furlong.reports.inventory import preview, compute_table_sizes
from furlong.session import build_session
from furlong.sources.files import AlreadyRunningError
from furlong.sources.jdbc import Database
from furlong.sources.schemas import SCHEMAS
from furlong.sources.store import MissingTableError, TableStore
from furlong.sources.tables import FolderTables, LakeTables, RacingTables
from furlong.streaming.feed import TriggerConfig
from furlong.streaming.form import start_live_form
from furlong.streaming.ingest import start_ingest
from furlong.streaming.matching import start_matching
from furlong.streaming.ratings import start_live_ratings

JDBC_URL_VARIABLE = "FURLONG_JDBC_URL"
LOG_ENTRIES_SHOWN = 30

JobReport = dict[str, Any]

# Jobs that only need the raw tables and the lake as arguments.
SIMPLE_JOBS = {
    "repair": repair.repair_sources,
    "rebuild-base": base_table.rebuild_base,
    "remove-leaks": clean.remove_leaks,
    "register-horses": registry.register_missing_horses,
    "backfill-positions": positions.backfill_results,
    "sync-positions": positions.sync_positions,
    "refresh-patterns": patterns.refresh_patterns,
    "attach-patterns": patterns.attach_patterns,
    "refresh-features": incremental.refresh_features,
}
VERSION_COMMANDS = {
    "swap": versions.swap_in,
    "rollback": versions.roll_back,
    "cleanup": versions.clean_up,
}
STREAMS = {
    "ingest": start_ingest,
    "form": start_live_form,
    "ratings": start_live_ratings,
    "matching": start_matching,
}


@dataclass
class CommandContext:
    """A command's parsed arguments and the tables they refer to."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def lake(self) -> TableStore:
        """The store that the job writes to."""
        return TableStore(self.spark, self.options.lake)

    @cached_property
    def source(self) -> FolderTables | None:
        """The raw tables in the --source folder, or None if the option is not set."""
        return (
            FolderTables(self.spark, self.options.source)
            if self.options.source
            else None
        )

    @cached_property
    def tables(self) -> RacingTables:
        """The raw tables that the job reads."""
        return LakeTables(self.lake, self.source)

    @cached_property
    def database(self) -> Database:
        """The database configured by the JDBC URL environment variable."""
        if JDBC_URL_VARIABLE not in os.environ:
            raise SystemExit(f"this command needs a database; set {JDBC_URL_VARIABLE}")
        return Database(self.spark, os.environ[JDBC_URL_VARIABLE])

    @property
    def read_source(self) -> Callable[[str], DataFrame]:
        """The reader for external tables: --source if set, otherwise the database."""
        return self.source.as_stored if self.source else self.database.read


def run_pull(call: CommandContext) -> JobReport:
    """Copy tables into the lake from --source if set, otherwise from the database."""
    table_names = call.options.tables
    convert_numbers = not call.options.keep_types
    results = pull.pull(call.read_source, call.lake, table_names, convert_numbers)
    failed = any(result.error for result in results.values())
    return _status_report(not failed) | {
        name: asdict(result) for name, result in results.items()
    }


def run_rebuild(call: CommandContext) -> JobReport:
    """Rebuild the wide training table without replacing the live one."""
    return rebuild.rebuild(call.tables, call.lake, call.options.resume)


def run_compare(call: CommandContext) -> JobReport:
    """Show how the rebuilt training table differs from the live one."""
    live_df = call.lake.read(versions.LIVE)
    rebuilt_df = call.lake.read(versions.REBUILT)
    return {"columns": _collect_records(compare_tables(live_df, rebuilt_df, RUN_KEY))}


def run_shadow(call: CommandContext) -> JobReport:
    """Rebuild the live table and its features in a shadow table, then swap it in if valid."""
    return versions.shadow_rebuild(call.tables, call.lake, call.options.row_floor)


def run_merge(call: CommandContext) -> JobReport:
    """Upsert results into the live table in place and recompute its features."""
    return upsert.merge_results(call.tables, call.lake, call.options.add_features)


def run_push(call: CommandContext) -> JobReport:
    """Overwrite the serving table with the rows of the live training table."""
    return push.push(
        call.lake.read(versions.LIVE), TableStore(call.spark, call.options.serving)
    )


def run_weekly(call: CommandContext) -> JobReport:
    """Run the weekly pipeline: pull, rebuild, validate, swap and push."""
    serving_store = TableStore(call.spark, call.options.serving)
    return _stage_report(
        weekly.refresh_everything(call.read_source, call.lake, serving_store)
    )


def run_monthly(call: CommandContext) -> JobReport:
    """Run the monthly pipeline: repair, rebuild, backfill, form, ratings and horse registration."""
    return _stage_report(monthly.overhaul(call.tables, call.lake, call.options.as_of))


def run_rating_sync(call: CommandContext) -> JobReport:
    """Replace source ratings with in-house ratings in form data and a rebuilt training table."""
    return rating_sync.sync_ratings(call.tables, call.lake, call.options.as_of)


def run_export(call: CommandContext) -> JobReport:
    """Export a lake table to CSV for bulk loading."""
    return export.export_csv(
        call.lake.read(call.options.table), call.lake, call.options.table
    )


def run_load(call: CommandContext) -> JobReport:
    """Load a lake table into a new database table."""
    call.database.load(call.lake.read(call.options.table), call.options.into)
    return _status_report(True)


def run_form(call: CommandContext) -> JobReport:
    """Refresh the current-form tables used for predictions."""
    as_of = call.options.as_of
    table_names = call.options.tables
    steps = current_form.refresh_form(call.tables, call.lake, as_of, table_names)
    return {name: asdict(step) for name, step in steps.items()}


def run_ratings(call: CommandContext) -> JobReport:
    """Rebuild the in-house ratings, in one pass or year by year."""
    if call.options.by_year or call.options.resume:
        year = date.today().year
        resume = call.options.resume
        return {
            "records": ratings.rebuild_ratings_by_year(
                call.tables, call.lake, year, resume
            )
        }
    return ratings.rebuild_ratings(call.tables, call.lake)


def run_stream(call: CommandContext) -> JobReport:
    """Stream new files from --source to keep lake tables up to date."""
    if not call.source:
        raise SystemExit("a stream needs --source")
    start_stream = STREAMS[call.options.stream]
    start_stream(
        call.source, call.lake, TriggerConfig(call.options.every)
    ).awaitTermination()
    return _status_report(True)


def run_status(call: CommandContext) -> JobReport:
    """Show the lake's table sizes, latest run log entries and unreferenced folders."""
    names = call.lake.names()
    log_df = read_run_log(call.lake).orderBy(desc("logged_at")).limit(LOG_ENTRIES_SHOWN)
    return {
        "tables": (
            _collect_records(compute_table_sizes(LakeTables(call.lake), names))
            if names
            else []
        ),
        "latest_steps": _collect_records(log_df),
        "unreferenced_folders": call.lake.unreferenced(),
    }


def run_preview(call: CommandContext) -> JobReport:
    """Show the first rows of a lake table."""
    return {"rows": _collect_records(preview(call.lake.read(call.options.table)))}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="furlong", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> Callable:
        summary = (doc_source or handler).__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--lake", required=True, help="folder of the lake")
        subparser.add_argument(
            "--source", help="folder that holds the raw <table>.parquet"
        )
        subparser.set_defaults(name=name, run=handler)
        return subparser.add_argument

    add_arg = add_command("pull", run_pull)
    add_arg(
        "--tables",
        nargs="+",
        choices=SCHEMAS,
        default=list(SCHEMAS),
        help="default: all",
    )
    add_arg(
        "--keep-types",
        action="store_true",
        help="leave decimals and numeric text as they are",
    )
    add_command("rebuild", run_rebuild)(
        "--resume", action="store_true", help="skip the stored phases"
    )
    add_command("compare", run_compare)
    for name, action in VERSION_COMMANDS.items():
        add_command(
            name, lambda call, action=action: _status_report(action(call.lake)), action
        )
    add_command("shadow", run_shadow)(
        "--row-floor", type=int, default=versions.SHADOW_ROW_FLOOR
    )
    add_command("merge", run_merge)(
        "--add-features", action="store_true", help="also if it has none yet"
    )
    add_command("restore", lambda call: restore.restore(call.lake), restore.restore)
    add_command("push", run_push)(
        "--serving", required=True, help="folder of the serving store"
    )
    add_command("weekly", run_weekly)(
        "--serving", required=True, help="folder of the serving store"
    )
    add_command("export", run_export)("table")
    add_arg = add_command("load", run_load)
    add_arg("table")
    add_arg("--into", required=True, help="name of the database table to create")
    as_of_kwargs = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    }
    add_command("monthly", run_monthly)("--as-of", **as_of_kwargs)
    add_command("sync-ratings", run_rating_sync)("--as-of", **as_of_kwargs)
    add_arg = add_command("refresh-form", run_form)
    add_arg("--as-of", **as_of_kwargs)
    form_tables = list(current_form.FORM_TABLES)
    add_arg(
        "--tables",
        nargs="+",
        choices=form_tables,
        default=form_tables,
        help="default: all",
    )
    add_arg = add_command("ratings", run_ratings)
    add_arg(
        "--by-year",
        action="store_true",
        help="store each year before starting the next",
    )
    add_arg(
        "--resume", action="store_true", help="carry on at the first unfinished year"
    )
    for name, job in SIMPLE_JOBS.items():
        add_command(name, lambda call, job=job: job(call.tables, call.lake), job)
    add_arg = add_command("stream", run_stream)
    add_arg("stream", choices=STREAMS)
    add_arg(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: catch up',
    )
    add_command("status", run_status)
    add_command("preview", run_preview)("table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("furlong").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"furlong {options.name}")
    try:
        report = options.run(CommandContext(spark, options))
    except (MissingTableError, AlreadyRunningError, LeakageError) as exc:
        report = _status_report(False) | {"error": str(exc)}
    print(json.dumps(report, indent=2, default=str))
    return 1 if report.get("status") == "failed" else 0


def _status_report(succeeded: bool) -> JobReport:
    return {"status": "completed" if succeeded else "failed"}


def _stage_report(stages: Sequence[StageReport]) -> JobReport:
    all_completed = all(stage.status == "completed" for stage in stages)
    return _status_report(all_completed) | {
        "stages": [stage._asdict() for stage in stages]
    }


def _collect_records(df: DataFrame) -> list[JobReport]:
    return [row.asDict() for row in df.collect()]
