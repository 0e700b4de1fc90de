"""Command-line interface with one subcommand per scheduled job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopfloor.model import DEFAULT_THRESHOLDS, Thresholds
from shopfloor.operators.reports import availability_report
from shopfloor.plans import maintenance
from shopfloor.plans.catch_up import incremental_refresh, reconcile
from shopfloor.plans.dashboard import Dashboard, RecentDashboard
from shopfloor.plans.incremental import extract_increment
from shopfloor.plans.recovery import backfill
from shopfloor.plans.refresh import Lake, StageCounts, refresh, write_gold, write_silver
from shopfloor.queries import (
    history,
    layers,
    learned,
    loads,
    plant,
    steps,
    stoppages,
    tuning,
    views,
)
from shopfloor.session import build_session
from shopfloor.sources.database import DatabaseSource
from shopfloor.sources.spool import parse_spool, read_spool_files
from shopfloor.sources.tables import SourceError, read_source_files
from shopfloor.streaming.alerts import SilenceAlerts, StoppageAlerts
from shopfloor.streaming.boards import MachineStatus, MinuteMeans
from shopfloor.streaming.job import read_feed
from shopfloor.streaming.lake import StreamingLake
from shopfloor.streaming.layers import AvailabilityStream, BronzeStream, SilverStream
from shopfloor.streaming.routing import ArrivalRouter

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        steps,
        layers,
        loads,
        views,
        history,
        stoppages,
        plant,
        tuning,
        learned,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

# Streaming jobs whose only input is a feed, as job name -> (job class, source table of the feed).
STREAMS = {
    "bronze": (BronzeStream, "reading_arrivals"),
    "route": (ArrivalRouter, "reading_arrivals"),
    "silver": (SilverStream, "sensor_readings"),
    "availability": (AvailabilityStream, "sensor_readings"),
    "minute-means": (MinuteMeans, "sensor_readings"),
    "machine-status": (MachineStatus, "sensor_readings"),
    "silence-alerts": (SilenceAlerts, "sensor_readings"),
    "stoppage-alerts": (StoppageAlerts, "sensor_readings"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopfloor").setLevel(logging.INFO)
    try:
        options.run(options)
    except (SourceError, FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the source."""
    lake = _get_lake(options)
    counts = refresh(
        lambda: _source(options),
        lake,
        _get_thresholds(options),
        options.zone,
        options.run_log,
    )
    _print_outcome(counts, options)


def _update(options: argparse.Namespace) -> None:
    """Incrementally load new source readings through bronze, silver and gold."""
    lookback = timedelta(minutes=options.lookback_minutes)
    _print_outcome(
        incremental_refresh(partial(_source, options), _get_lake(options), lookback),
        options,
    )


def _extract(options: argparse.Namespace) -> None:
    """Load the source readings added since the last extraction into bronze only."""
    bronze = _get_lake(options).bronze
    lookback = timedelta(minutes=options.lookback_minutes)
    bronze.folder.create()
    print(
        f"extracted: {extract_increment(partial(_source, options), bronze, lookback)}"
    )


def _reconcile(options: argparse.Namespace) -> None:
    """Reload the dates on which bronze differs from the source, and update silver and gold."""
    reloaded_df = (
        reconcile(_source(options), _get_lake(options))
        .filter("reloaded")
        .orderBy("date")
    )
    for day, missing_rows in reloaded_df.selectExpr(
        "string(date)", "missing_rows"
    ).collect():
        print(f"reloaded {day}: {missing_rows} readings were missing")


def _backfill(options: argparse.Namespace) -> None:
    """Backfill readings missing from bronze using the collectors' spool files."""
    lake = _get_lake(options)
    parsed_df = parse_spool(read_spool_files(lake.spark, options.spool))
    backfill(
        parsed_df, lake.bronze, Thresholds(gap_seconds=options.gap_seconds)
    ).groupBy().sum().show()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job over a directory of incoming Parquet files."""
    spark = build_session()
    job_cls, table = STREAMS[options.job]
    kwargs = (
        {}
        if job_cls in (BronzeStream, MinuteMeans, ArrivalRouter)
        else {"thresholds": _get_thresholds(options)}
    )
    job = job_cls(spark, options.folder, **kwargs)
    feed = read_feed(spark, options.feed, table)
    if options.every_seconds is not None:
        job.start(feed, timedelta(seconds=options.every_seconds)).awaitTermination()
        return
    job.catch_up(feed)
    if options.finish:
        job.finish()
    print(f"rows: {job.table().count()}")


def _follow(options: argparse.Namespace) -> None:
    """Stream readings from a directory of incoming Parquet files into bronze, silver and gold."""
    lake = _get_lake(options)
    job = StreamingLake(lake.spark, options.folder, lake)
    feed = read_feed(lake.spark, options.feed, "sensor_readings")
    if options.every_seconds is None:
        job.catch_up(feed)
    else:
        job.start(feed, timedelta(seconds=options.every_seconds)).awaitTermination()


def _apply_late(options: argparse.Namespace) -> None:
    """Apply the late-arriving readings deferred by the follow command."""
    lake = _get_lake(options)
    StreamingLake(lake.spark, options.folder, lake).apply_late().filter(
        "late_rows > 0"
    ).show(truncate=40)


def _reprocess(options: argparse.Namespace) -> None:
    """Rebuild silver and gold from the existing bronze layer, for example with new thresholds."""
    lake = _get_lake(options)
    print(f"silver: {write_silver(lake.bronze, lake.silver, _get_thresholds(options))}")
    print(f"gold: {write_gold(lake)}")


def _repair(options: argparse.Namespace) -> None:
    """Audit all of silver against bronze, rebuild the mismatched dates, and update gold."""
    lake = _get_lake(options)
    for day in maintenance.repair_silver(lake.bronze, lake.silver):
        print(f"rebuilt {day}")
    print(f"gold: {write_gold(lake)}")


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files of a layer."""
    for counts in maintenance.compact(
        getattr(_get_lake(options), options.layer), options.file_megabytes * 2**20
    ):
        print(
            f"{counts.date}: {counts.files_before} files before, {counts.files_after} after"
        )


def _report(options: argparse.Namespace) -> None:
    """Print one report line per machine from the gold layer."""
    lake = _get_lake(options)
    if not lake.gold.folder.exists():
        raise FileNotFoundError(
            f"There is no gold at {lake.gold.folder.path}; run a refresh first"
        )
    report_df = availability_report(lake.availability()).orderBy("tag")
    for row in report_df.select("report_line").toLocalIterator():
        print(row.report_line)


def _publish(options: argparse.Namespace) -> None:
    """Publish the dashboard datasets from the silver layer."""
    lake = _get_lake(options)
    if options.hours is None:
        published = Dashboard(lake.spark, options.output).publish(lake.silver)
    else:
        recent_dashboard = RecentDashboard(lake.spark, options.output)
        published = not recent_dashboard.publish(
            lake.silver, timedelta(hours=options.hours)
        ).isEmpty()
    print("published" if published else "no data")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query over a directory of plant tables."""
    result_df = QUERIES[options.name](build_session(), options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list(_options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_lake(options: argparse.Namespace) -> Lake:
    return Lake.under(build_session(), options.lake)


def _get_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(options.running_above, options.gap_seconds)


def _source(options: argparse.Namespace, after_us: int | None = None) -> DataFrame:
    if options.parquet:
        return read_source_files(build_session(), options.parquet)
    database = DatabaseSource.from_environment(
        table=options.table, connections=options.connections
    )
    return database.read(build_session(), after_us)


def _print_outcome(counts: StageCounts, options: argparse.Namespace) -> None:
    for stage, count in vars(counts).items():
        print(f"{stage}: {'skipped' if count is None else count}")
    if counts.gold and options.counts_only:
        print(f"report: {_get_lake(options).report_path}")
    elif counts.gold:
        _report(options)


def _build_parser() -> argparse.ArgumentParser:
    lake, source, lookback, gap, running, summary, job = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument(
        "--lake", required=True, help="the folder that holds bronze, silver and gold"
    )
    source.add_argument(
        "--parquet", help="read these Parquet files instead of the database"
    )
    source.add_argument(
        "--table", default="sensor_readings", help="the database table of readings"
    )
    source.add_argument(
        "--connections", type=int, default=8, help="parallel database connections"
    )
    gap.add_argument(
        "--gap-seconds", type=float, default=DEFAULT_THRESHOLDS.gap_seconds
    )
    running.add_argument(
        "--running-above", type=float, default=DEFAULT_THRESHOLDS.running_above_value
    )
    lookback.add_argument(
        "--lookback-minutes",
        type=float,
        default=60,
        help="how late a reading may arrive",
    )
    summary.add_argument(
        "--counts-only",
        action="store_true",
        help="print the report's path instead of its lines",
    )
    job.add_argument(
        "--folder",
        required=True,
        help="where the streaming job keeps its progress and its tables",
    )

    parser = argparse.ArgumentParser(
        prog="shopfloor", description="Machine availability analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    full_refresh = add_command("refresh", _refresh, lake, source, gap, running, summary)
    full_refresh.add_argument(
        "--zone",
        help="the time zone whose dates name the folders of a new lake; UTC by default",
    )
    full_refresh.add_argument(
        "--run-log",
        help="a folder for this run's log; give it again to resume the run after a failure",
    )
    add_command("update", _update, lake, source, lookback, summary)
    add_command("extract", _extract, lake, source, lookback)
    add_command("reconcile", _reconcile, lake, source)
    add_command("backfill", _backfill, lake, gap).add_argument(
        "--spool", required=True, help="the folder of spool files"
    )
    add_command("reprocess", _reprocess, lake, gap, running)
    add_command("repair", _repair, lake)
    compact = add_command("compact", _compact, lake)
    compact.add_argument("layer", choices=["bronze", "silver"])
    compact.add_argument("--file-megabytes", type=int, default=128)
    add_command("report", _report, lake)
    publish = add_command("publish", _publish, lake)
    publish.add_argument("--output", required=True, help="the dashboard's folder")
    publish.add_argument(
        "--hours",
        type=float,
        help="publish only the latest hours, without reading older dates",
    )
    follow = add_command("follow", _follow, lake, job)
    follow.add_argument("--feed", required=True, help="the folder to watch")
    follow.add_argument(
        "--every-seconds",
        type=float,
        help="keep following the feed instead of catching up once",
    )
    add_command("apply-late", _apply_late, lake, job)
    stream = add_command("stream", _stream, gap, running, job)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--feed", required=True, help="the folder to watch")
    run_mode = stream.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--every-seconds",
        type=float,
        help="keep following the feed instead of catching up once",
    )
    run_mode.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: deliver the rows held back",
    )
    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--tables",
        required=True,
        help="the folder that holds NAME.parquet for each table",
    )
    query.add_argument(
        "--output",
        help="store the result as Parquet here instead of showing its first rows",
    )
    add_command("list", _list)
    return parser
