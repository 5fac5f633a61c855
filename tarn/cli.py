"""Command-line interface: ``python -m tarn COMMAND``."""

import argparse
import inspect
import math
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tarn.functions.times import utc_now
from tarn.health import housekeeping, namespace, reports
from tarn.history import events, loose_records
from tarn.jobs import get_all_jobs, describe_jobs
from tarn.session import build_session
from tarn.sources import log_folders
from tarn.sources.database import DatabaseTable
from tarn.sources.schemas import SCHEMAS
from tarn.sources.tables import read_table, read_tables
from tarn.sources.versions import AppendTable, SnapshotTable, publish
from tarn.streaming import alerts, applications, clock, failures, ingest
from tarn.streaming.runtime import count_late_rows_by_batch
from tarn.trades import backtest
from tarn.trades.candles import minute_closes
from tarn.trades.indicators import IndicatorPeriods, indicators
from tarn.trades.promotion import extract_valid_trades, promote
from tarn.trades.valuation import refresh_valuation
from tarn.versioned.changelog import ChangeLog
from tarn.warehouse import backup, bootstrap, census, layout
from tarn.warehouse.catalog import create_database
from tarn.warehouse.reports import run_sql

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 20


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a job on the tables in a data directory. Use `list` to see the available jobs."""
    return get_all_jobs()[args.job](spark, args.data)


def status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the replication status table from all captured reports."""
    captures_df = read_table(spark, args.data, "report_captures")
    return reports.write_status(captures_df, args.destination, args.path)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Update and print a path's replication status as captured reports arrive."""
    query = ingest.watch_path(
        spark, args.source, args.destination, _get_interval(args), args.path
    )
    table = AppendTable(spark, args.destination)
    last_shown_version = None
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(math.ceil(args.interval))
        if table.exists() and table.latest_version() != last_shown_version:
            last_shown_version = table.latest_version()
            latest_rows = (
                table.read([last_shown_version])
                .orderBy(desc("polled_at"))
                .take(MAX_DISPLAY_ROWS)
            )
            for row in reversed(latest_rows):
                print(f"cluster {row.cluster_id}  {row.status_line}", flush=True)


def history(spark: SparkSession, args: Arguments) -> None:
    """Update the application history as event log lines arrive."""
    query = applications.refresh_history(
        spark, args.source, args.destination, _get_interval(args)
    )
    query.awaitTermination()


def raise_alerts(spark: SparkSession, args: Arguments) -> None:
    """Open, clear and time out each cluster's backlog alert as captured reports arrive."""
    alert_fn = alerts.backlog_alerts(timedelta(seconds=args.timeout))
    timing_options = {
        "interval": _get_interval(args),
        "lateness": timedelta(seconds=args.lateness),
    }
    paths = args.source, args.destination
    alerts.follow_backlogs(
        spark, *paths, function=alert_fn, **timing_options
    ).awaitTermination()


def explain_failures(spark: SparkSession, args: Arguments) -> None:
    """Join the streams of failed containers and logged errors, and report late row counts."""
    paths = args.source, args.logs, args.destination
    query = failures.match_errors(
        spark, *paths, _get_interval(args), timedelta(seconds=args.lateness)
    )
    last_reported_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(math.ceil(args.interval))
        for batch_id, late_count in count_late_rows_by_batch(query).items():
            if batch_id > last_reported_batch_id:
                last_reported_batch_id = batch_id
                print(f"batch {batch_id}: {late_count} rows came too late", flush=True)


def declare_complete(spark: SparkSession, args: Arguments) -> None:
    """Mark the input of `alerts` or `failures` as complete up to the given event time."""
    clock.declare_complete(spark, args.destination, args.time)


def store_events(spark: SparkSession, args: Arguments) -> None:
    """Store event log entries as schemaless records that `paths` can query."""
    lines_df = read_table(spark, args.data, "event_log_lines")
    loose_records.store_records(lines_df, events.LINE_KEY, args.destination)


def count_paths(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count stored values using queries like {"name": {"path": ["a"], "where": [[["b"], true]]}}."""
    path_queries = loose_records.parse_path_queries(args.requests)
    return loose_records.run_path_queries(
        SnapshotTable(spark, args.table).read(), path_queries
    )


def collect_event_logs(spark: SparkSession, args: Arguments) -> None:
    """Ingest Spark event logs into the event_log_lines table."""
    log_folders.read_event_logs(spark, args.logs).write.parquet(args.destination)


def start(spark: SparkSession, args: Arguments) -> list:
    """Create the data lake zones, the database and its tables if they do not exist."""
    source_dfs = {name: read_table(spark, args.data, name) for name in args.tables}
    return bootstrap.bootstrap_warehouse(spark, args.root, args.database, source_dfs)


def back_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Snapshot a database for the given four-hour slot, defaulting to the current one."""
    backup.back_up_database(spark, args.database, args.backups, args.time or utc_now())
    return backup.read_manifests(spark, args.backups)


def restore(spark: SparkSession, args: Arguments) -> str:
    """Verify the latest complete snapshot and restore its tables into a database."""
    create_database(
        spark, args.database, bootstrap.database_path(args.root, args.database)
    )
    slot = backup.restore(spark, args.backups, args.database)
    return (
        f"Restored the snapshot of {slot}" if slot else "There is no complete snapshot"
    )


def take_census(spark: SparkSession, args: Arguments) -> DataFrame:
    """Collect row, column, file and byte counts for every table in a database."""
    return census.collect_table_stats(spark, args.database)


def promote_trades(spark: SparkSession, args: Arguments) -> object:
    """Promote raw trade lines to the processed zone."""
    return promote(spark, args.raw, args.processed)


def write_indicators(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write per-minute technical indicators for each market to the processed zone."""
    periods = IndicatorPeriods(args.ema, args.rsi, args.volatility)
    features_df = indicators(minute_closes(_read_trades(spark, args)), periods)
    return publish(features_df, f"{args.processed}/indicators")


def run_backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest a grid of fast and slow moving averages and write results to the processed zone."""
    closes_df = minute_closes(_read_trades(spark, args))
    results_df = backtest.moving_average_backtest(
        closes_df, args.fast, args.slow, args.fee
    )
    return publish(results_df, f"{args.processed}/backtests")


def value_holdings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute wallet valuations for a date range and refresh those dates in the processed zone."""
    input_dfs = *read_tables(spark, args.data, "wallets", "wallet_feed"), _read_trades(
        spark, args
    )
    date_range = args.first, args.last or args.first
    return refresh_valuation(*input_dfs, *date_range, f"{args.processed}/valuation")


def plan_housekeeping(spark: SparkSession, args: Arguments) -> DataFrame:
    """Match all files against a CSV of rules (rule_no, folder, days, size_limit, action)."""
    rules_df = spark.read.csv(
        args.rules, housekeeping.RULES_SCHEMA, header=True, mode="FAILFAST"
    )
    blocks_df = read_table(spark, args.data, "fs_blocks")
    return housekeeping.plan_housekeeping(blocks_df, rules_df, args.time or utc_now())


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a Parquet dataset's small files into files of about one block each."""
    return layout.compact(spark.read.parquet(args.source), args.destination, args.by)


def versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a table's version history, with the metadata recorded for each version."""
    return SnapshotTable(spark, args.table).history()


def as_of(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the state of a change log as of a version or timestamp."""
    return ChangeLog.open(AppendTable(spark, args.log)).state(args.version, args.time)


def largest_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one page of the largest files."""
    blocks_df = read_table(spark, args.data, "fs_blocks")
    return namespace.largest_files(blocks_df, args.page_size, args.offset)


def to_database(spark: SparkSession, args: Arguments) -> str:
    """Overwrite the rows of a relational table with a Parquet dataset."""
    row_count = DatabaseTable(args.url, args.table).replace_rows(
        spark.read.parquet(args.source)
    )
    return f"Wrote {row_count} rows"


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL on a data directory, referencing tables as {table} and parameters as :name."""
    views = {
        name: read_table(spark, args.data, name)
        for name in SCHEMAS
        if f"{{{name}}}" in args.text
    }
    return run_sql(
        spark, args.text, dict(pair.split("=", 1) for pair in args.set), views
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tarn")
    parser.add_argument(
        "--master", help="where to run, unless spark-submit has been told"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    parser.add_argument(
        "--output", help="write a resulting table here instead of showing it"
    )
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser("list", help="Show the jobs that `run` knows.")

    def add_command(name: str, handler: Callable, *positionals: str) -> Callable:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser.add_argument

    def add_stream_command(
        name: str, handler: Callable, interval: timedelta, *extra_sources: str
    ) -> Callable:
        add_arg = add_command(name, handler, "source", *extra_sources, "destination")
        add_arg(
            "--interval",
            type=float,
            default=interval.total_seconds(),
            help="in seconds",
        )
        add_arg(
            "--once",
            action="store_true",
            help="handle the files that are there, then stop",
        )
        return add_arg

    add_arg = add_command("run", run)
    add_arg("job", choices=get_all_jobs(), metavar="job")
    add_arg("data")
    add_command("status", status, "data", "destination")("--path")
    add_stream_command("watch", watch, ingest.WATCH_INTERVAL)("--path", default="/")
    add_stream_command("history", history, applications.REFRESH_INTERVAL)
    add_arg = add_stream_command("alerts", raise_alerts, ingest.WATCH_INTERVAL)
    add_arg(
        "--timeout",
        type=float,
        default=alerts.ALERT_TIMEOUT.total_seconds(),
        help="in seconds",
    )
    add_arg("--lateness", type=float, default=0, help="in seconds")
    add_arg = add_stream_command(
        "failures", explain_failures, applications.REFRESH_INTERVAL, "logs"
    )
    add_arg("--lateness", type=float, default=0, help="in seconds")
    add_command("complete", declare_complete, "destination")(
        "time", type=datetime.fromisoformat
    )
    add_command("store-events", store_events, "data", "destination")
    add_command("paths", count_paths, "table", "requests")
    add_command("collect-event-logs", collect_event_logs, "logs", "destination")
    add_command("start", start, "root", "database", "data")(
        "tables", nargs="+", choices=SCHEMAS
    )
    add_command("backup", back_up, "database", "backups")(
        "--time", type=datetime.fromisoformat
    )
    add_command("restore", restore, "backups", "root", "database")
    add_command("census", take_census, "database")
    add_command("promote", promote_trades, "raw", "processed")
    add_arg = add_command("indicators", write_indicators, "data", "processed")
    for name, default_period in vars(IndicatorPeriods()).items():
        add_arg(f"--{name}", type=int, default=default_period, help="in rows")
    add_arg = add_command("backtest", run_backtest, "data", "processed")
    add_arg("--fast", type=int, nargs="+", default=backtest.FAST)
    add_arg("--slow", type=int, nargs="+", default=backtest.SLOW)
    add_arg("--fee", type=float, default=backtest.FEE)
    add_arg = add_command("value", value_holdings, "data", "processed")
    add_arg("first", type=date.fromisoformat)
    add_arg("last", type=date.fromisoformat, nargs="?")
    add_arg = add_command("housekeeping", plan_housekeeping, "data", "rules")
    add_arg("--time", type=datetime.fromisoformat)
    add_command("compact", compact, "source", "destination")(
        "--by", nargs="*", default=[]
    )
    add_command("versions", versions, "table")
    add_arg = add_command("as-of", as_of, "log")
    add_arg("--version", type=int)
    add_arg("--time", type=datetime.fromisoformat)
    add_arg = add_command("largest-files", largest_files, "data")
    add_arg("--page-size", type=int, default=MAX_DISPLAY_ROWS)
    add_arg("--offset", type=int, default=0)
    add_command("to-database", to_database, "source", "url", "table")
    add_command("sql", sql, "data", "text")(
        "--set", action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(describe_jobs())
        return

    spark_conf = dict(pair.split("=", 1) for pair in args.conf)
    result = args.handler(
        build_session(f"tarn {args.command}", args.master, spark_conf), args
    )
    if isinstance(result, DataFrame) and args.output:
        publish(result, args.output)
    elif isinstance(result, DataFrame):
        result.show(getattr(args, "page_size", MAX_DISPLAY_ROWS), truncate=False)
    elif result is not None:
        print(result)


def _read_trades(spark: SparkSession, args: Arguments) -> DataFrame:
    return extract_valid_trades(read_table(spark, args.data, "landed_trades"))


def _get_interval(args: Arguments) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.interval)
