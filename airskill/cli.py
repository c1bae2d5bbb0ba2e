"""Maintain and query a warehouse of air-quality measurements and forecasts."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from airskill.domain import (
    FORECAST_SOURCE,
    LOOKBACK_DAYS,
    MONITORING_SOURCE,
    POLLUTANTS,
)
from airskill.jobs.checks import record_quality_results
from airskill.jobs.compact import compact_staging, compact_small_files
from airskill.jobs.fetch import fetch_and_load
from airskill.jobs.imports import import_facts
from airskill.jobs.load import RUN_TIMEOUT_HOURS, close_abandoned_runs, get_feed
from airskill.jobs.mart import publish_mart
from airskill.jobs.merge import (
    merge_latest_runs,
    reprocess_quarantined_rows,
    replay_successful_runs,
)
from airskill.jobs.providers import URL_CONFIG_KEYS, Recordings, WebServices
from airskill.jobs.refresh import run_hourly_refresh, process_backlog
from airskill.jobs.report import write_station_report
from airskill.jobs.scores import refresh_scores
from airskill.operators.series import SELECT_ALL, Selection
from airskill.plans import AREAS, get_all_queries, get_area_queries
from airskill.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from airskill.session import build_session
from airskill.sources.exchange import export_csv
from airskill.sources.folders import TableUnavailableError
from airskill.sources.layers import read_layer
from airskill.sources.transports import RecordedTransport
from airskill.sources.warehouse import Warehouse, is_warehouse
from airskill.streaming.base import LandingZone
from airskill.streaming.comparison import LiveComparison
from airskill.streaming.episodes import PoorAirEpisodes
from airskill.streaming.ingest import PayloadIngest
from airskill.streaming.refresh import IncrementalRefresh
from airskill.streaming.summaries import HourlyRollup, RunningMetrics, StationFreshness

STREAM_JOBS = {
    job.name: job
    for job in (
        IncrementalRefresh,
        LiveComparison,
        PayloadIngest,
        RunningMetrics,
        HourlyRollup,
        StationFreshness,
        PoorAirEpisodes,
    )
}


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = build_session()
    if not is_warehouse(spark, args.root):
        raise SystemExit(
            f"there is no warehouse at {args.root}; create one with init or refresh"
        )
    return Warehouse(spark, args.root)


def _build_web_services(spark: SparkSession, args: argparse.Namespace) -> WebServices:
    if not WebServices.are_named(spark):
        raise SystemExit(f"give --recordings, or set {', '.join(URL_CONFIG_KEYS)}")
    return WebServices.from_settings(spark, days=args.days)


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(
        [*args.stations, *args.station_ids] or None,
        args.indicators,
        args.start,
        args.end,
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.parquet:
        result.write.parquet(args.parquet)
    elif args.csv:
        export_csv(result, args.csv)
    else:
        result.show(args.rows, truncate=False)


def _cmd_list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a predefined query on a warehouse or a directory of Parquet tables."""
    query = get_all_queries()[args.name]
    selection = _build_selection(args)
    query_params = inspect.signature(query).parameters
    cli_options = {
        "selection": None if selection == SELECT_ALL else selection,
        "test_from": args.test_from,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(options.keys() - query_params.keys()):
        raise SystemExit(f"{args.name} takes no {' and no '.join(unsupported)}")
    if "test_from" in query_params and args.test_from is None:
        raise SystemExit(f"{args.name} needs --test-from")
    if "as_of" in query_params:
        options["as_of"] = args.as_of
    _output_result(query(build_session(), args.data_dir, **options), args)


def _cmd_report(args: argparse.Namespace) -> None:
    """Write all sections of the forecast report to a directory and show its summary metrics."""
    _output_result(
        write_station_report(
            build_session(), args.data_dir, args.folder, _build_selection(args)
        ),
        args,
    )


def _cmd_init(args: argparse.Namespace) -> None:
    """Create a warehouse, either empty or initialized from existing tables."""
    warehouse = Warehouse(build_session(), args.root)
    if args.start_from:
        warehouse.take_over(args.start_from, PRIMARY_KEYS)
    warehouse.create_missing()


def _cmd_refresh(args: argparse.Namespace) -> int:
    """Seed, load both feeds, merge and run checks. Exit with status 1 if a feed's latest run failed or was rejected."""
    spark = build_session()
    provider = (
        Recordings.from_folder(spark, args.recordings)
        if args.recordings
        else _build_web_services(spark, args)
    )
    return run_hourly_refresh(
        spark,
        args.root,
        args.as_of,
        provider,
        args.stations,
        args.indicators,
        args.strict,
    ).exit_code


def _load(args: argparse.Namespace) -> int:
    """Fetch one feed and load it into staging. Exit with status 1 if the run failed."""
    warehouse = _open_warehouse(args)
    indicator_ids = args.indicators or POLLUTANTS
    if args.recordings:
        feed = get_feed(args.feed, indicator_ids)
        recordings = read_layer(warehouse.spark, args.recordings, feed.raw_table)
        transport = RecordedTransport(recordings, feed.request_columns)
    else:
        transport = _build_web_services(warehouse.spark, args).transport(args.feed)
    selection = args.days, args.stations, indicator_ids
    return fetch_and_load(
        warehouse, args.feed, args.as_of, transport, *selection, run_id=args.resume
    ).exit_code


def _cmd_backlog(args: argparse.Namespace) -> None:
    """Load and merge recorded runs sequentially, resuming where the previous invocation stopped."""
    warehouse = _open_warehouse(args)
    process_backlog(
        warehouse, Recordings.from_folder(warehouse.spark, args.recordings), args.as_of
    )


def _cmd_merge(args: argparse.Namespace) -> int:
    """Merge each feed's latest successful run into the fact table. Exit with status 1 if a batch was rejected."""
    return int(
        bool(merge_latest_runs(_open_warehouse(args), args.strict, as_of=args.as_of))
    )


def _cmd_import(args: argparse.Namespace) -> None:
    """Import manually prepared rows into the fact table, quarantine invalid ones and report each row's outcome."""
    warehouse = _open_warehouse(args)
    import_df = warehouse.spark.read.schema(TABLE_SCHEMAS["fact_imports"]).parquet(
        args.source
    )
    _output_result(import_facts(warehouse, import_df, args.as_of), args)


def _cmd_changes(args: argparse.Namespace) -> None:
    """List the days changed by each write to the fact table, latest first."""
    _output_result(
        _open_warehouse(args)
        .fact_changes.read()
        .orderBy("change_id", "day", ascending=False),
        args,
    )


def _cmd_recover(args: argparse.Namespace) -> None:
    """Complete interrupted writes and list the recovered tables. Every write job also runs this recovery first."""
    print("\n".join(_open_warehouse(args).recover()) or "nothing to recover")


def _cmd_storage(args: argparse.Namespace) -> None:
    """Show each table's size in bytes and how much of it a retention policy may expire."""
    _output_result(_open_warehouse(args).storage(), args)


def _cmd_replay(args: argparse.Namespace) -> None:
    """Merge every successful staged run into the fact table."""
    replay_successful_runs(_open_warehouse(args))


def _cmd_release(args: argparse.Namespace) -> None:
    """Reprocess quarantined rows whose station and indicator have since been seeded."""
    print(
        f"released rows of {len(reprocess_quarantined_rows(_open_warehouse(args), args.as_of))} runs"
    )


def _cmd_abandon(args: argparse.Namespace) -> None:
    """Mark timed-out runs as failed and list them."""
    _output_result(
        close_abandoned_runs(_open_warehouse(args), args.as_of, args.hours), args
    )


def _cmd_score(args: argparse.Namespace) -> None:
    """Precompute scores for changed weeks so that error metrics do not need to scan their facts."""
    print(f"scored {len(refresh_scores(_open_warehouse(args), args.recount))} weeks")


def _cmd_check(args: argparse.Namespace) -> None:
    """Run the standard data quality checks and append the results to the check history."""
    record_quality_results(
        _open_warehouse(args), args.as_of, recount=args.recount
    ).show(truncate=False)


def _cmd_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run, once or continuously."""
    warehouse = _open_warehouse(args)
    job = STREAM_JOBS[args.job](
        warehouse, LandingZone(warehouse.spark, args.landing) if args.landing else None
    )
    if args.every is None:
        job.run()
    else:
        job.follow(args.every)
    _output_result(job.result(), args)


def _sql(args: argparse.Namespace) -> None:
    """Run SQL against the data mart's tables and views."""
    warehouse = _open_warehouse(args)
    publish_mart(warehouse, args.start, args.end)
    _output_result(warehouse.spark.sql(args.text, dict(args.param)), args)


def _cmd_compact(args: argparse.Namespace) -> None:
    """Archive obsolete staged rows and compact small files in the run ledger and log tables."""
    warehouse = _open_warehouse(args)
    compact_staging(warehouse)
    compact_small_files(warehouse)


def _build_parser() -> argparse.ArgumentParser:
    root, as_of, output, period, loading, merging = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    root.add_argument("root", help="the warehouse folder")
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC; default now",
    )
    output_group = output.add_mutually_exclusive_group()
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )
    period.add_argument(
        "--start", type=date.fromisoformat, help="first local date; default open"
    )
    period.add_argument(
        "--end", type=date.fromisoformat, help="last local date; default open"
    )
    selection = argparse.ArgumentParser(add_help=False, parents=[period])
    selection.add_argument(
        "--stations", nargs="+", metavar="CODE", default=[], help="default all"
    )
    selection.add_argument(
        "--station-ids", nargs="+", metavar="ID", type=int, default=[]
    )
    selection.add_argument(
        "--indicators", nargs="+", metavar="ID", type=int, help="default all"
    )
    loading.add_argument(
        "--recordings",
        metavar="FOLDER",
        help="take recorded documents instead of fetching",
    )
    loading.add_argument("--stations", nargs="+", metavar="CODE", help="default all")
    loading.add_argument(
        "--indicators",
        nargs="+",
        metavar="ID",
        type=int,
        help="default the five pollutants",
    )
    loading.add_argument(
        "--days", type=int, default=LOOKBACK_DAYS, help="how many days to look back"
    )
    merging.add_argument(
        "--strict",
        action="store_true",
        help="reject a batch with two readings in one hour",
    )

    parser = argparse.ArgumentParser(prog="airskill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _cmd_list)
    query = add_command("query", _cmd_query, selection, as_of, output)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--test-from",
        type=datetime.fromisoformat,
        help="UTC; models learn from the hours before",
    )
    report = add_command("report", _cmd_report, selection, output)
    report.add_argument("data_dir")
    report.add_argument("folder", help="a new folder for the sections")
    add_command("init", _cmd_init, root).add_argument(
        "--start-from", metavar="FOLDER", help="tables to copy"
    )
    load = add_command("load", _load, root, as_of, loading)
    load.add_argument("feed", choices=(MONITORING_SOURCE, FORECAST_SOURCE))
    load.add_argument(
        "--resume",
        metavar="RUN",
        type=int,
        help="finish an interrupted run with the same options",
    )
    add_command("refresh", _cmd_refresh, root, as_of, loading, merging)
    add_command("backlog", _cmd_backlog, root, as_of).add_argument("recordings")
    add_command("merge", _cmd_merge, root, as_of, merging)
    add_command("replay", _cmd_replay, root)
    add_command("release", _cmd_release, root, as_of)
    abandon = add_command("abandon", _cmd_abandon, root, as_of, output)
    abandon.add_argument(
        "--hours", type=int, default=RUN_TIMEOUT_HOURS, help="how long a run may take"
    )
    add_command("score", _cmd_score, root).add_argument(
        "--recount", action="store_true", help="read all weeks again"
    )
    add_command("import", _cmd_import, root, as_of, output).add_argument(
        "source", help="Parquet rows like fact_imports"
    )
    add_command("changes", _cmd_changes, root, output)
    add_command("check", _cmd_check, root, as_of).add_argument(
        "--recount", action="store_true", help="read all days again"
    )
    stream = add_command("stream", _cmd_stream, root, output)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing",
        metavar="FOLDER",
        help="where files are delivered; default <root>/landing",
    )
    stream.add_argument(
        "--every",
        metavar="SECONDS",
        type=int,
        help="stay up and look for work this often",
    )
    sql = add_command("sql", _sql, root, period, output)
    sql.add_argument("text")
    sql.add_argument(
        "--param",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="fills :NAME",
    )
    add_command("compact", _cmd_compact, root)
    add_command("recover", _cmd_recover, root)
    add_command("storage", _cmd_storage, root, output)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except TableUnavailableError as exc:
        raise SystemExit(str(exc)) from exc
