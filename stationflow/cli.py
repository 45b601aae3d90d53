"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

from __future__ import annotations

import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationflow.dataset import FeedExport
from stationflow.operators.keys import NoStationIds
from stationflow.plans.archive import load_archive
from stationflow.plans.ingest import ingest
from stationflow.plans.landing import LandingArea
from stationflow.plans.observations import compact_observations
from stationflow.plans.process import MODES, process
from stationflow.schemas import ENTITIES, OBSERVATION
from stationflow.session import build_session
from stationflow.sinks.warehouse import MissingTable, UnfinishedLoad, Warehouse
from stationflow.sources.archive import read_archive_folder
from stationflow.sources.feeds import CrawlFeed, StoredFeed
from stationflow.sources.sites import WebSite
from stationflow.sources.web import WebService
from stationflow.streaming.loads import load_daily_files, load_new_days

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "analytics",
    "spatial",
    "models",
    "streaming",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationflow").setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (MissingTable, UnfinishedLoad, NoStationIds) as exc:
        log.error("%s", exc)
        return 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"stationflow.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, options: Namespace) -> int:
    """Land stations, counties, offices and yesterday's observations. Fails if no station id was found."""
    if options.replay:
        feed = StoredFeed(FeedExport(spark, options.replay).responses)
    else:
        site = WebSite(
            WebService(timeout_seconds=options.timeout, tasks=options.fetch_tasks),
            options.base_url,
        )
        params: dict[str, dict[str, list[str]]] = {}
        for endpoint, name, value in options.param:
            params.setdefault(endpoint, {}).setdefault(name, []).append(value)
        store = Warehouse(spark, f"{options.landing}/responses")
        feed = CrawlFeed(
            site, store, follow_pages=not options.first_page_only, params=params
        )
    limits = options.states, options.station_limit, options.observation_limit
    result = ingest(
        feed,
        LandingArea(spark, options.landing),
        options.run_time,
        *limits,
        all_fields=options.all_fields,
    )
    return int(result.runs_without_stations == result.runs)


def _process(spark: SparkSession, options: Namespace) -> None:
    """Curate the landing folders and load the four warehouse tables."""
    landing = LandingArea(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    process(
        landing,
        warehouse,
        modes=dict(options.mode),
        station_id_width=options.station_id_width,
    )
    if options.database:
        warehouse.register(options.database)


def _load_new_days(spark: SparkSession, options: Namespace) -> None:
    """Load only the observation days that have landed since the last start."""
    load_new_days(
        LandingArea(spark, options.landing),
        Warehouse(spark, options.warehouse),
        options.checkpoint,
    )


def _load_daily_files(spark: SparkSession, options: Namespace) -> None:
    """Load the daily files of many sites that have arrived or changed since the last start."""
    load_daily_files(
        options.files,
        Warehouse(spark, options.warehouse),
        options.checkpoint,
        options.table,
    )


def _load_archive(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of daily observation files whose layouts differ."""
    load_archive(
        read_archive_folder(spark, options.archive), Warehouse(spark, options.warehouse)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Collapse the repeats that appends have left in the observation table."""
    compact_observations(Warehouse(spark, options.warehouse))


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the warehouse's tables."""
    Warehouse(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a feed export."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _allow_all(convert: Callable[[str], object]) -> Callable[[str], object]:
    def parse_value(text: str) -> object:
        return None if text == "all" else convert(text)

    return parse_value


def _request_parameter(text: str) -> tuple[str, str, str]:
    key, value = text.split("=", 1)
    endpoint, name = key.split(":", 1)
    if endpoint not in (entity.name for entity in ENTITIES):
        raise ValueError(text)
    return endpoint, name, value


def _table_mode(text: str) -> tuple[str, str]:
    table, mode = text.split("=")
    if mode not in MODES.get(table, ()):
        raise ValueError(text)
    return table, mode


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stationflow",
        description="Turn weather-station feeds into analysis-ready tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return command

    command = add_command("ingest", _ingest, "landing")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--base-url", help="address of the live service")
    source.add_argument(
        "--replay",
        metavar="FOLDER",
        help="a feed export, or the responses that a crawl stored",
    )
    command.add_argument(
        "--run-time",
        help="ISO 8601; by default now, or every stored run when replaying",
    )
    command.add_argument(
        "--states",
        type=_allow_all(str),
        default="CA",
        help="comma-separated codes, or all",
    )
    command.add_argument(
        "--station-limit",
        type=_allow_all(int),
        default=10,
        help="stations in total, or all",
    )
    command.add_argument(
        "--observation-limit",
        type=_allow_all(int),
        default=100,
        help="per station, or all",
    )
    command.add_argument(
        "--all-fields",
        action="store_true",
        help="land every field that the records carry",
    )
    command.add_argument(
        "--first-page-only",
        action="store_true",
        help="list further pages as rejects instead",
    )
    command.add_argument(
        "--param",
        type=_request_parameter,
        action="append",
        default=[],
        metavar="ENDPOINT:NAME=VALUE",
        help="a further request parameter; repeat it for a list",
    )
    command.add_argument(
        "--fetch-tasks",
        type=int,
        default=WebService.tasks,
        help="tasks that send requests",
    )
    command.add_argument(
        "--timeout",
        type=float,
        default=WebService.timeout_seconds,
        help="seconds per request",
    )

    command = add_command("process", _process, "landing", "warehouse")
    command.add_argument(
        "--mode",
        type=_table_mode,
        action="append",
        default=[],
        metavar="TABLE=MODE",
        help="overwrite, append or truncate; by default, observation replaces days and the others are overwritten",
    )
    command.add_argument(
        "--station-id-width",
        type=int,
        help="keep only so many characters of a station link",
    )
    command.add_argument(
        "--database", help="also enter the tables in this database of Spark's catalog"
    )

    add_command("load-new-days", _load_new_days, "landing", "warehouse", "checkpoint")
    command = add_command(
        "load-daily-files", _load_daily_files, "files", "warehouse", "checkpoint"
    )
    command.add_argument("--table", default=OBSERVATION.name)
    add_command("load-archive", _load_archive, "archive", "warehouse")
    add_command("compact", _compact, "warehouse")

    sql = add_command("sql", _sql, "warehouse")
    query = add_command("query", _query, "data")
    sql.add_argument("statement")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    for command in (sql, query):
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="write Parquet to this new folder instead of printing",
        )
    return parser
