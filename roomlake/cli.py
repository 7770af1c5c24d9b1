"""Command-line interface: ``roomlake job|query|stream|superseded``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roomlake.catalog import discover_queries
from roomlake.jobs import (
    daily,
    listings,
    named_tables,
    platform_a,
    platform_b,
    prediction,
    quality,
    registry,
)
from roomlake.jobs.reports import REPORTS, build_report
from roomlake.jobs.warehouse import Warehouse
from roomlake.session import build_session
from roomlake.sources.jdbc import Database
from roomlake.sources.paths import StoragePath
from roomlake.sources.tables import find_superseded_versions
from roomlake.streaming.responses import CrawlHealth, CurrentDetails, DetailDelays
from roomlake.streaming.search_alerts import SearchAlerts
from roomlake.streaming.snapshots import ClosedRooms, PriceDrops

JOBS = {
    "daily": daily.run_day,
    "reopen": Warehouse.reopen,
    "refresh-agents": registry.refresh_agents,
    "initial-load-a": platform_a.initial_load,
    "parse-a": platform_a.parse_details,
    "label-a": platform_a.sync_labels,
    "sync-a": platform_a.sync_listings,
    "reconcile-a": platform_a.reconcile,
    "catch-up-a": platform_a.catch_up,
    "parse-b": platform_b.parse_rooms,
    "ingest-b": platform_b.ingest_snapshot,
    "label-b": platform_b.label_closed,
    "backfill-labels-b": platform_b.backfill_labels,
    "absorb-late-b": platform_b.absorb_delivery,
    "change-feed": platform_b.update_change_feed,
    "price-history": platform_b.update_price_history,
    "distinct-rooms": platform_b.count_distinct_rooms,
    "merge": listings.merge_platforms,
    "analytics": listings.build_analytics,
    "refresh-tables": named_tables.refresh_all,
    "sql": named_tables.run_sql,
    "publish": listings.publish_serving,
    "copy-to-database": listings.copy_to_database,
    "training-table": prediction.build_training_table,
    "train": prediction.train_model,
    "evaluate": prediction.evaluate_model,
    "predict": prediction.predict_statuses,
    "quarantine": quality.quarantine_responses,
    "validate": quality.validate_listings,
    "report": build_report,
}

STREAMS = {
    "current-details": CurrentDetails,
    "detail-delays": DetailDelays,
    "crawl-health": CrawlHealth,
    "closed-rooms": ClosedRooms,
    "price-drops": PriceDrops,
    "search-alerts": SearchAlerts,
}


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


# Job, query and stream parameters with these names are exposed as CLI options.
_OPTIONS = {
    "run_date": dict(type=date.fromisoformat, help="the day to run, as YYYY-MM-DD"),
    "test_from": dict(type=date.fromisoformat, help="the first day of the test period"),
    "download": dict(help="the file or folder of the registry's EUC-KR CSV download"),
    "first_page": dict(type=int, help="the first page of each crawl to read"),
    "last_page": dict(type=int, help="the last page of each crawl to read"),
    "single_file": dict(
        action="store_true", help="export one CSV file; for small tables only"
    ),
    "last_label_only": dict(
        action="store_true", help="leave out each room's earlier labels"
    ),
    "database": dict(
        type=_load_database_config,
        help="a JSON file with the JDBC 'url' and 'properties'",
    ),
    "report": dict(choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"),
    "through": dict(type=date.fromisoformat, help="the last snapshot day to merge"),
    "depth": dict(
        type=int, help="the trees' greatest depth, up to 30; by default the tuned one"
    ),
    "smallest_leaf": dict(type=int, help="the fewest training rows in a leaf"),
    "fit_partitions": dict(type=int, help="the number of tasks that fit the forest"),
    "statement": dict(help="a SQL query over the named tables"),
    "delivery": dict(help="the Parquet file or folder with the late snapshot's rows"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roomlake").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roomlake", description="Room listing jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    jobs = subparsers.add_parser("job", help="run a job against a warehouse")
    for job in _add_subcommands(jobs, JOBS, _run_job):
        job.add_argument("--data", required=True, help="the folder of the input tables")
        job.add_argument(
            "--warehouse", required=True, help="the folder that the jobs write to"
        )

    queries = subparsers.add_parser(
        "query", help="answer a query straight from the input tables"
    )
    for query in _add_subcommands(queries, discover_queries(), _run_query):
        query.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        query.add_argument("--output", help="a new folder for the result as Parquet")

    streams = subparsers.add_parser("stream", help="follow files as they land")
    for stream in _add_subcommands(streams, STREAMS, _run_stream):
        stream.add_argument(
            "--landing", required=True, help="holds one folder per source table"
        )
        stream.add_argument(
            "--folder", required=True, help="for the job's checkpoint and tables"
        )
        stream.add_argument(
            "--interval", help="keep running and look for files this often"
        )
        stream.add_argument(
            "--finish", action="store_true", help="the last landed day is complete"
        )

    superseded = subparsers.add_parser(
        "superseded", help="list the versions that may be expired"
    )
    superseded.add_argument("folder", help="a warehouse or a stream job's folder")
    superseded.set_defaults(run=_list_superseded)
    return parser


def _add_subcommands(
    parent: ArgumentParser, targets: dict[str, Callable], handler: Callable
) -> list[ArgumentParser]:
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    parsers = []
    for name, target in targets.items():
        summary = inspect.getdoc(target).partition("\n")[0].replace("%", "%%")
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=handler, target=target)
        for key, parameter in inspect.signature(target).parameters.items():
            if key in _OPTIONS:
                required = parameter.default is parameter.empty
                flag = "--" + key.replace("_", "-")
                option_kwargs = dict(
                    _OPTIONS[key], required=required, default=parameter.default
                )
                parser.add_argument(flag, **option_kwargs)
        parsers.append(parser)
    return parsers


def _extract_options(arguments: Namespace) -> dict:
    return {key: value for key, value in vars(arguments).items() if key in _OPTIONS}


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = Warehouse(spark, arguments.data, arguments.warehouse)
    result = arguments.target(warehouse, **_extract_options(arguments))
    if isinstance(result, DataFrame):
        result.show(truncate=40)


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    result = arguments.target(spark, arguments.data, **_extract_options(arguments))
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    job = arguments.target(spark, arguments.folder, **_extract_options(arguments))
    job.start(arguments.landing, arguments.interval).awaitTermination()
    if arguments.finish:
        job.finish()
    job.result().show(truncate=40)


def _list_superseded(spark: SparkSession, arguments: Namespace) -> None:
    for version in find_superseded_versions(StoragePath(spark, arguments.folder)):
        print(version.uri)
