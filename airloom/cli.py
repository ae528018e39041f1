"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import features, full_run, geocache, holidays, observations, stations
from airloom.jobs import queries as job_queries
from airloom.models import queries as model_queries
from airloom.plans import queries as plan_queries
from airloom.quality import queries as quality_queries
from airloom.reports import queries as report_queries
from airloom.session import build_session
from airloom.sources.tables import write_parquet
from airloom.spatial import queries as spatial_queries
from airloom.streaming import launch

QUERIES = {
    name: function
    for module in (
        plan_queries,
        job_queries,
        quality_queries,
        report_queries,
        spatial_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | int:
    """Run a named query on a data directory and preview the result or write it as Parquet."""
    if name not in QUERIES:
        raise ValueError(f"there is no query {name}; 'airloom list' names them all")
    result_df = QUERIES[name](spark, data_dir)
    return result_df if output is None else write_parquet(result_df, output)


JOB_COMMANDS: dict[str, Callable] = {
    "run": full_run.raw_to_feature_table,
    "holidays": holidays.write_holiday_calendar,
    "enrich": stations.enrich_stations,
    "convert": observations.convert_observations,
    "features": features.build_featured_table,
    "export": features.export_feature_table,
    "preview": features.preview_feature_table,
    "graph": features.build_feature_graph,
    "backfill": features.backfill_featured_year,
    "refresh": features.refresh_featured_table,
    "create-archive": observations.create_archive,
    "merge-feed": observations.merge_feed,
    "ingest-stations": stations.ingest_station_files,
    "upsert-stations": stations.upsert_station_dimension,
    "import-geocache": geocache.import_geocache,
    "rebuild-geocache": geocache.rebuild_geocache,
    "stream": launch.run_stream,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, with required job parameters as positionals and the rest as options."""
    parser = argparse.ArgumentParser(prog="airloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe the queries.")
    for name, job in JOB_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from ``spark-submit`` or Spark's defaults."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:30} {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airloom").setLevel(logging.INFO)
    try:
        result = JOB_COMMANDS[command](build_session(), **arguments)
    except ValueError as error:
        parser.exit(1, f"airloom {command}: {error}\n")
    if isinstance(result, DataFrame):
        result.show(truncate=False, vertical=command == "preview")
    else:
        print(*(result if isinstance(result, list) else [result]), sep="\n")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is bool:
        options = {"action": "store_true"}
    elif get_origin(annotation) is Literal:
        options = {"choices": get_args(annotation)}
    else:
        options = {"type": int if annotation is int else str}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, default=parameter.default, **options)
