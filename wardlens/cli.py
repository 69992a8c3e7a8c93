"""The command line: build the layers, export the reports, publish, or run one query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens import datasets
from wardlens.plans import incremental, layers, reports
from wardlens.plans.lakehouse import LAYERS, Lakehouse
from wardlens.queries import (
    cleaning,
    data_quality,
    ingestion,
    modelling,
    reporting,
    scores,
    star_schema,
    streams,
    timelines,
    updates,
)
from wardlens.session import build_session
from wardlens.sources import catalog, export, landing, publish
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.tables import Layer
from wardlens.streaming import live

_QUERY_MODULES = (
    ingestion,
    cleaning,
    star_schema,
    reporting,
    updates,
    timelines,
    data_quality,
    scores,
    streams,
    modelling,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


class _ErrorTracker(logging.Handler):
    """Tracks whether any error was logged, since jobs continue after a failed step."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.seen = False

    def emit(self, record: logging.LogRecord) -> None:
        self.seen = True


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a table build or copy failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("wardlens")
    error_tracker = _ErrorTracker()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_tracker)
    try:
        options.run(options)
    finally:
        logger.removeHandler(error_tracker)
    return int(error_tracker.seen)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return subparser

    add_command("bronze", _bronze, "raw", "bronze")
    for build_parser in (
        add_command("silver", _silver, "bronze", "silver"),
        add_command("gold", _gold, "silver", "gold"),
        add_command("build", _build, "raw", *LAYERS),
    ):
        build_parser.add_argument(
            "--resume", action="store_true", help="redo only what is out of date"
        )
    add_command("merge", _merge, *LAYERS).add_argument(
        "--since", required=True, type=_instant
    )
    source_group = add_command(
        "reports", _reports, "target"
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--gold", metavar="LOCATION")
    source_group.add_argument(
        "--database", help="a database in which the gold tables are registered"
    )
    add_command("register", _register, "gold").add_argument("--database", required=True)
    add_command("publish", _publish, *LAYERS, "target")
    stream_parser = add_command("stream", _stream, "bronze", "target", "checkpoint")
    stream_parser.add_argument("table", choices=live.LIVE_TABLES)
    stream_parser.add_argument(
        "--buckets", type=int, help="how many parts a new table is kept in"
    )
    add_command("list", _list)
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument(
        "--output", metavar="LOCATION", help="a new folder for the whole result"
    )
    query_parser.add_argument(
        "--target", metavar="LOCATION", help="where to keep the tables it stores"
    )
    return parser


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _create_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        build_session(options.master), options.bronze, options.silver, options.gold
    )


def _bronze(options: argparse.Namespace) -> None:
    """Load the landing zone's current CSV files into the bronze tables."""
    spark = build_session(options.master)
    files_df = landing.get_latest_deliveries(
        landing.read_deliveries(spark, options.raw)
    )
    _print_statuses(
        {"bronze": layers.build_bronze(files_df, BronzeLayer(spark, options.bronze))}
    )


def _silver(options: argparse.Namespace) -> None:
    """Clean bronze into the eight silver tables."""
    spark = build_session(options.master)
    run = layers.build_silver(
        spark, options.bronze, options.silver, resume=options.resume
    )
    _print_statuses({"silver": run})


def _gold(options: argparse.Namespace) -> None:
    """Build the dimension, the facts and the scorecard from silver."""
    spark = build_session(options.master)
    run = layers.build_gold(spark, options.silver, options.gold, resume=options.resume)
    _print_statuses({"gold": run})


def _build(options: argparse.Namespace) -> None:
    """Build all three layers from the landing zone, and print their figures."""
    result = _create_lakehouse(options).build(options.raw, options.resume)
    _print_statuses(result.runs)
    for layer, table, metric, value in sorted(result.figures().collect()):
        print(
            f"{layer}.{table} {metric}: {'none' if value is None else format(value, '.15g')}"
        )


def _merge(options: argparse.Namespace) -> None:
    """Merge the bronze rows ingested since a time into stored silver, and bring gold up to date."""
    lakehouse = _create_lakehouse(options)
    silver_run = incremental.merge_into_silver(
        lakehouse.bronze, lakehouse.silver, options.since
    )
    gold_run = layers.build_gold(
        lakehouse.spark, options.silver, options.gold, resume=True
    )
    _print_statuses({"silver": silver_run, "gold": gold_run})


def _reports(options: argparse.Namespace) -> None:
    """Export the seven reports over stored or registered gold as CSV files."""
    spark = build_session(options.master)
    if options.database:
        results = reports.build_all_reports(
            partial(catalog.read, spark, options.database)
        )
    else:
        results = reports.build_all_reports(Layer(spark, options.gold).read)
    print(*export.export_reports(spark, results, options.target), sep="\n")


def _register(options: argparse.Namespace) -> None:
    """Register the gold tables in a database of the session's catalog."""
    gold = Layer(build_session(options.master), options.gold)
    tables = [layers.gold_table(gold, name) for name in datasets.GOLD_TABLES]
    catalog.register(gold.spark, options.database, tables)


def _publish(options: argparse.Namespace) -> None:
    """Copy the layers' Parquet files to a target, in which {layer} stands for a layer's name."""
    lakehouse = _create_lakehouse(options)
    targets = {layer: options.target.replace("{layer}", layer) for layer in LAYERS}
    publish.publish(lakehouse.spark, lakehouse.locations, targets)


def _stream(options: argparse.Namespace) -> None:
    """Bring a table up to date with what came into bronze since the checkpoint."""
    spark = build_session(options.master)
    table = live.LIVE_TABLES[options.table]
    bronze = BronzeLayer(spark, options.bronze)
    target = Layer(spark, options.target)
    table.catch_up(bronze, target, options.checkpoint, buckets=options.buckets)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run one query over a landing zone or a bronze layer; show its first rows or store it."""
    query = available_queries()[options.name]
    if options.target:
        if "target" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} takes no --target")
        query = partial(query, target=options.target)
    result_df = query(build_session(options.master), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _print_statuses(runs: Mapping[str, layers.LayerRun]) -> None:
    for layer, run in runs.items():
        for table, status in run.statuses.items():
            print(f"{layer}.{table}: {status}")
