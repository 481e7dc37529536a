"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from zellige.errors import ConfigurationError, ZelligeError
from zellige.plans.etl import run_etl
from zellige.plans.rules import CORRECTED_RULES, STANDARD_RULES
from zellige.plans.schema import FEED
from zellige.plans.staging import import_listings
from zellige.plans.updates import merge_updates
from zellige.queries import (
    audits,
    checks,
    cleaning,
    dashboards,
    learning,
    loading,
    profiling,
    streams,
    updates,
)
from zellige.session import start_session
from zellige.sources.database import URL_VARIABLE, Database
from zellige.sources.tables import TableFolder
from zellige.streaming.batches import stream_table
from zellige.streaming.ingest import StagingStream
from zellige.streaming.warehouse import StreamingWarehouse

logger = logging.getLogger("zellige")

_QUERY_MODULES = (
    profiling,
    cleaning,
    audits,
    loading,
    checks,
    updates,
    dashboards,
    streams,
    learning,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.run(spark or start_session(), arguments)
    except ZelligeError as error:
        logger.error("%s", error)
        return 1
    return 0


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _etl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    database = Database.from_environment() if arguments.database else None
    if arguments.database and database is None:
        raise ConfigurationError(f"--database needs the variable {URL_VARIABLE}")
    options = {
        "strict": arguments.strict,
        "date_pattern": arguments.date_pattern,
        "database": database,
    }
    run_etl(spark, arguments.csv_folder, arguments.output, arguments.rules, **options)


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    import_listings(arguments.csv_folder, TableFolder(spark, arguments.output))


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed_df = TableFolder(spark, arguments.feed_folder).read(FEED)
    merge_updates(
        TableFolder(spark, arguments.warehouse),
        feed_df,
        TableFolder(spark, arguments.output),
        arguments.rules,
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stream = StagingStream(TableFolder(spark, arguments.output))
    stream.start(arguments.csv_folder, interval=arguments.every).awaitTermination()


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = StreamingWarehouse(
        TableFolder(spark, arguments.output), arguments.rules
    )
    warehouse.copy_from(TableFolder(spark, arguments.warehouse))
    warehouse.start(
        stream_table(TableFolder(spark, arguments.feed_folder), FEED), arguments.every
    ).awaitTermination()


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    fact_count = StreamingWarehouse(TableFolder(spark, arguments.followed)).snapshot(
        TableFolder(spark, arguments.output)
    )
    logger.info("%d facts stored", fact_count)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = get_available_queries()[arguments.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark,
        arguments.data_folder,
        **({"output_dir": arguments.output} if writes_tables else {}),
    )
    if arguments.output:
        result_df = (
            TableFolder(spark, arguments.output)
            .subfolder("results")
            .replace(arguments.name, result_df)
            .rows
        )
    result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zellige", description="Clean, load and report on property listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    etl_parser = add_command(
        "etl",
        _etl,
        "load CSV exports into a checked star schema",
        "csv_folder",
        "output",
    )
    etl_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on any flawed row instead of setting it aside",
    )
    etl_parser.add_argument(
        "--date-pattern",
        help="the exports' date format if it is not yyyy-MM-dd, such as dd/MM/yyyy",
    )
    etl_parser.add_argument(
        "--database",
        action="store_true",
        help=f"also copy the tables to the database at ${URL_VARIABLE}",
    )

    add_command(
        "import",
        _import,
        "store CSV exports as the typed table that queries read",
        "csv_folder",
        "output",
    )
    merge_parser = add_command(
        "merge",
        _merge,
        "merge the change feed into a warehouse",
        "warehouse",
        "feed_folder",
        "output",
    )
    ingest_parser = add_command(
        "ingest", _ingest, "stage CSV exports as they arrive", "csv_folder", "output"
    )
    follow_parser = add_command(
        "follow",
        _follow,
        "keep a warehouse current from the feed",
        "warehouse",
        "feed_folder",
        "output",
    )
    add_command(
        "snapshot",
        _snapshot,
        "store a followed warehouse as plain tables",
        "followed",
        "output",
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query and show its first rows"
    )
    query_parser.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_folder")
    query_parser.add_argument(
        "--output",
        help="a folder for the whole result, and for any tables that the query stores",
    )

    for load_parser in (etl_parser, merge_parser, follow_parser):
        help_text = "use the rules under which every fact describes its own property"
        load_parser.add_argument(
            "--corrected",
            dest="rules",
            action="store_const",
            const=CORRECTED_RULES,
            default=STANDARD_RULES,
            help=help_text,
        )
    for stream_parser in (ingest_parser, follow_parser):
        stream_parser.add_argument(
            "--every",
            help="keep running at this interval, such as '5 minutes'; else just catch up",
        )
    return parser
