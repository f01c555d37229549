"""CLI commands for batch jobs."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.catalog import REPORTS
from kerbline.cli.options import (
    CommandRegistry,
    city_from_args,
    city_options,
    delay_option,
    option,
    popularity_options,
    windows_from_args,
)
from kerbline.operators.lateness import MAX_DELAY
from kerbline.plans.airport import hourly
from kerbline.plans.cells import daily_tables
from kerbline.plans.feed import latest_events
from kerbline.plans.feed.file_jobs import FileRunConfig
from kerbline.plans.feed.ingest import ingest_ride_files
from kerbline.plans.popularity import backfill, places
from kerbline.plans.text.counts import run_word_count
from kerbline.sinks.results import write_or_print, print_rows
from kerbline.sources import text
from kerbline.sources.tables import read_with_schema
from kerbline.storage.table import Table

command = CommandRegistry()

ride_files = option("--input", "a gzip or plain ride file, or a folder of them")
quarantine = option(
    "--quarantine", "table for invalid lines (OUTPUT/quarantine)", default=None
)
output_option = option(
    "--output", "result table, replaced by each run; printed if absent", default=None
)
events_option = option("--events", "Parquet file or folder of ride events")
table_option = option("--table", "folder of the stored table")


@command(ride_files, output_option, quarantine, popularity_options, city_options)
def popular_places(spark: SparkSession, args: Namespace) -> None:
    """Find the places with many pickups, or many drop-offs, in a sliding window."""
    places.run_popular_places(
        spark,
        _build_file_run(args),
        args.threshold,
        windows_from_args(args),
        city_from_args(args),
    )


@command(ride_files, output_option, quarantine, city_options)
def terminal_counts(spark: SparkSession, args: Namespace) -> None:
    """Count ride events per airport terminal and hour."""
    hourly.run_terminal_counts(spark, _build_file_run(args), city_from_args(args))


@command(ride_files, output_option, quarantine, city_options)
def busiest_terminal(spark: SparkSession, args: Namespace) -> None:
    """Find each hour's busiest airport terminal."""
    hourly.run_busiest_terminal(spark, _build_file_run(args), city_from_args(args))


def text_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="a Parquet table")
    source_group.add_argument("--files", help="a text file, or a folder of them")
    source_group.add_argument(
        "--lines", nargs="+", metavar="LINE", help="the text itself"
    )
    parser.add_argument(
        "--column", default="text", help="the table's text column (%(default)s)"
    )


@command(text_options, output_option)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count how often each word occurs."""
    if args.table:
        texts = text.read_text_column(spark, args.table, args.column)
    elif args.files:
        texts = text.read_text_files(spark, args.files)
    else:
        texts = text.literal_lines(spark, args.lines)
    run_word_count(texts, args.output)


@command(
    ride_files,
    option("--output", "folder of the event table"),
    option(
        "--strict",
        "fail on an invalid line instead of quarantining it",
        action="store_true",
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load new ride files into a typed event table."""
    ingest_ride_files(spark, args.input, args.output, args.strict)


@command(events_option, table_option)
def merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert feed messages into the event table, keeping the latest version of each event."""
    latest_events.merge_feed(_read_events(spark, args), Table(spark, args.table))


@command(
    option("--lines", "Parquet file or folder of numbered ride lines"), table_option
)
def merge_lines(spark: SparkSession, args: Namespace) -> None:
    """Upsert depot ride lines into the event table; invalid lines go to TABLE/quarantine."""
    latest_events.merge_lines(
        read_with_schema(spark, args.lines, "ride_lines"),
        Table(spark, args.table),
        Table(spark, f"{args.table}/quarantine"),
    )


@command(events_option, table_option, city_options)
def merge_cell_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge newly arrived events into the table of hourly cell counts."""
    table = Table(spark, args.table)
    daily_tables.merge_daily_loads(
        _read_events(spark, args), table, city=city_from_args(args)
    )


@command(
    events_option,
    table_option,
    option("--live", "output of live-popular-places, to start from", default=None),
    output_option,
    popularity_options,
    delay_option(MAX_DELAY),
    city_options,
)
def backfill_places(spark: SparkSession, args: Namespace) -> None:
    """Backfill the popular places table from a full recount and report the corrections."""
    city = city_from_args(args)
    published_table = Table(spark, args.table)
    if args.live:
        backfill.merge_live_output(args.live, published_table)
    events = _read_events(spark, args)
    recounted = backfill.recount_popular_places(
        events, args.threshold, windows_from_args(args), args.delay, city
    )
    write_or_print(
        backfill.apply_corrections(recounted, published_table, args.threshold, city),
        args.output,
    )


@command(events_option, table_option, city_options)
def sketch_taxis(spark: SparkSession, args: Namespace) -> None:
    """Merge events into the stored sketches of distinct taxis per cell and day."""
    daily_tables.store_taxi_sketches(
        _read_events(spark, args), Table(spark, args.table), city_from_args(args)
    )


@command(
    table_option,
    option(
        "--days",
        "first and last day (all)",
        nargs=2,
        type=date.fromisoformat,
        default=None,
    ),
    output_option,
)
def estimate_taxis(spark: SparkSession, args: Namespace) -> None:
    """Estimate the number of distinct taxis per cell from the stored sketches."""
    write_or_print(
        daily_tables.estimate_taxis(Table(spark, args.table), args.days), args.output
    )


@command(
    option("name", "one of: %(choices)s", choices=sorted(REPORTS), metavar="NAME"),
    option("--tables", "folder of the input tables"),
    output_option,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named report on a folder of tables."""
    write_or_print(REPORTS[args.name](spark, args.tables), args.output)


@command(
    table_option,
    option("--unused", "list its unused data instead", action="store_true"),
    option(
        "--path",
        "name the plain Parquet folder of a result instead",
        action="store_true",
    ),
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print the current rows of a result or stored table."""
    table = Table(spark, args.table)
    if args.unused:
        print(*table.unused_folders(), sep="\n")
    elif args.path:
        print(table.parquet_folder())
    else:
        print_rows(table.read())


def _build_file_run(args: Namespace) -> FileRunConfig:
    return FileRunConfig(args.input, args.output, args.quarantine)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_with_schema(spark, args.events, "ride_events")
