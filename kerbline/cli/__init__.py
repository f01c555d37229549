"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbline.cli import batch, live
from kerbline.sinks.streams import await_stream


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Taxi-ride and text analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for handler, option_groups in [*batch.command.registered, *live.command.registered]:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Streaming jobs block until they catch up or, with `--every`, are stopped."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"kerbline {args.job}").getOrCreate()
    query = args.run(spark, args)
    if query is not None:
        await_stream(query)
