"""Apply one operator to a corpus: `python -m kerbline.llm NAME --tables FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbline.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="kerbline.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="NAME", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            job_parser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            job_parser.add_argument(
                "--tables", required=True, help="folder of the input tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="new folder for the Parquet result"
            )
            job_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kerbline {args.job}").getOrCreate()
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
