"""Sinks for batch job results."""

import sys

from pyspark.sql import DataFrame

from kerbline.storage.table import Table


def write_or_print(df: DataFrame, output: str | None) -> None:
    """Overwrite the table at `output` with `df`, or print the rows if `output` is None."""
    if output is None:
        print_rows(df)
    else:
        Table(df.sparkSession, output).replace(df)


def print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated under a header, fetching one partition at a time."""
    string_df = df.select(*[df[name].cast("string") for name in df.columns])
    for i, row in enumerate(string_df.toLocalIterator(prefetchPartitions=True)):
        if i == 0:
            print(*df.columns, sep="\t")
        print(*("" if value is None else value for value in row), sep="\t")
    sys.stdout.flush()
