"""Column expressions shared by the operators."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, regexp_count, transform

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    If inlined in an array function's lambda, `value` would be re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the named fields of `struct_expr` as top-level columns, evaluating it only once."""
    temp_col = temp_column_name()
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_expr).withColumns(fields).drop(temp_col)
