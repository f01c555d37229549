"""Parsing and validation of ride file lines.

A line has seven unquoted, comma-separated fields, which may be padded with ASCII whitespace:

    ride_id,is_start,event_time,start_lon,start_lat,end_lon,end_lat
    7,true,2024-11-01T21:49:33-04:00,-73.964790,40.776787,-73.990997,40.753258

The timestamp must be valid and include `Z` or a UTC offset. An empty coordinate is parsed as null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    inline,
    raise_error,
    size,
    split,
    struct,
    when,
)

VALID = "valid"
COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")
EVENT_COLUMNS = ("ride_id", "is_start", "event_time", *COORDINATES)

# Field patterns. Possessive quantifiers keep matching time linear on long malformed lines.
_RIDE_ID = r"\d{1,18}+"
_IS_START = r"(?i:true|false)"
_EVENT_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"
_COORDINATE = r"(?:-?\d++(?:\.\d++)?+)?+"
# Fast path: most lines have no padding or empty fields and match this stricter pattern much faster.
_PLAIN_LINE = rf"\A{_RIDE_ID},(?:true|false),{_EVENT_TIME}" + r",-?\d+\.\d+" * 4 + r"\z"


def _build_line_regex(*field_patterns: str) -> str:
    return r"\A" + ",".join(rf"\s*+{pattern}\s*+" for pattern in field_patterns) + r"\z"


def with_validation_outcome(lines: DataFrame) -> DataFrame:
    """Validate the line in `value` and add `outcome`: `valid` or the first rejection reason.

    Also adds the split `fields` and the parsed `event_time`, which validation already computes.
    """
    line = col("value")
    fields = col("fields")
    event_time = col("event_time")
    is_well_formed = line.rlike(
        _build_line_regex(_RIDE_ID, _IS_START, _EVENT_TIME, *[_COORDINATE] * 4)
    )
    outcome = (
        when(event_time.isNotNull() & (line.rlike(_PLAIN_LINE) | is_well_formed), VALID)
        .when(line.rlike(_build_line_regex("")), "blank")
        .when(size(fields) != len(EVENT_COLUMNS), "field_count")
        .when(~get(fields, 0).rlike(_build_line_regex(_RIDE_ID)), "bad_ride_id")
        .when(~get(fields, 1).rlike(_build_line_regex(_IS_START)), "bad_is_start")
        .when(
            event_time.isNull() | ~get(fields, 2).rlike(_build_line_regex(_EVENT_TIME)),
            "bad_event_time",
        )
        .otherwise("bad_coordinate")
    )
    return (
        lines.withColumn("fields", split(line, ","))
        .withColumn("event_time", get(fields, 2).try_cast("timestamp_ltz"))
        .withColumn("outcome", outcome)
    )


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace `value` with the typed event columns, `reason` and `refused_line`.

    Valid lines populate the event columns; invalid lines populate `reason` and `refused_line`.
    With `strict`, an invalid line fails the job instead. Supports batch and streaming DataFrames.
    """
    is_valid = col("outcome") == VALID

    def parse_field(index: int, data_type: str) -> Column:
        return when(is_valid, get("fields", index).try_cast(data_type)).alias(
            EVENT_COLUMNS[index]
        )

    error_message = format_string(
        "invalid line in %s (%s): %s", "file_name", "outcome", "value"
    )
    reason = raise_error(error_message).cast("string") if strict else col("outcome")
    parsed = struct(
        parse_field(0, "bigint"),
        parse_field(1, "boolean"),
        when(is_valid, col("event_time")).alias("event_time"),
        *[parse_field(index, "float") for index in range(3, 7)],
        when(~is_valid, reason).alias("reason"),
        when(~is_valid, col("value")).alias("refused_line"),
    )
    # Spark doesn't push filters through a generator, so each line is parsed only once regardless
    # of how many downstream filters reference its fields.
    passthrough_columns = [name for name in lines.columns if name != "value"]
    return with_validation_outcome(lines).select(
        *passthrough_columns, inline(array(parsed))
    )


def select_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the events parsed from valid lines."""
    return parsed.where(col("reason").isNull()).drop("reason", "refused_line")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text in `value` and their rejection `reason`."""
    return (
        parsed.where(col("reason").isNotNull())
        .drop(*EVENT_COLUMNS)
        .withColumnRenamed("refused_line", "value")
    )
