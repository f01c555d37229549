"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.cli.options import (
    CommandRegistry,
    city_from_args,
    city_options,
    delay_option,
    duration,
    option,
    popularity_options,
    window_options,
    windows_from_args,
)
from kerbline.operators.lateness import FILE_MAX_OUT_OF_ORDERNESS, MAX_DELAY
from kerbline.sinks.streams import StreamTarget
from kerbline.sources.feeds import (
    read_socket_stream,
    read_table_stream,
    read_text_stream,
)
from kerbline.sources.ride_files import read_ride_file_stream
from kerbline.sources.tables import read_with_schema
from kerbline.storage.scratch import create_scratch_folder
from kerbline.streaming import (
    airport,
    cleansing,
    closed_windows,
    duration_learning,
    popularity,
    trips,
    words,
)

command = CommandRegistry()

input_dir_option = option("--input", "folder that files arrive in")
delay = delay_option(MAX_DELAY)
disorder = option(
    "--disorder",
    "how far out of order files may come (15m)",
    type=duration,
    default=FILE_MAX_OUT_OF_ORDERNESS,
)


def stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="output folder; rows are printed if absent")
    parser.add_argument(
        "--checkpoint", help="where progress is kept (OUTPUT/_checkpoint)"
    )
    parser.add_argument("--every", type=duration, help="keep running, at this interval")
    parser.add_argument(
        "--files-per-batch", type=int, help="most files to take at a time"
    )


def feed_options(parser: ArgumentParser) -> None:
    input_dir_option(parser)
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "csv", "orc"]
    )
    stream_options(parser)


def line_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder that text files arrive in")
    source_group.add_argument(
        "--socket", nargs=2, metavar=("HOST", "PORT"), help="a TCP text server"
    )
    stream_options(parser)


@command(feed_options, popularity_options, delay, city_options)
def live_popular_places(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report popular places as each window closes."""
    places = popularity.live_popular_places(
        _read_event_stream(spark, args),
        args.threshold,
        windows_from_args(args),
        args.delay,
        city_from_args(args),
    )
    return _build_stream_target(spark, args).append(places)


@command(feed_options, delay, city_options)
def live_terminal_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report event counts per terminal as each hourly window closes."""
    counts = airport.live_terminal_counts(
        _read_event_stream(spark, args), args.delay, city_from_args(args)
    )
    return _build_stream_target(spark, args).append(counts)


@command(feed_options, delay, city_options)
def live_busiest_terminal(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report the busiest terminal as each hourly window closes."""
    busiest_terminals = airport.live_busiest_terminal(
        _read_event_stream(spark, args), args.delay, city_from_args(args)
    )
    return _build_stream_target(spark, args).append(busiest_terminals)


@command(
    feed_options, delay_option(airport.TERMINAL_BOARD_ALLOWED_LATENESS), city_options
)
def live_terminal_board(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of each hour's busiest terminal, updated as late events arrive."""
    board = airport.live_terminal_board(
        _read_event_stream(spark, args), args.delay, city_from_args(args)
    )
    return _build_stream_target(spark, args).upsert(board, airport.BOARD_KEY)


@command(
    feed_options, option("--places", "Parquet list of named cells"), delay, city_options
)
def live_busiest_places(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report the busiest place per site as each hourly window closes."""
    places = read_with_schema(spark, args.places, "place_cells")
    busiest_places = airport.live_busiest_places(
        _read_event_stream(spark, args), places, args.delay, city_from_args(args)
    )
    return _build_stream_target(spark, args).append(busiest_places)


@command(feed_options, delay, city_options)
def live_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report pickup sessions per cell as each session closes."""
    events = _read_event_stream(spark, args)
    sessions = popularity.live_pickup_sessions(
        events, delay=args.delay, city=city_from_args(args)
    )
    return _build_stream_target(spark, args).append(sessions)


@command(feed_options, window_options, delay, city_options)
def live_free_taxis(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report where taxis have just become available as each window closes."""
    taxis = popularity.live_free_taxis(
        _read_event_stream(spark, args),
        windows_from_args(args),
        args.delay,
        city_from_args(args),
    )
    return _build_stream_target(spark, args).append(taxis)


@command(feed_options, delay, city_options)
def live_city_hours(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report the citywide total and the busiest cell as each hourly window closes."""
    events = _read_event_stream(spark, args)
    target = _build_stream_target(spark, args)
    return closed_windows.start_hourly_city_report(
        events, target, delay=args.delay, city=city_from_args(args)
    )


@command(feed_options, window_options, delay)
def live_late_events(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit late events that arrive after their windows have closed."""
    late_events = cleansing.late_events(
        _read_event_stream(spark, args), windows_from_args(args), args.delay
    )
    return _build_stream_target(spark, args).append(late_events)


@command(feed_options, disorder)
def live_dedup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate the ride event stream."""
    events = _read_event_stream(spark, args)
    target = _build_stream_target(spark, args)
    return cleansing.start_deduplicating(events, target, disorder=args.disorder)


@command(input_dir_option, stream_options, city_options)
def live_cleansing(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Filter events from ride files to rides within the city bounds."""
    lines = read_ride_file_stream(spark, args.input, args.files_per_batch)
    return cleansing.start_cleansing(
        lines, _build_stream_target(spark, args), city_from_args(args)
    )


@command(feed_options, disorder)
def live_trips(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Match pickups with drop-offs and emit each completed trip."""
    return _build_stream_target(spark, args).append(
        trips.live_trips(_read_event_stream(spark, args), disorder=args.disorder)
    )


@command(feed_options, delay)
def live_overdue_rides(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise an alert when a ride has not ended two hours after its pickup."""
    alerts = trips.live_overdue_rides(_read_event_stream(spark, args), delay=args.delay)
    return _build_stream_target(spark, args).append(alerts)


@command(feed_options, city_options)
def live_durations(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Predict each ride's duration at pickup, training online on completed rides."""
    events = _read_event_stream(spark, args)
    target = _build_stream_target(spark, args)
    return duration_learning.start_learning_durations(
        events, target, city=city_from_args(args)
    )


@command(line_options)
def live_running_word_count(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit the running count for each incoming word."""
    return words.start_running_word_count(
        _read_socket_stream(spark, args), _build_stream_target(spark, args)
    )


@command(line_options)
def live_word_totals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of total counts per word."""
    return words.start_word_totals(
        _read_socket_stream(spark, args), _build_stream_target(spark, args)
    )


@command(
    line_options,
    option("--one-in", "least share of a word (1000)", type=int, default=1000),
)
def live_frequent_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of the most frequent words using fixed-size state."""
    return words.start_frequent_words(
        _read_socket_stream(spark, args), _build_stream_target(spark, args), args.one_in
    )


@command(feed_options, popularity_options)
def live_popular_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report frequent words in a sliding window over timestamped text lines."""
    lines = _read_table_stream(spark, args, "text_lines")
    popular_words = words.live_popular_words(
        lines, args.threshold, windows_from_args(args)
    )
    return _build_stream_target(spark, args).append(popular_words)


@command(feed_options, disorder)
def live_vocabulary(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain approximate distinct word counts per channel and day from timestamped text lines."""
    estimates = words.live_vocabulary(_read_table_stream(spark, args, "text_lines"))
    return _build_stream_target(spark, args).upsert(estimates, words.VOCABULARY_KEY)


def _read_table_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_table_stream(
        spark, args.input, table_name, args.format, args.files_per_batch
    )


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table_stream(spark, args, "ride_events")


def _read_socket_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.socket is None:
        return read_text_stream(spark, args.input, args.files_per_batch)
    host, port = args.socket
    return read_socket_stream(spark, host, int(port))


def _build_stream_target(spark: SparkSession, args: Namespace) -> StreamTarget:
    checkpoint_dir = (
        args.checkpoint
        or f"{args.output or create_scratch_folder(spark, args.job)}/_checkpoint"
    )
    # A socket source has no backlog to catch up on, so it always runs with a trigger interval.
    trigger_interval = args.every or (
        duration("1s") if getattr(args, "socket", None) else None
    )
    return StreamTarget(args.output, checkpoint_dir, trigger_interval, args.job)
