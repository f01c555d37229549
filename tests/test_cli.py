"""End-to-end tests of the CLI jobs, from input files to output tables and console output."""

import json

import pytest

from kerbline.catalog import REPORTS
from kerbline.cli import build_parser, live, main
from kerbline.definitions import load_sql_definition, has_sql_definition
from kerbline.plans.cells.daily_tables import estimate_taxis, hourly_cell_counts
from kerbline.plans.feed.ingest import read_ingested_events
from kerbline.plans.feed.latest_events import latest_events
from kerbline.sources.tables import SCHEMAS
from kerbline.storage.table import Table
from tests import odd_data
from tests.support import (
    EVENING_COUNTS,
    MIDTOWN,
    OUT_OF_TOWN,
    TERMINAL_CELLS,
    add_file,
    assert_same_table,
    timestamp_at,
    make_evening_events,
    make_event,
    epoch_ms_at,
    ride_line,
    collect_sorted_rows,
    sql,
    write_lines,
)

# Four lines of Hamlet, with 34 words of which 26 are distinct.
SOLILOQUY = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]


@pytest.fixture
def run(spark, capsys):
    """Run a command and return the rows that it prints."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return [
            tuple(line.split("\t")) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_hourly_terminal_counts_and_busiest_terminal(spark, run, tmp_path):
    input_path = write_lines(
        tmp_path / "rides.gz", map(ride_line, make_evening_events())
    )
    output_path = tmp_path / "out"
    run("terminal-counts", "--input", input_path, "--output", output_path)
    assert collect_sorted_rows(
        Table(spark, output_path).read(), "hour_of_day", "terminal", "ride_count"
    ) == sorted(
        (hour, f"TERMINAL_{terminal}", count)
        for hour, counts in EVENING_COUNTS.items()
        for terminal, count in counts.items()
    )
    run("busiest-terminal", "--input", input_path, "--output", output_path)
    busiest_df = Table(spark, output_path).read().sort("window_end_ms")
    assert [row[:3] for row in busiest_df.collect()] == [
        ("TERMINAL_4", 30, 20),
        ("TERMINAL_3", 39, 21),
        ("TERMINAL_3", 16, 22),
        ("TERMINAL_3", 3, 23),
        ("TERMINAL_4", 14, 0),
    ]


def test_live_busiest_terminal_matches_batch_for_closed_windows(run, tmp_path):
    add_file(tmp_path / "feed", make_evening_events())
    printed = run("live-busiest-terminal", "--input", tmp_path / "feed")
    assert sorted(row[:3] for row in printed if row[0] != "terminal") == [
        ("TERMINAL_3", "16", "22"),
        ("TERMINAL_3", "3", "23"),
        ("TERMINAL_3", "39", "21"),
        ("TERMINAL_4", "30", "20"),
    ]


def test_custom_terminals_and_time_zone(run, tmp_path):
    input_path = write_lines(
        tmp_path / "rides.csv",
        [ride_line(make_event(timestamp_at(5), cell)) for cell in (7, 8)],
    )
    city_args = ["--terminals", "North=7", "South=8", "--time-zone", "Asia/Tokyo"]
    printed = run("busiest-terminal", "--input", input_path, *city_args)
    assert printed[1:] == [("South", "1", "10", str(epoch_ms_at(60)))]


def test_popular_places_require_twenty_in_city_events_of_same_type(
    spark, run, tmp_path
):
    events = (
        [make_event(timestamp_at(60), 1)] * 20
        + [make_event(timestamp_at(60), 2)] * 19
        + [make_event(timestamp_at(60), 2, OUT_OF_TOWN)]
    )
    events += [
        make_event(timestamp_at(60), 3, is_start=is_start) for is_start in (True, False)
    ] * 10
    write_lines(
        tmp_path / "in/rides.gz", [*map(ride_line, events), *["not a ride"] * 2]
    )
    job_args = [
        "popular-places",
        "--input",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
    ]
    output_table = Table(spark, tmp_path / "out")
    run(*job_args)
    actual = collect_sorted_rows(
        output_table.read(), "cell_id", "window_end_ms", "ride_count"
    )
    assert actual == [(1, epoch_ms_at(end), 20) for end in (65, 70, 75)]
    run(*job_args, "--threshold", 19, "--window", "1h", "--slide", "1h")
    assert collect_sorted_rows(output_table.read(), "cell_id", "window_end_ms") == [
        (1, epoch_ms_at(120)),
        (2, epoch_ms_at(120)),
    ]
    quarantined = run("show", "--table", tmp_path / "out/quarantine")
    assert quarantined == [
        ("file_name", "reason", "value", "line_count"),
        ("rides.gz", "field_count", "not a ride", "2"),
    ]


def test_live_popular_places_applies_threshold_window_and_delay_options(
    spark, run, tmp_path
):
    add_file(
        tmp_path / "in",
        [
            make_event(timestamp_at(1)),
            make_event(timestamp_at(2), arrival=timestamp_at(14)),
            make_event(timestamp_at(15)),
        ],
    )
    path_args = ["--input", tmp_path / "in", "--output", tmp_path / "out"]
    run(
        "live-popular-places",
        *path_args,
        "--threshold=2",
        "--window=10m",
        "--slide=10m",
        "--delay=5m",
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(result_df, "cell_id", "window_end_ms", "ride_count") == [
        (MIDTOWN, epoch_ms_at(10), 2)
    ]


def test_backfill_corrects_live_output(spark, run, tmp_path):
    late_arrival = {"arrival": timestamp_at(30)}
    events = (
        [make_event(timestamp_at(1), 1)] * 20
        + [make_event(timestamp_at(1), 1, **late_arrival)] * 5
        + [make_event(timestamp_at(1), 3)] * 20
    )
    add_file(
        tmp_path / "in",
        [
            *events,
            *[make_event(timestamp_at(1), 2, **late_arrival)] * 20,
            make_event(timestamp_at(40)),
        ],
    )
    live_output = tmp_path / "live"
    table_path = tmp_path / "table"
    window_args = ["--window=5m"]
    run(
        "live-popular-places",
        "--input",
        tmp_path / "in",
        "--output",
        live_output,
        *window_args,
    )

    backfill_args = ["backfill-places", "--events", tmp_path / "in", *window_args]
    changes = run(*backfill_args, "--live", live_output, "--table", table_path)[1:]
    assert sorted((row[0], *row[3:]) for row in changes) == [
        ("1", "20", "25", "update"),
        ("2", "0", "20", "insert"),
    ]
    version = Table(spark, table_path).version
    assert run(*backfill_args, "--live", live_output, "--table", table_path) == []
    assert Table(spark, table_path).version == version
    corrected = collect_sorted_rows(
        Table(spark, table_path).read(), "cell_id", "ride_count"
    )
    assert corrected == [(1, 25), (2, 20), (3, 20)]
    with pytest.raises(FileExistsError, match="holds other data"):
        run(*backfill_args, "--table", live_output)
    with pytest.raises(FileNotFoundError, match="not the output of a live job"):
        run(*backfill_args, "--live", tmp_path / "in", "--table", table_path)


def test_printing_a_result_still_quarantines_invalid_lines(
    spark, run, tmp_path, caplog
):
    run(
        "terminal-counts", "--input", write_lines(tmp_path / "rides.gz", ["not a ride"])
    )
    ((quarantine_path,),) = run(
        "show", "--path", "--table", caplog.messages[-1].split()[-1]
    )
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        ("rides.gz", "field_count", "not a ride", 1)
    ]


def test_reads_json_lines_feed(run, tmp_path):
    events = [
        make_event(timestamp_at(1), TERMINAL_CELLS[2]),
        make_event(timestamp_at(61)),
    ]
    write_lines(
        tmp_path / "in/1.json", [json.dumps(row, default=str) for row in events]
    )
    printed = run(
        "live-terminal-counts", "--input", tmp_path / "in", "--format", "json"
    )
    assert printed[1:] == [("TERMINAL_2", "1", "20", str(epoch_ms_at(60)))]


def test_word_count_of_literal_lines_files_and_a_table(run, tmp_path):
    write_lines(tmp_path / "texts/play.txt.gz", SOLILOQUY)
    add_file(
        tmp_path / "table", [{"text": text} for text in [*SOLILOQUY, None]], "documents"
    )
    counts = dict(run("word-count", "--lines", *SOLILOQUY)[1:])
    assert (len(counts), sum(map(int, counts.values()))) == (26, 34)
    repeated = {word: int(count) for word, count in counts.items() if count != "1"}
    assert repeated == {"to": 4, "the": 3, "be": 2, "of": 2, "or": 2}
    assert dict(run("word-count", "--files", tmp_path / "texts")[1:]) == counts
    assert dict(run("word-count", "--table", tmp_path / "table")[1:]) == counts


def test_running_word_count_prints_every_total(run, tmp_path):
    write_lines(tmp_path / "in/1.txt", ["to be to"])
    printed = run("live-running-word-count", "--input", tmp_path / "in")
    assert sorted(printed[1:]) == [("be", "1"), ("to", "1"), ("to", "2")]


def test_socket_option_builds_line_stream_with_trigger_interval(spark):
    args = build_parser().parse_args(
        ["live-running-word-count", "--socket", "example.org", "9999"]
    )
    # The streaming query is never started, so no connection is made.
    lines_df = live._read_socket_stream(spark, args)
    assert lines_df.isStreaming and lines_df.dtypes == [("value", "string")]
    assert live._build_stream_target(spark, args).every is not None


def test_runs_report_by_name(spark, run, sample_tables, tmp_path):
    run("report", "bus_daily_coverage", "--tables", sample_tables, "--output", tmp_path)
    assert Table(spark, tmp_path).read().count() > 0


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write the edge-case tables and text files. A final event moves the watermark past the rest."""
    tables = odd_data.make_tables()
    folder = tmp_path_factory.mktemp("inputs")
    tables["ride_events"].append(make_event(timestamp_at(1440 * 400), is_start=None))
    paths = {"tables": odd_data.write_tables(folder, tables)}
    paths |= {name: f"{paths['tables']}/{name}.parquet" for name in SCHEMAS}
    for name in {row["file_name"] for row in tables["ride_lines"]}:
        file_lines = [
            row["value"] for row in tables["ride_lines"] if row["file_name"] == name
        ]
        write_lines(folder / f"files/depot{name.encode().hex()}.gz", file_lines)
    lines = [row.get("value") or "" for row in tables["text_lines"]]
    return paths | {
        "files": folder / "files",
        "texts": write_lines(folder / "texts.txt", lines),
    }


def appended(table):
    return table.spark.read.parquet(str(table.path)).drop("batch")


def loaded(table):
    events_df = read_ingested_events(table.spark, str(table.path))
    with_event_ms_df = events_df.selectExpr("*", "unix_millis(event_time) AS event_ms")
    return with_event_ms_df.drop("file_name", "event_time", "event_date")


FEED_ARGS = "--input {ride_events} --output {out}"
TEXT_ARGS = "--input {texts} --output {out}"
TABLE_ARGS = "--events {ride_events} --table {out}"
# For each report, the commands that must produce the same rows, and the reader for their output.
COMMANDS = {
    "ride_event_upsert": (
        f"merge-feed {TABLE_ARGS}; merge-lines --lines {{ride_lines}} --table {{out}}",
        latest_events,
    ),
    "cell_counts_daily_merge": (f"merge-cell-counts {TABLE_ARGS}", hourly_cell_counts),
    "popular_cells": (f"backfill-places {TABLE_ARGS}", Table.read),
    "approx_cell_taxis": (f"sketch-taxis {TABLE_ARGS}", estimate_taxis),
    "stream_terminal_hourly_counts": (f"live-terminal-counts {FEED_ARGS}", appended),
    "stream_busiest_terminal_revised": (f"live-terminal-board {FEED_ARGS}", Table.read),
    "stream_busiest_place_per_site": (
        f"live-busiest-places {FEED_ARGS} --places {{place_cells}}",
        appended,
    ),
    "stream_cell_sessions": (f"live-sessions {FEED_ARGS}", appended),
    "stream_free_taxis": (f"live-free-taxis {FEED_ARGS}", appended),
    "stream_window_all_reduce": (f"live-city-hours {FEED_ARGS}", appended),
    "stream_late_events": (f"live-late-events {FEED_ARGS}", appended),
    "stream_ride_dedup": (f"live-dedup {FEED_ARGS}", appended),
    "stream_ride_trips": (f"live-trips {FEED_ARGS}", appended),
    "stream_overdue_rides": (f"live-overdue-rides {FEED_ARGS}", appended),
    "stream_popular_words": (
        "live-popular-words --input {text_lines} --output {out}",
        appended,
    ),
    "stream_approx_vocabulary": (
        "live-vocabulary --input {text_lines} --output {out}",
        Table.read,
    ),
    "stream_word_count": (f"live-word-totals {TEXT_ARGS}", Table.read),
    "stream_approx_frequent_words": (f"live-frequent-words {TEXT_ARGS}", Table.read),
    "stream_ride_cleansing": ("live-cleansing --input {files} --output {out}", loaded),
    "ride_file_ingest": ("ingest --input {files} --output {out}", loaded),
}


@pytest.mark.parametrize("report", COMMANDS)
def test_command_is_idempotent_and_matches_report(spark, run, inputs, tmp_path, report):
    commands, reader = COMMANDS[report]
    for command in 2 * commands.split(";"):
        run(*[arg.format(**inputs, out=tmp_path / "out") for arg in command.split()])
    actual = reader(Table(spark, tmp_path / "out")).toArrow()
    if has_sql_definition(report):
        expected = sql(inputs["tables"], load_sql_definition(report)).to_arrow_table()
    else:
        expected = REPORTS[report](spark, inputs["tables"]).toArrow()
    assert actual.num_rows > 0
    assert_same_table(actual, expected.select(actual.column_names))


def test_live_durations_command_matches_report(spark, run, inputs, tmp_path):
    run("live-durations", "--input", inputs["ride_events"], "--output", tmp_path)
    report_df = REPORTS["stream_trip_duration_learning"](spark, inputs["tables"])
    columns = ["ride_id", "pickup_ms", "reason"]
    expected_df = report_df.where("learned_trips IS NOT NULL").select(columns)
    assert_same_table(
        spark.read.parquet(str(tmp_path))[columns].toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize(
    "words", ["popular-places", "popular-places --input x --window soon", "x"]
)
def test_invalid_arguments_print_usage(words, capsys):
    with pytest.raises(SystemExit):
        main(words.split())
    assert "usage: kerbline" in capsys.readouterr().err
