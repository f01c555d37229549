"""Test that loads and merges are idempotent, resumable and safe to interrupt."""

import itertools
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, spark_partition_id, udf, unix_micros

from kerbline.definitions import load_sql_definition
from kerbline.plans.cells import daily_tables
from kerbline.plans.feed.ingest import (
    ingest_ride_files,
    read_ingested_events,
    read_quarantined_lines,
)
from kerbline.plans.feed.latest_events import (
    _ride_id_pruning_filter,
    latest_events,
    merge_feed,
    merge_lines,
)
from kerbline.plans.popularity.backfill import (
    apply_corrections,
    publish_on_time_counts,
    recount_popular_places,
)
from kerbline.plans.popularity.places import find_popular_places
from kerbline.sinks.streams import StreamTarget
from kerbline.sources.ride_files import (
    read_ride_files,
    read_ride_file_stream,
    write_ride_files,
)
from kerbline.sources.tables import read_events, read_table
from kerbline.storage.scratch import staged
from kerbline.storage.table import Table
from tests.support import (
    MIDTOWN,
    assert_same_table,
    timestamp_at,
    make_event,
    make_df,
    epoch_ms_at,
    ride_line,
    collect_sorted_rows,
    sql,
    write_lines,
)

# Synthetic malformed line used by these tests.
TRUNCATED_LINE = " 7,true,2024-01-01T\r"


def test_multipart_ride_files_round_trip(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.setattr("kerbline.sources.ride_files.MIN_PART_LINES", 40)
    lines_df = read_table(spark, odd_tables, "ride_lines")
    write_ride_files(lines_df, str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/file=a.csv.gz/*.gz"))) > 2
    result_df = read_ride_files(spark, str(tmp_path / "files"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        lines_df, "file_name", "value"
    )


def test_ingests_single_and_multipart_files_together(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "events")
    for ride_id, name in enumerate(
        ["file=big%201.gz/part-0.gz", "whole.gz", "depot/100% 2.gz"]
    ):
        write_lines(
            input_dir / name, [ride_line(make_event(timestamp_at(), ride_id=ride_id))]
        )
    ingest_ride_files(spark, str(input_dir), output_dir)
    expected = [("100% 2.gz",), ("big 1.gz",), ("whole.gz",)]
    assert (
        collect_sorted_rows(read_ingested_events(spark, output_dir), "file_name")
        == expected
    )
    assert (
        collect_sorted_rows(read_ride_files(spark, str(input_dir)), "file_name")
        == expected
    )


def test_single_gzip_file_is_repartitioned_across_all_cores(spark, tmp_path):
    lines_df = read_ride_file_stream(
        spark, write_lines(tmp_path / "in/big.gz", range(5000))
    )
    target = StreamTarget(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    target.append(
        lines_df.select(spark_partition_id().alias("task"))
    ).awaitTermination()
    num_partitions = spark.read.parquet(target.output).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_ingests_each_file_once_by_file_or_directory_path(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "events")
    first_file = write_lines(
        input_dir / "day 1+[a].csv.gz",
        [ride_line(make_event(timestamp_at(-1))), TRUNCATED_LINE],
    )
    write_lines(
        input_dir / "day2.csv.gz",
        [ride_line(make_event(timestamp_at(1), ride_id=2))] * 2,
    )
    ingest_ride_files(spark, first_file, output_dir)
    assert read_ingested_events(spark, output_dir).count() == 1
    for _ in range(2):
        ingest_ride_files(spark, str(input_dir), output_dir)
    assert collect_sorted_rows(
        read_ingested_events(spark, output_dir), "file_name", "ride_id", "event_date"
    ) == [
        ("day 1+[a].csv.gz", 1, date(2023, 12, 31)),
        ("day2.csv.gz", 2, date(2024, 1, 1)),
        ("day2.csv.gz", 2, date(2024, 1, 1)),
    ]
    quarantined_df = read_quarantined_lines(spark, output_dir)
    assert collect_sorted_rows(quarantined_df) == [
        ("day 1+[a].csv.gz", "field_count", TRUNCATED_LINE)
    ]
    assert (tmp_path / "events/status=loaded/event_date=2023-12-31").is_dir()


def test_strict_ingest_fails_on_invalid_line_without_adding_rows(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "events")
    write_lines(input_dir / "good.gz", [ride_line(make_event(timestamp_at()))])
    ingest_ride_files(spark, str(input_dir), output_dir, strict=True)
    write_lines(
        input_dir / "bad.gz", [ride_line(make_event(timestamp_at())), TRUNCATED_LINE]
    )
    with pytest.raises(
        StreamingQueryException, match=r"invalid line in bad.gz \(field_count\)"
    ):
        ingest_ride_files(spark, str(input_dir), output_dir, strict=True)
    assert read_ingested_events(spark, output_dir).count() == 1
    ingest_ride_files(spark, str(input_dir), output_dir)
    assert read_ingested_events(spark, output_dir).count() == 2
    assert read_quarantined_lines(spark, output_dir).count() == 1


def test_file_lines_are_upserted_into_feed_idempotently(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/events")
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    null_time_event = make_event(None, arrival=timestamp_at())
    feed_df = make_df(
        spark,
        [
            make_event(timestamp_at(1), ride_id=1),
            make_event(timestamp_at(2), ride_id=2),
            null_time_event,
        ],
    )
    values = [
        ride_line(make_event(timestamp_at(m), ride_id=n))
        for m, n in [(9, 2), (5, 2), (3, 3)]
    ] + [TRUNCATED_LINE]
    line_rows = [
        {"line_id": n, "file_name": "f.gz", "value": v} for n, v in enumerate(values)
    ]
    lines_df = make_df(spark, line_rows, "ride_lines")
    for _ in range(2):
        merge_feed(feed_df, table)
        merge_lines(lines_df, table, quarantine)
        merge_lines(lines_df.where("line_id = 0"), table, quarantine)
        assert (table.version, quarantine.version) == (2, 1)
        assert collect_sorted_rows(
            latest_events(table), "ride_id", "event_ms", "origin"
        ) == [
            (1, epoch_ms_at(1), "feed"),
            (2, epoch_ms_at(5), "file"),
            (3, epoch_ms_at(3), "file"),
        ]
        assert collect_sorted_rows(quarantine.read()) == [
            (3, "f.gz", "field_count", TRUNCATED_LINE)
        ]


def test_small_merge_prunes_files_by_ride_id(spark, tmp_path, configure, capsys):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Table(spark, str(tmp_path))
    merge_feed(
        make_df(
            spark,
            [make_event(timestamp_at(), ride_id=n * 37 % 4000) for n in range(4000)],
        ),
        table,
    )
    updates_df = make_df(
        spark, [make_event(timestamp_at(1), ride_id=n) for n in (3, 40, 3990)]
    )
    pruned_df = table.read().where(_ride_id_pruning_filter(updates_df))
    pruned_df.explain("formatted")
    assert "LessThanOrEqual(ride_id,40)" in capsys.readouterr().out
    assert len(pruned_df.inputFiles()) == 8
    assert pruned_df.select(input_file_name()).distinct().count() == 2


def test_initial_load_scans_input_once_and_merge_scans_it_three_times(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_read = spark.sparkContext.accumulator(0)

    def with_read_counter(df):
        count_read = udf(
            lambda: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.where(count_read())

    @contextmanager
    def stage_with_read_counter(df):
        with staged(df) as staged_df:
            yield with_read_counter(staged_df)

    monkeypatch.setattr(
        "kerbline.plans.feed.latest_events.staged", stage_with_read_counter
    )
    table = Table(spark, str(tmp_path))
    for minute, expected_scans in ((1, 1), (2, 3)):
        rows_read.value = 0
        feed_df = make_df(
            spark, [make_event(timestamp_at(minute), ride_id=n) for n in range(100)]
        )
        merge_feed(with_read_counter(feed_df), table)
        assert rows_read.value == 100 * expected_scans
        assert (
            collect_sorted_rows(latest_events(table), "event_ms")
            == [(epoch_ms_at(minute),)] * 100
        )


def test_merge_handles_null_ids_duplicates_and_empty_input(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/events")
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    ride_ids = (None, -(2**63), 2**63 - 1)
    feed_rows = [
        make_event(timestamp_at(minute), ride_id=n)
        for n in ride_ids
        for minute in (1, 2, 2)
    ]
    merge_feed(
        make_df(spark, [*feed_rows, make_event(timestamp_at(9), is_start=None)]), table
    )
    merge_feed(make_df(spark, []), table)
    merge_feed(
        make_df(spark, [make_event(timestamp_at(1), ride_id=n) for n in ride_ids[1:]]),
        table,
    )
    invalid_rows = [
        {"line_id": n, "file_name": "f.gz", "value": v}
        for n, v in enumerate([None, ""])
    ]
    merge_lines(make_df(spark, invalid_rows, "ride_lines"), table, quarantine)
    assert (table.version, quarantine.read().count()) == (1, 2)
    merge_feed(make_df(spark, [make_event(timestamp_at(3), ride_id=None)] * 2), table)
    merged_rows = (
        latest_events(table).select("ride_id", "event_ms").orderBy("ride_id").collect()
    )
    assert merged_rows == list(
        zip(ride_ids, (epoch_ms_at(3), epoch_ms_at(2), epoch_ms_at(2)), strict=True)
    )


def test_incremental_loads_with_arbitrary_splits_match_full_load(
    spark, odd_tables, tmp_path
):
    events_df = read_events(spark, odd_tables).withColumn(
        "at", unix_micros("arrival_time")
    )
    boundaries = [0, *events_df.approxQuantile("at", [0.1, 0.15, 0.6], 0), 2**62]
    batches = [
        events_df.where(f"{start} <= at AND at < {end}")
        for start, end in itertools.pairwise(boundaries)
    ]
    counts = Table(spark, f"{tmp_path}/counts")
    sketches = Table(spark, f"{tmp_path}/sketches")
    for batch_df in (
        batches[0],
        batches[2],
        batches[0].union(batches[1]),
        batches[3],
        batches[1],
        events_df,
    ):
        daily_tables.merge_daily_loads(batch_df, counts)
        if batch_df is not events_df:
            daily_tables.store_taxi_sketches(batch_df, sketches)
    expected_counts = sql(
        odd_tables, load_sql_definition("cell_counts_daily_merge")
    ).to_arrow_table()
    assert_same_table(
        daily_tables.hourly_cell_counts(counts).toArrow(), expected_counts
    )
    expected_estimates_df = daily_tables.approx_cell_taxis(spark, odd_tables)
    assert collect_sorted_rows(
        daily_tables.estimate_taxis(sketches)
    ) == collect_sorted_rows(expected_estimates_df)


def test_daily_loads_resume_after_interruption_and_apply_exactly_once(
    spark, tmp_path, monkeypatch
):
    minutes_per_day = 1440
    rows = [
        make_event(timestamp_at(10)),
        make_event(timestamp_at(minutes_per_day + 10)),
        make_event(
            timestamp_at(20), is_start=False, arrival=timestamp_at(2 * minutes_per_day)
        ),
        make_event(timestamp_at(3 * minutes_per_day), (0.0, 0.0)),
    ]
    table = Table(spark, str(tmp_path))
    original_commit = Table._commit

    def fail_on_second_load(self, version):
        if len(version.progress.get("loads", ())) == 2:
            raise InterruptedError
        original_commit(self, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_on_second_load)
        daily_tables.merge_daily_loads(make_df(spark, rows), table, loads_per_commit=1)
    assert table.read().count() == 1

    # Omit the first day's events from the input so their counts cannot be recomputed.
    resumed_dates = daily_tables.merge_daily_loads(
        make_df(spark, rows[1:]), table, loads_per_commit=1
    )
    assert resumed_dates == [date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 4)]
    assert daily_tables.merge_daily_loads(make_df(spark, rows), table) == []
    assert collect_sorted_rows(daily_tables.hourly_cell_counts(table)) == [
        (MIDTOWN, epoch_ms_at(60), 1, 1, 2, date(2024, 1, 3)),
        (MIDTOWN, epoch_ms_at(minutes_per_day + 60), 1, 0, 1, date(2024, 1, 2)),
    ]


def test_backfill_matches_full_recompute_and_is_idempotent(spark, odd_tables, tmp_path):
    events_df = read_events(spark, odd_tables)
    published = Table(spark, str(tmp_path))
    expected = collect_sorted_rows(find_popular_places(events_df))
    publish_on_time_counts(recount_popular_places(events_df), published)
    assert collect_sorted_rows(published.read()) != expected
    change_kinds_df = (
        apply_corrections(recount_popular_places(events_df), published)
        .select("change_kind")
        .distinct()
    )
    assert collect_sorted_rows(change_kinds_df) == [("insert",), ("update",)]
    assert apply_corrections(recount_popular_places(events_df), published).isEmpty()
    assert (collect_sorted_rows(published.read()), published.version) == (expected, 2)
