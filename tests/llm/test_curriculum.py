import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbline.llm.columns import word_count
from kerbline.llm.curriculum import (
    assign_positions,
    build_round_robin_recipe,
    build_training_order,
    with_sequence_number,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    column,
    make_documents_df,
    words_of,
)


def make_doc_sizes_df(spark, sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id bigint, source string, size bigint"
    ).cache()


def make_recipe_df(spark, *entries):
    return spark.createDataFrame(
        entries, "source string, weight double, schedule array<double>"
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    counts_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "size", word_count()
    )
    assert column(counts_df, "size") == [
        len(words_of(text)) for text in EDGE_CASE_TEXTS
    ]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # By code point the order is B, a, b, é, null, so the weights are 1, 2, 3, 1, 2.
    sizes = {
        "B": [10] * 80,
        "a": [5, 5, 0, None],
        "b": [10] * 14,
        "é": [0],
        None: [10] * 5,
    }
    docs_df = make_doc_sizes_df(spark, sizes)
    rows = assign_positions(docs_df, build_round_robin_recipe(docs_df)).collect()
    targets = {"B": 400, "a": 30, "b": 420, "é": 0, None: 150}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {
        s: sum(row.taken for row in rows if row.source == s) for s in sizes
    } == targets
    assert all(row.taken == (row.size or 0) * len(row.positions) for row in rows)
    assert max(len(row.positions) for row in rows) == 3


def test_cumulative_tokens_match_schedule_integral(spark):
    rng = random.Random(0)
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 1.0],
        "pause": [1.0, 0.0, 0.0, 3.0],
    }
    docs_df = make_doc_sizes_df(
        spark, {source: [rng.randint(1, 9) for _ in range(300)] for source in schedules}
    )
    entries = [
        (source, 1.0 + 2 * i, schedule)
        for i, (source, schedule) in enumerate(schedules.items())
    ]
    ordered_rows = build_training_order(
        assign_positions(docs_df, make_recipe_df(spark, *entries))
    ).collect()

    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    grid = np.linspace(0, 1, 200_001)
    for source, schedule in schedules.items():
        source_rows = [row for row in ordered_rows if row.source == source]
        integral = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule).cumsum()
        expected_tokens = (
            np.interp(
                [row.position for row in source_rows], grid, integral / integral[-1]
            )
            * source_rows[0].target
        )
        sizes = np.array([row.size for row in source_rows])
        assert expected_tokens == pytest.approx(sizes.cumsum() - sizes / 2, abs=0.1)
        assert abs(sizes.sum() - source_rows[0].target) <= 4.5
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_sources_meet_token_targets_despite_long_documents(spark):
    rng = random.Random(0)
    sizes = {
        f"s{n}": [3000, 2000, *rng.choices(range(20, 200), k=50)] for n in range(30)
    }
    docs_df = make_doc_sizes_df(spark, sizes)
    by_source = assign_positions(
        docs_df, build_round_robin_recipe(docs_df), budget=0.9
    ).groupBy("source", "target")
    for _, target, sampled_tokens in by_source.sum("taken").collect():
        assert sampled_tokens == pytest.approx(target, rel=0.015)


def test_training_order_is_stable_across_repartition_and_parquet_round_trip(
    spark, tmp_path, monkeypatch, configure
):
    docs_df = make_doc_sizes_df(spark, {"hot": [3] * 400, "other": [7] * 90})
    expected = build_training_order(
        assign_positions(docs_df, build_round_robin_recipe(docs_df))
    ).collect()

    monkeypatch.setattr("kerbline.llm.curriculum.BLOCKS_PER_PARTITION", 1)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_df = docs_df.repartition(5)
    build_training_order(
        assign_positions(repartitioned_df, build_round_robin_recipe(repartitioned_df))
    ).write.parquet(f"{tmp_path}/mix")
    stored_df = with_sequence_number(spark.read.parquet(f"{tmp_path}/mix"))
    assert len(stored_df.inputFiles()) > 2
    assert column(stored_df, "doc_id", "sequence_number") == [
        row.doc_id for row in expected
    ]
    assert column(stored_df, "sequence_number", "sequence_number") == list(
        range(len(expected))
    )
    assert set(column(with_sequence_number(docs_df), "sequence_number")) == {None}


def test_part_files_sort_numerically_beyond_zero_padding(spark, tmp_path):
    part_names = ["00002-x-c999", "00002-x-c1000", "99999-x-c000", "100000-x-c000"]
    for doc_id, name in enumerate(part_names):
        pq.write_table(
            pa.table({"doc_id": [doc_id]}), tmp_path / f"part-{name}.parquet"
        )
    stored_df = with_sequence_number(spark.read.parquet(str(tmp_path)))
    assert column(stored_df, "sequence_number") == [0, 1, 2, 3]


def test_assigns_round_robin_weights_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(500).selectExpr("nullif(string(id % 250), '7') AS source")
    assert column(build_round_robin_recipe(docs_df), "weight", "source") == [
        1 + n % 3 for n in range(250)
    ]


def test_handles_invalid_duplicate_and_missing_recipe_entries(spark):
    docs_df = make_doc_sizes_df(
        spark,
        {source: [10] * 10 for source in ("flat", "short", "none", "zero", "unlisted")},
    )
    entries = [
        ("flat", 1.0, None),
        ("short", 1.0, [0.0]),
        ("none", None, None),
        ("zero", 0.0, []),
    ]
    tokens_by_source = Counter()
    for row in assign_positions(
        docs_df, make_recipe_df(spark, *entries, entries[0])
    ).collect():
        tokens_by_source[row.source] += row.taken
    assert tokens_by_source == {
        "flat": 250,
        "short": 250,
        "none": 0,
        "zero": 0,
        "unlisted": 0,
    }


def test_handles_edge_case_rows_and_columns(spark):
    assert_adds_columns(
        lambda df: assign_positions(df, build_round_robin_recipe(df)),
        make_doc_sizes_df(spark, {"a": [1, 0, None, 10**12], None: [4, 4]}),
        ["source_size", "target", "taken", "positions"],
    )
