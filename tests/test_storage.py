"""Test that table writes are atomic and cleanup only deletes data written in the same run."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from kerbline.storage import table as table_module
from kerbline.storage.scratch import (
    checkpoint_to_parquet,
    create_scratch_folder,
    get_checkpoint_folder,
    staged,
)
from kerbline.storage.table import Table
from tests.support import collect_sorted_rows


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, v int").coalesce(1)


def test_replace_supersedes_old_rows_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    Table(spark, str(tmp_path)).replace(pairs(spark, ("b", 2)))
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(snapshot_df)) == (
        [("b", 2)],
        [("a", 1)],
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert len(table.unused_folders()) == 1
    assert collect_sorted_rows(spark.read.parquet(table.parquet_folder())) == [("b", 2)]


def test_current_version_lookup_uses_bounded_directory_listings(spark, tmp_path):
    path = tmp_path / "odd [name], {1}"
    for run in range(1, 251):
        Table(spark, path).note({"run": run})
    # Simulate a run interrupted after creating a version directory but before writing its file.
    (path / "versions/v00/00/03").mkdir()
    assert (Table(spark, path).version, Table(spark, path).progress) == (
        250,
        {"run": 250},
    )
    assert (
        max(len(list(folder.glob("[!.]*"))) for folder in tmp_path.glob("**/")) == 100
    )


def test_upsert_replaces_rows_by_null_safe_key(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.upsert(pairs(spark, ("a", 1), ("b", 1), (None, 1)), ["k"])
    table.upsert(pairs(spark, ("a", 2), (None, 2)), ["k"])
    table.upsert(pairs(spark, ("a", None), ("c", 3)), ["k"])
    table.upsert(pairs(spark), ["k"])
    assert sorted(table.read().collect(), key=str) == [
        ("a", None),
        ("b", 1),
        ("c", 3),
        (None, 2),
    ]
    assert table.version == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.upsert(pairs(spark, ("a", 1)), ["k"], {"step": 1})
    failing_df = spark.range(100).select(
        col("id").cast("string").alias("k"), lit(2).alias("v")
    )
    failing_df = failing_df.where(assert_true(col("k") != "99", "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, ["k"], {"step": 2})
    assert (collect_sorted_rows(table.read()), table.progress) == (
        [("a", 1)],
        {"step": 1},
    )


def test_long_run_compacts_upserts_and_deletes_only_its_own_stale_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    monkeypatch.setattr(table_module, "RETAINED_VERSIONS", 2)
    expected = {str(n): 0 for n in range(10)}
    Table(spark, str(tmp_path)).upsert(pairs(spark, *expected.items()), ["k"])
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = Table(spark, str(tmp_path))
    for step in range(1, 11):
        expected[str(step * 5 % 12)] = step
        table.upsert(pairs(spark, (str(step * 5 % 12), step)), ["k"], {"step": step})
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert str(previous_run_dir) in table.unused_folders()
    assert len(list((tmp_path / "data").iterdir())) <= 5


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace_partitions(pairs(spark, ("a", 1), ("b", 2), ("c", 2)), col("v"))
    table.replace_partitions(pairs(spark, ("d", 2), ("e", 3)), col("v"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("d", 2), ("e", 3)]
    assert collect_sorted_rows(table.read(partitions=[1, 3, 4])) == [("a", 1), ("e", 3)]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert str(create_scratch_folder(spark, "test")).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_parquet_checkpoint_has_accurate_size_estimate(spark, capsys):
    df = spark.range(1000)
    for _ in range(3):
        df = checkpoint_to_parquet(df.join(df, "id").join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
