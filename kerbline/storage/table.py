"""A versioned Parquet table with atomic overwrites and upserts.

Spark writes each change to a new folder under `data/`. The change is committed by adding a small
numbered manifest under `versions/` that lists the table's data folders; the highest number is the
current version. A job that stops before committing leaves the table unchanged. Concurrent writers
are not supported.

Manifests are stored in a folder tree with at most 100 entries per folder, so looking up the current
version takes constant time regardless of the length of the table's history.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import operator
from collections import deque
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from kerbline.storage.paths import OwnedPath, SharedPath

# Pending upserts are compacted once their number exceeds this limit.
MAX_PENDING_UPSERTS = 12
# A long-running writer retains this many of its versions for queries that are still reading them.
RETAINED_VERSIONS = 50


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str = ""
    key: Sequence[str] = ()
    folders: Sequence[str] = ()
    progress: Mapping[str, Any] = dataclasses.field(default_factory=dict)


class Table:
    """A versioned table stored at `path`.

    Every write accepts optional `progress` metadata, such as the loads applied so far. It is
    committed atomically with the data, so a job can safely resume or rerun.
    """

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        self.spark = spark
        self.path = SharedPath(spark, str(path))
        self._own_versions: deque[tuple[_Version, OwnedPath]] = deque()
        self._own_folders: dict[str, OwnedPath] = {}

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table doesn't exist yet."""
        return self._current().number

    @property
    def progress(self) -> Mapping[str, Any]:
        return self._current().progress

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partition values."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = current.folders
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _partition_of(folder) in partition_values
            ]
        if not current.key or len(folders) < 2:
            return self._scan(current, folders)
        base = self._scan(current, folders[:1])
        changes = self._latest_rows(current, folders[1:])
        return _join_on_key(base, changes, current.key, "left_anti").unionByName(
            changes
        )

    def parquet_folder(self) -> str:
        """Return the single folder holding the current rows, for use by any Parquet reader."""
        current = self._current()
        if len(current.folders) != 1:
            raise ValueError(
                f"the rows of {self.path} are not in one folder; use `read`"
            )
        return f"{self.path}/{current.folders[0]}"

    def note(self, progress: Mapping[str, Any]) -> None:
        """Commit new progress metadata without changing the data."""
        current = self._current()
        self._commit(
            dataclasses.replace(current, number=current.number + 1, progress=progress)
        )

    def create(self, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.version:
            self._commit(_Version(1, schema.json(), key))

    def replace(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the entire table with `rows`."""
        number = self.version + 1
        self._commit(
            _Version(
                number, rows.schema.json(), (), [self._write(rows)], progress or {}
            )
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        by: Column,
        progress: Mapping[str, Any] | None = None,
        drop: Collection[object] = (),
    ) -> None:
        """Overwrite the partitions present in `rows` and remove existing ones listed in `drop`.

        `by` is the partition expression and must evaluate to a date or an integer.
        """
        current = self._current()
        root = self._write(rows.withColumn("part", by), partition_by=["part"])
        new_folders = [f"{root}/{name}" for name in (self.path / root).names()]
        replaced = {*map(_partition_of, new_folders), *map(str, drop)}
        retained_folders = [
            folder
            for folder in current.folders
            if _partition_of(folder) not in replaced
        ]
        progress = current.progress if progress is None else progress
        self._commit(
            _Version(
                current.number + 1,
                rows.schema.json(),
                (),
                retained_folders + new_folders,
                progress,
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by `key`, replacing existing rows with the same key.

        Apart from compaction, only `rows` are written, so cost scales with the size of the change
        rather than the size of the table.
        """
        current = self._current()
        new_folder = self._write(rows)
        new_version = _Version(
            current.number + 1,
            rows.schema.json(),
            key,
            [*current.folders, new_folder],
            current.progress if progress is None else progress,
        )
        if (
            current.number
            and progress is None
            and self._scan(new_version, [new_folder]).isEmpty()
        ):
            self._discard_own([new_folder])
        elif len(new_version.folders) > MAX_PENDING_UPSERTS + 1:
            self._commit(self._folded(new_version))
            self._discard_own([new_folder])
        else:
            self._commit(new_version)

    def unused_folders(self) -> list[str]:
        """List data folders that the current version doesn't reference.

        They are safe to delete once no job is using the table.
        """
        referenced = _root_folders(self._current().folders)
        all_folders = (f"data/{name}" for name in (self.path / "data").names())
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _current(self) -> _Version:
        manifest = _last_file(self.path / "versions")
        return _Version(**json.loads(manifest.read_text())) if manifest else _Version()

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(version.schema)))
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _latest_rows(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, with later `folders` taking precedence."""
        first_df = self._scan(version, folders[:1])
        rows = first_df.withColumn("_order", lit(0))
        for order, folder in enumerate(folders[1:], start=1):
            rows = rows.union(
                self._scan(version, [folder]).withColumn("_order", lit(order))
            )
        if len(folders) > 1:
            latest_values = [
                max_by(c, "_order").alias(c)
                for c in first_df.columns
                if c not in version.key
            ]
            rows = rows.groupBy(*version.key).agg(F.max("_order"), *latest_values)
        return rows.select(*first_df.columns)

    def _folded(self, version: _Version) -> _Version:
        """Compact the upserts, merging in the base once they reach half its row count."""
        base = list(version.folders[:1])
        upserts = version.folders[1:]
        if (
            2 * self._scan(version, upserts).count()
            >= self._scan(version, base).count()
        ):
            base, upserts = [], version.folders
        compacted_folder = self._write(
            self._latest_rows(version, upserts).orderBy(*version.key)
        )
        return dataclasses.replace(version, folders=[*base, compacted_folder])

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        output_path = (self.path / "data").new_entry()
        rows.write.partitionBy(*partition_by).parquet(str(output_path))
        folder = str(output_path).removeprefix(f"{self.path}/")
        self._own_folders[folder] = output_path
        return folder

    def _commit(self, version: _Version) -> None:
        if version.number == 1 and self.path.has_match(
            "{_spark_metadata,batch=*,*.parquet}"
        ):
            raise FileExistsError(
                f"{self.path} holds other data, which a table would not include"
            )
        versions_root = self.path / "versions"
        digits = f"{version.number:08d}"
        folder = versions_root / f"v{digits[:2]}/{digits[2:4]}/{digits[4:6]}"
        folder.make_folder()
        temp_manifest = versions_root.new_entry("_")
        temp_manifest.write_text(json.dumps(dataclasses.asdict(version)))
        manifest = temp_manifest.move_to(folder / f"{digits}.json")
        self._own_versions.append((version, manifest))
        if len(self._own_versions) > RETAINED_VERSIONS:
            (expired, expired_manifest), (oldest, _) = (
                self._own_versions.popleft(),
                self._own_versions[0],
            )
            expired_manifest.discard()
            self._discard_own(
                _root_folders(expired.folders) - _root_folders(oldest.folders)
            )

    def _discard_own(self, folders: Collection[str]) -> None:
        """Delete only the `folders` written by this instance, preserving data from earlier runs."""
        for folder in self._own_folders.keys() & set(folders):
            self._own_folders.pop(folder).discard()


def _last_file(folder: SharedPath) -> SharedPath | None:
    for name in folder.names_from_last():
        if manifest := (
            folder / name if name.endswith(".json") else _last_file(folder / name)
        ):
            return manifest
    return None


def _join_on_key(
    rows: DataFrame, other_rows: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [rows[name].eqNullSafe(other_rows[name]) for name in key]
    return rows.join(other_rows, functools.reduce(operator.and_, join_conditions), how)


def _partition_of(folder: str) -> str:
    return folder.partition("/part=")[2]


def _root_folders(folders: Collection[str]) -> set[str]:
    return {folder.partition("/part=")[0] for folder in folders}
