"""Versioned Parquet tables with atomic commits, for clusters without a table format.

Every change is an ordinary Spark job that writes to a new folder; publishing the next version
then makes it visible to readers. Data files are immutable, so a failed or cancelled job leaves
the table unchanged, and earlier versions stay readable.
"""

import dataclasses
import re
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from tripstrata.sources.folder import Folder, ManagedFolder
from tripstrata.sources.versions import (
    Mark,
    NotStored,
    ShapeMismatch,
    Version,
    VersionLog,
)

FILE = "_file"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

Transform = Callable[[DataFrame], DataFrame]
RewritePlanner = Callable[[Version], tuple[Sequence[str], DataFrame] | None]


class Table:
    """A versioned table at `location`; `partition_by` applies when it is created or replaced."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        after_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.location = location
        self._partition_by = list(partition_by)
        self._after_commit = after_commit
        self._data = Folder(spark, f"{location}/data")
        self._log = VersionLog(spark, f"{location}/versions")
        self._own_writes: list[ManagedFolder] = []
        self._turn = threading.RLock()

    def exists(self) -> bool:
        return self._log.head().number > 0

    def includes(self, mark: Mark | None) -> bool:
        """Return whether the batch identified by `mark` has been committed."""
        return self._log.head().includes(mark)

    def version(self, number: int | None = None) -> Version:
        """Return the version with this number, or the current one by default."""
        return (
            self._existing(self._log.head())
            if number is None
            else self._log.get(number)
        )

    def history(self) -> list[Version]:
        return [
            self._log.get(number) for number in range(1, self._log.head().number + 1)
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of `version` (default: current), isolated from later commits."""
        return self.rows_in(self.version(version))

    def rows_in(
        self, version: Version, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version, optionally limited to the given files."""
        paths = version.paths if files is None else self._condensed(files)
        columns = (f"`{name}`" for name in version.schema.names)
        return self._load("parquet", version.schema, paths).selectExpr(*columns)

    def files_with(self, version: Version, row_filter: Transform) -> list[str]:
        """Return the files of a version that contain any row matching `row_filter`."""
        df = self._load("parquet", version.schema, version.paths)
        return file_names(row_filter(df.withColumn(FILE, col("_metadata.file_path"))))

    def files(self, version: int | None = None) -> DataFrame:
        """Return one row per data file with its partition values, `_file` and `size_bytes`."""
        snapshot = self.version(version)
        partition_fields = [snapshot.schema[name] for name in snapshot.partition_by]
        schema = StructType(
            [*StructType.fromDDL(BINARY_FILE_SCHEMA), *partition_fields]
        )
        files_df = self._load("binaryFile", schema, snapshot.paths)
        # With no files there are no partition folders, and the reader would reject their columns.
        return files_df.where(lit(bool(files_df.inputFiles()))).selectExpr(
            *snapshot.partition_by,
            f"_metadata.file_path AS {FILE}",
            "length AS size_bytes",
        )

    def pattern(self, version: Version) -> str:
        """Return a glob pattern for all files of a version, to be read with `reader_options`."""
        alternatives = ",".join(
            re.sub("[,}]", r"\\\g<0>", path) for path in version.paths
        )
        return self._data.path(
            version.paths[0] if len(version.paths) == 1 else f"{{{alternatives}}}"
        )

    def reader_options(self) -> dict[str, str]:
        """Return options that enable partition discovery under each write folder."""
        return {"basePath": self._data.location, "ignoreInvalidPartitionPaths": "true"}

    def replace(self, df: DataFrame) -> Version:
        """Overwrite the table's data and schema with `df`, and clear all marks."""
        metadata = self._shaped_like(df)
        write = self._write(df, metadata)
        layout = {"columns": metadata.columns, "partition_by": metadata.partition_by}
        version = self._commit(
            lambda head: head.followed_by(
                "replace", paths=[write.name], marks={}, **layout
            )
        )
        self._own_writes.append(write)
        return version

    def append(self, df: DataFrame, mark: Mark | None = None) -> Version:
        """Append rows without rewriting existing files, creating the table if needed."""
        version = self._carry_out("append", lambda base: ([], df), mark, reusable=True)
        self._after_commit()
        return version

    def update(self, predicate: str, assignments: Mapping[str, str]) -> Version:
        """Set columns to SQL expressions in the rows matching `predicate`."""
        self.version().require_columns(assignments)
        updates = {
            name: when(expr(predicate), expr(value)).otherwise(col(name))
            for name, value in assignments.items()
        }
        return self.rewrite("update", predicate, lambda df: df.withColumns(updates))

    def delete(self, predicate: str) -> Version:
        """Delete the rows matching `predicate`. Rows where it evaluates to null are kept."""
        return self.rewrite(
            "delete", predicate, lambda df: df.where(f"({predicate}) IS NOT TRUE")
        )

    def rewrite(self, operation: str, predicate: str, transform: Transform) -> Version:
        """Rewrite files with a row matching `predicate`, passing all their rows to `transform`.

        The transform must be row-wise, since concurrently added files are transformed separately.
        """

        def plan(base: Version):
            files = self.files_with(
                self._existing(base), lambda df: df.where(predicate)
            )
            return files, transform(self.rows_in(base, files))

        return self.change(operation, plan, reusable=True, row_by_row=transform)

    def replace_partitions(self, predicate: str, df: DataFrame) -> Version:
        """Overwrite the partitions selected by `predicate` with the matching rows of `df`."""

        def plan(base: Version):
            return file_names(self.files(base.number).where(predicate)), df.where(
                predicate
            )

        return self.change("replace partitions", plan)

    def add_column(self, name: str, data_type: str) -> Version:
        """Add a column to the schema. No file is rewritten: existing rows read it as null."""
        column = StructType.fromDDL(f"`{name}` {data_type}")[name].jsonValue()

        def evolve_schema(head: Version) -> Version:
            if name.lower() in map(str.lower, self._existing(head).schema.names):
                raise ShapeMismatch(f"the table already has a column {name}")
            return head.followed_by("add column", columns=[*head.columns, column])

        return self._commit(evolve_schema)

    def rollback(self, version: int) -> Version:
        """Commit a new version with the contents of an earlier one."""
        target = self.version(version)
        return self._commit(
            lambda head: dataclasses.replace(target, number=head.number).followed_by(
                "rollback"
            )
        )

    def change(
        self,
        operation: str,
        plan: RewritePlanner,
        mark: Mark | None = None,
        reusable: bool = False,
        row_by_row: Transform | None = None,
    ) -> Version:
        """Run `plan` on the current version and commit its result: files to remove and rows to add.

        On a commit conflict, the plan is rerun against the new version. Nothing is committed if
        the plan returns None or the table already includes `mark`.

        Set `reusable` if the new rows depend on nothing in the table but the removed files. A retry
        then reuses the written output as long as those files are the same. If the plan only applies
        `row_by_row` to its files, a retry processes just the additional files it removes.

        Concurrent rewrites of a file conflict, so a lock serializes calls from threads that share
        this instance. Appends and reads never block.
        """
        with self._turn:
            version = self._carry_out(operation, plan, mark, reusable, row_by_row)
        self._after_commit()
        return version

    def retired_files(self) -> list[str]:
        """List files used only by earlier versions. Deleting them makes those versions unreadable."""
        history = self.history()
        write_ids = {
            _get_write_id(path) for version in history for path in version.paths
        }
        current_paths = set(history[-1].paths) if history else set()
        candidates = self._list_files(
            write_ids.intersection(self._data.names()) - current_paths
        )
        return [
            self._data.path(file) for file in candidates if file not in current_paths
        ]

    def discard_own_retired_files(self) -> None:
        """Delete files written by this instance that the current version no longer references."""
        own_writes = list(self._own_writes)
        current_paths = set(self.version().paths)
        active_write_ids = {_get_write_id(path) for path in current_paths}
        for write in own_writes:
            if write.name not in active_write_ids:
                write.discard()
                self._own_writes.remove(write)
            elif write.name not in current_paths:
                for file in set(self._list_files([write.name])) - current_paths:
                    write.discard(file.removeprefix(f"{write.name}/"))

    def _existing(self, version: Version) -> Version:
        if not version.number:
            raise NotStored(f"no table at {self.location}")
        return version

    def _carry_out(
        self,
        operation: str,
        plan: RewritePlanner,
        mark: Mark | None,
        reusable: bool,
        row_by_row: Transform | None = None,
    ) -> Version:
        uncommitted = []
        rewritten_files = set()
        previous_layout = None
        try:
            while not (base := self._log.head()).includes(mark) and (
                planned := plan(base)
            ):
                removed_files, df = planned
                metadata = base if base.number else self._shaped_like(df)
                layout = {
                    "columns": metadata.columns,
                    "partition_by": metadata.partition_by,
                }
                can_reuse = (
                    reusable
                    and layout == previous_layout
                    and rewritten_files.issubset(removed_files)
                )
                remaining_files = sorted(set(removed_files) - rewritten_files)
                if not can_reuse or (remaining_files and not row_by_row):
                    _discard_writes(uncommitted)
                    uncommitted.append(self._write(df, metadata))
                elif remaining_files:
                    uncommitted.append(
                        self._write(
                            row_by_row(self.rows_in(base, remaining_files)), metadata
                        )
                    )
                # Publishing may raise after it has taken effect, so exclude the files from cleanup.
                writes, uncommitted = uncommitted, []
                paths = [
                    *self._without(base.paths, removed_files),
                    *(write.name for write in writes),
                ]
                version = base.followed_by(operation, mark, paths=paths, **layout)
                if self._log.publish(version):
                    self._own_writes.extend(writes)
                    return version
                uncommitted, rewritten_files, previous_layout = (
                    writes,
                    set(removed_files),
                    layout,
                )
            return base
        finally:
            _discard_writes(uncommitted)

    def _commit(self, build_next_version: Callable[[Version], Version]) -> Version:
        while True:
            version = build_next_version(self._log.head())
            if self._log.publish(version):
                self._after_commit()
                return version

    def _shaped_like(self, df: DataFrame) -> Version:
        return Version(
            columns=df.schema.jsonValue()["fields"], partition_by=self._partition_by
        )

    def _write(self, df: DataFrame, metadata: Version) -> ManagedFolder:
        metadata.require_columns(df.columns)
        folder = ManagedFolder(self.spark, self._data.location, "write")
        # Timestamps have high cardinality, so dictionary encoding only slows down the write.
        timestamp_columns = (
            name
            for name, dtype in metadata.column_types.items()
            if dtype == "timestamp"
        )
        options = {
            f"parquet.enable.dictionary#{name}": "false" for name in timestamp_columns
        }
        writer = (
            df.to(metadata.schema)
            .write.options(**options)
            .partitionBy(*metadata.partition_by)
        )
        try:
            writer.parquet(folder.location)
        except Exception:
            folder.discard()
            raise
        return folder

    def _load(
        self, file_format: str, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        locations = [self._data.path(path) for path in paths]
        return self.spark.read.load(
            locations, file_format, schema, **self.reader_options()
        )

    def _list_files(self, write_ids: Iterable[str]) -> list[str]:
        locations = [self._data.path(write_id) for write_id in write_ids]
        if not locations:
            return []
        files_df = self.spark.read.load(
            locations, "binaryFile", recursiveFileLookup=True
        )
        return sorted(map(_get_relative_path, files_df.inputFiles()))

    def _condensed(self, files: Sequence[str]) -> list[str]:
        """Return relative paths, collapsing fully selected write folders to one listing each."""
        selected = set(map(_get_relative_path, files))
        write_ids = set(map(_get_write_id, selected))
        partial_ids = {
            _get_write_id(file)
            for file in self._list_files(write_ids)
            if file not in selected
        }
        return sorted(
            (write_ids - partial_ids)
            | {file for file in selected if _get_write_id(file) in partial_ids}
        )

    def _without(self, paths: Sequence[str], files: Sequence[str]) -> list[str]:
        removed_files = set(map(_get_relative_path, files))
        affected_write_ids = set(map(_get_write_id, removed_files)).intersection(paths)
        excluded = removed_files | affected_write_ids
        return [
            path
            for path in (*paths, *self._list_files(affected_write_ids))
            if path not in excluded
        ]


def file_names(df: DataFrame) -> list[str]:
    return [row[FILE] for row in df.select(FILE).distinct().collect()]


def _discard_writes(writes: list[ManagedFolder]) -> None:
    while writes:
        writes.pop().discard()


def _get_relative_path(file_uri: str) -> str:
    return unquote(file_uri).rpartition("/data/")[2]


def _get_write_id(path: str) -> str:
    return path.partition("/")[0]
