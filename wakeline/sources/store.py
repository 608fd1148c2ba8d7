"""A directory of plain Parquet or text tables that each load updates in one all-or-nothing commit.

    <store>/<table>/[<column>=<value>/]part-*    current committed rows only, readable by any client
    <store>/_drafts/<unique>/                    staged files that a load has not committed yet
    <store>/_loads/0000000002.json               the latest commit: metadata, schemas and file moves
    <store>/_retired/                            replaced files written by earlier applications

A load commits by writing its JSON file, then moves replaced files out of the tables and staged files into them. If it
fails before the commit, no table changes; if it fails during the moves, they are completed when the store is next
opened. Replaced files are deleted only if the running application wrote them. All others are archived in `_retired`,
which a retention job may purge. A store supports one writer at a time, and a DataFrame read from it stays valid until
its rows are replaced.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wakeline.runtime import materialize, temporary_scratch
from wakeline.sources.filesystem import StagingFolder, SharedPath

RETIRED_DIR = "_retired"
_STAGING_DIR = "_drafts"
_LOADS_DIR = "_loads"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_values(df: DataFrame, by: str) -> list[str]:
    """Return the distinct values of a partition column, formatted as in partition directory names."""
    return [row[by] for row in df.select(col(by).cast("string")).distinct().collect()]


def _list_data_files(folder: SharedPath) -> Iterator[str]:
    for name in folder.names():
        if "=" in name:
            yield from (f"{name}/{file}" for file in _list_data_files(folder / name))
        elif name.startswith("part-"):
            yield name


class Store:
    """A store's last committed state, plus this instance's uncommitted changes.

    Attributes:
        notes: small JSON metadata values committed with the tables, such as the last day loaded.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._log = (self._root / _LOADS_DIR).names()
        state = (
            json.loads((self._root / f"{_LOADS_DIR}/{self._log[-1]}").read_text())
            if self._log
            else {}
        )
        self._commits: int = state.get("commits", 0)
        self._tables: dict[str, dict] = state.get("tables", {})
        self.notes: dict = state.get("notes", {})
        self._drafts: list[tuple[str, StagingFolder]] = []
        self._outgoing: set[str] = set()
        self._finish_moves(state.get("moves", []))

    def _finish_moves(self, moves: list[list[str]]) -> None:
        """Complete an interrupted commit. Files have unique names and move in order, so checking the last is enough."""
        if moves and (self._root / moves[-1][0]).exists():
            for source, target in moves:
                with _ignore_if_already_moved(self._root / source):
                    (self._root / source).move_to(self._root / target)

    def has_table(self, table: str) -> bool:
        return table in self._tables

    def path(self, table: str) -> str:
        """Return the directory that holds a table's committed data."""
        return f"{self._root}/{table}"

    def unused_folders(self) -> list[str]:
        """List retention candidates: archived files, and the staging directories of failed or still running loads."""
        return [
            f"{self._root}/{subdir}/{name}"
            for subdir in (RETIRED_DIR, _STAGING_DIR)
            for name in (self._root / subdir).names()
        ]

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given values of its first partition column.

        Files in pruned partitions are not listed.
        """
        if not self.has_table(table):
            raise LookupError(f"{self._root} has no table {table!r}")
        layout = self._tables[table]
        schema = StructType.fromJson(self._tables[table]["schema"])
        selected_dirs = (
            None
            if partitions is None
            else {f"{layout['by'][0]}={value}" for value in partitions}
        )

        def read_dirs(base: SharedPath, names: list[str]) -> DataFrame:
            paths = [
                f"{base}/{name}"
                for name in names
                if selected_dirs is None or name in selected_dirs
            ]
            options = {"basePath": str(base)} if paths else {}
            return self._spark.read.load(
                paths, layout["format"], schema, **options
            ).select(*schema.names)

        def list_data_dirs(base: SharedPath) -> list[str]:
            return (
                [name for name in base.names() if "=" in name] if layout["by"] else [""]
            )

        table_dir = self._root / table
        committed_dirs = (
            list_data_dirs(table_dir)
            if table not in self._outgoing and table_dir.exists()
            else []
        )
        df = read_dirs(
            table_dir,
            [
                name
                for name in committed_dirs
                if f"{table}/{name}" not in self._outgoing
            ],
        )
        for staging in (
            staging for staged_table, staging in self._drafts if staged_table == table
        ):
            df = df.union(read_dirs(staging.path, list_data_dirs(staging.path)))
        return df

    def read_or_empty(
        self, table: str, schema: DataFrame | str, partitions: Iterable | None = None
    ) -> DataFrame:
        """Like `read`, but a missing table yields an empty DataFrame matching `schema` (a DataFrame or DDL string)."""
        if self.has_table(table):
            return self.read(table, partitions)
        return (
            self._spark.createDataFrame([], schema)
            if isinstance(schema, str)
            else schema
        ).limit(0)

    def append(
        self,
        table: str,
        df: DataFrame,
        by: str | Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Append rows to a table, partitioned by the columns in `by`.

        Partition columns should have low cardinality and simple values: dates, numbers or words.
        """
        by, is_new = (
            [by] if isinstance(by, str) else list(by or ())
        ), not self.has_table(table)
        layout = {"by": by, "format": file_format}
        metadata = self._tables.setdefault(
            table, layout | {"schema": df.schema.jsonValue()}
        )
        schema_matches = (
            StructType.fromJson(metadata["schema"]).simpleString()
            == df.schema.simpleString()
        )
        if not (schema_matches and layout.items() <= metadata.items()):
            raise ValueError(
                f"table {table!r} in {self._root} has other columns or another layout"
            )
        staging = StagingFolder(self._root / _STAGING_DIR, table)
        self._drafts.append((table, staging))
        df.write.save(str(staging.path), file_format, "append", by)
        if is_new and by and not staging.path.names():
            # Readers infer the schema from a data file, so even an empty table needs one.
            folder = staging.path / "/".join(f"{name}={_NULL_PARTITION}" for name in by)
            df.drop(*by).limit(0).write.save(str(folder), file_format)

    def retire(self, table: str, partitions: Iterable) -> None:
        """Drop the partitions with the given values of a table's first partition column."""
        self._require_unwritten(table)
        if self.has_table(table):
            self._outgoing |= {
                f"{table}/{self._tables[table]['by'][0]}={value}"
                for value in partitions
            }

    def _require_unwritten(self, table: str) -> None:
        if any(staged_table == table for staged_table, _ in self._drafts):
            raise ValueError(
                f"commit what was written to table {table!r} before taking rows out of it"
            )

    def _drop(self, table: str) -> None:
        self._require_unwritten(table)
        if self._tables.pop(table, None):
            self._outgoing.add(table)

    def start_over(self) -> None:
        """Drop all tables and clear `notes`. Readers see the previous state until the next commit."""
        for table in list(self._tables):
            self._drop(table)
        self.notes = {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        by: str | Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Overwrite a table with the given rows."""
        self._drop(table)
        self.append(table, df, by, file_format)

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        by: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge updates into a table, rewriting only the affected partitions.

        `merge_fn` reduces the existing and new rows of those partitions to one row per key.
        """
        updates = materialize(updates)
        affected_partitions = get_partition_values(updates, by)
        if affected_partitions or not self.has_table(table):
            existing = self.read_or_empty(table, updates, affected_partitions).select(
                *updates.columns
            )
            self.retire(table, affected_partitions)
            self.append(
                table, merge_fn(existing.union(updates)).hint("rebalance", by), by
            )

    def commit(self) -> None:
        """Commit all pending changes and make them visible to readers."""
        root = self._root
        staged_writes = self._drafts
        commit_id = f"{self._commits + 1:010d}"
        replaced_files = {
            f"{folder}/{file}"
            for folder in self._outgoing
            for file in _list_data_files(root / folder)
        }
        obsolete_files = [f"{_LOADS_DIR}/{name}" for name in self._log] + sorted(
            replaced_files
        )
        staged_files = [
            (staging, file, f"{table}/{file}")
            for table, staging in staged_writes
            for file in _list_data_files(staging.path)
        ]
        archive_moves = [
            (file, f"{RETIRED_DIR}/{commit_id}/{file}") for file in obsolete_files
        ]
        publish_moves = [
            (f"{_STAGING_DIR}/{staging.path.name}/{file}", target)
            for staging, file, target in staged_files
        ]
        self._record(f"{commit_id}.json", archive_moves + publish_moves)

        self._drafts, self._outgoing = [], set()
        for file, archive_path in archive_moves:
            with _ignore_if_already_moved(root / file):
                (root / file).withdraw(root / archive_path)
        for staging, file, target in staged_files:
            with _ignore_if_already_moved(staging.path / file):
                staging.publish(file, root / target)
        for _, staging in staged_writes:
            staging.remove()

    def _record(self, name: str, moves: list[tuple[str, str]]) -> None:
        state = {
            "commits": self._commits + 1,
            "tables": self._tables,
            "notes": self.notes,
            "moves": moves,
        }
        staging = StagingFolder(self._root / _STAGING_DIR, "load")
        log_dir = self._root / _LOADS_DIR
        try:
            (staging.path / name).write_text(json.dumps(state))
            if log_dir.names()[-1:] != self._log[-1:]:
                raise FileExistsError(name)
            staging.publish(name, log_dir / name)
        except FileExistsError as error:
            raise RuntimeError(
                f"another writer has changed {self._root}; run this load again"
            ) from error
        finally:
            staging.remove()
        self._commits, self._log = self._commits + 1, [name]

    @contextmanager
    def load(self) -> Iterator[None]:
        """Run the block as a transaction: commit its changes on success and clean up its scratch space."""
        with temporary_scratch(self._spark):
            yield
            self.commit()


@contextmanager
def _ignore_if_already_moved(file: SharedPath) -> Iterator[None]:
    """Suppress a move error if the writer or a concurrent reader has already moved the file."""
    try:
        yield
    except (FileExistsError, Py4JJavaError):
        if file.exists():
            raise
