"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory and becomes visible only once its commit marker exists::

    <path>/<table>/commit=000002-<random>.append/part-*.parquet
    <path>/_commits/000002/000002-<random>.<label>

An interrupted job therefore leaves the tables unchanged, and files are never deleted or
overwritten while being read. Concurrency control is optimistic: only one commit can claim a given
version number. If two commits overlap, the one that finishes later fails because its reads are
stale; a ``sequel`` commit claims the next version instead. This relies on atomic directory
renames, which HDFS and local file systems support but plain object stores do not.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rehearsal.sources.folders import Folder
from rehearsal.sources.tables import empty_table

RESET = "reset"


class CommitConflict(RuntimeError):
    """A concurrent commit finished first. This commit was not published and can be retried."""


class Commit:
    """Writes published atomically under a ``label``. Each write returns the persisted rows."""

    def __init__(self, path: str, commit_id: str, label: str = "load"):
        self._path = path
        self.id = commit_id
        self.label = label

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Append ``df`` to the table. ``options`` are passed to the Parquet writer."""
        return self._write(table, "append", df, partition_by, **options)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's entire contents with ``df``."""
        return self._write(table, "replace", df, partition_by)

    def replace_last(self, table: str, count: int, df: DataFrame) -> DataFrame:
        """Replace the table's last ``count`` live directories with ``df``."""
        return self._write(table, f"replace-{count}", df, ())

    def _write(
        self,
        table: str,
        mode: str,
        df: DataFrame,
        partition_by: Sequence[str],
        **options: str,
    ) -> DataFrame:
        output_path = f"{self._path}/{table}/commit={self.id}.{mode}"
        df.write.options(**options).parquet(
            output_path, partitionBy=list(partition_by) or None
        )
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(output_path)
            .select(df.columns)
        )


class TableStore:
    """A collection of tables that share a root path and a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers = Folder(spark, f"{path}/_commits")

    @contextmanager
    def commit(self, label: str = "load") -> Iterator[Commit]:
        """Publish the writes made inside the block, unless it raises.

        The label ``RESET`` also invalidates all earlier commits, across all tables in the store.
        """
        version = self._next_number()
        commit = Commit(self.path, f"{version}-{uuid.uuid4().hex[:8]}", label)
        yield commit
        if not self._claim(version, commit):
            raise CommitConflict(f"another job changed {self.path} meanwhile")

    @contextmanager
    def sequel(self, parent: Commit) -> Iterator[Commit]:
        """Publish appends that depend only on the ``parent`` commit and sort directly after it.

        Other commits may land in between without forcing the data to be rewritten. Only a reset
        causes a conflict.
        """
        commit = Commit(self.path, f"{parent.id}_sequel")
        yield commit
        while True:
            version = self._next_number()
            if parent.id not in self.labels():
                raise CommitConflict(f"another job reset {self.path} meanwhile")
            if self._claim(version, commit):
                return

    def _next_number(self) -> str:
        return f"{len(self._markers.names()) + 1:09d}"

    def _claim(self, version: str, commit: Commit) -> bool:
        """Try to claim ``version`` for ``commit`` atomically, and return whether it succeeded."""
        marker = f"{commit.id}.{commit.label}"
        claim_dir = Folder(self.spark, f"{self.path}/_claims/{uuid.uuid4().hex}")
        claim_dir.add_marker(marker)
        self._markers.create()
        try:
            claim_dir.move_to(f"{self.path}/_commits/{version}")
        except OSError:
            if version not in self._markers.names():
                raise
        return marker in Folder(self.spark, f"{self.path}/_commits/{version}").names()

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label exists, so that a retry can skip the work."""
        return label in self.labels().values()

    def labels(self) -> dict[str, str]:
        """Map commit IDs to labels for all commits since the last reset, in completion order."""
        labels = {}
        for name in self._markers.names(depth=2):
            commit_id, _, label = name.partition("/")[2].partition(".")
            if label == RESET:
                labels.clear()
            # A claim that lost the race appears as an unlabeled directory next to the marker.
            if label:
                labels[commit_id] = label
        return labels

    def live_folders(self, table: str) -> list[str]:
        """Return the directories of the last replacement and subsequent appends, oldest first."""
        committed = self.labels()
        live_paths = []
        for name in self._writes(table):
            commit_id, _, mode = name.removeprefix("commit=").partition(".")
            if commit_id in committed:
                if mode == "replace":
                    live_paths.clear()
                elif mode.startswith("replace-"):
                    del live_paths[-int(mode.removeprefix("replace-")) :]
                live_paths.append(f"{self.path}/{table}/{name}")
        return live_paths

    def folders_after(self, table: str, commit_id: str) -> list[str]:
        """Return the live directories of commits started after this one finished, oldest first."""
        version = commit_id.partition("-")[0]
        return [
            folder
            for folder in self.live_folders(table)
            if folder.rpartition("/commit=")[2].partition("-")[0] > version
        ]

    def retired_folders(self, table: str) -> list[str]:
        """Return superseded and uncommitted directories, safe to delete while no job is running."""
        folders = [f"{self.path}/{table}/{name}" for name in self._writes(table)]
        return sorted(set(folders) - set(self.live_folders(table)))

    def _writes(self, table: str) -> list[str]:
        return Folder(self.spark, f"{self.path}/{table}").names()

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        folders: list[str] | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot, or a subset of its ``live_folders``.

        If the table was never written, return an empty DataFrame when ``schema`` is given and
        raise ``FileNotFoundError`` otherwise.
        """
        folders = self.live_folders(table) if folders is None else folders
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"there is no table {table} in {self.path}")
            return empty_table(self.spark, schema)
        reader = self.spark.read.option("basePath", f"{self.path}/{table}")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*folders).drop("commit")
