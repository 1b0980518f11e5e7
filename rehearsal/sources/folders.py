"""Directory operations and DataFrame materialization on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rehearsal.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The directories that each active ``scratch_scope`` deletes on exit, outermost scope first.
_SCOPES: ContextVar[tuple[list["_ScratchFolder"], ...]] = ContextVar(
    "scopes", default=()
)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self, depth: int = 1) -> list[str]:
        """Return sorted relative paths at ``depth``, or ``[]`` if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        statuses_to_paths = getattr(
            self._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths
        paths = self._path
        for _ in range(depth):
            paths = statuses_to_paths(self._files.listStatus(paths))
        # Fetch the listing as a single string to avoid several JVM calls per path.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the directory, failing if it already exists."""
        self._files.create(self._new_path(self._path, name), False).close()

    def move_to(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        destination = self._new_path(path)
        if self._files.exists(destination) or not self._files.rename(
            self._path, destination
        ):
            raise OSError(f"cannot move {self._path} to {path}")


def count_input_files(rows: DataFrame) -> int:
    """Return ``len(rows.inputFiles())`` without fetching every path from the JVM."""
    return len(rows._jdf.inputFiles())


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, local mode falls back to a temporary directory. On a cluster this raises an
    error instead, because data on an executor's local disk is lost with the executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rehearsal-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/rehearsal/{prefix}-{uuid.uuid4().hex}"


class _ScratchFolder(Folder):
    """A temporary directory owned by this application. No other ``Folder`` is ever deleted."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch/rows")
        super().__init__(spark, self.path)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that ``materialize`` created in this scope."""
    scratch_dirs: list[_ScratchFolder] = []
    token = _SCOPES.set((*_SCOPES.get(), scratch_dirs))
    try:
        yield
    finally:
        _SCOPES.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    outlast_scope: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The data survives executor loss. Parquet also enables column pruning and gives the optimizer
    accurate size statistics. The data is deleted when the innermost ``scratch_scope`` exits, or
    its parent scope if ``outlast_scope`` is set. Without such a scope, it is deleted when the
    application exits. ``options`` are passed to the Parquet writer.
    """
    scratch_dir = _ScratchFolder(rows.sparkSession)
    rows.write.options(**options or {}).parquet(
        scratch_dir.path, partitionBy=partition_by
    )
    scratch_dir.remove_on_exit()
    if scopes := _SCOPES.get()[: -1 if outlast_scope else None]:
        scopes[-1].append(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)
