"""The result table, with one row per replayed statement across all runs."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rehearsal.functions.times import run_label
from rehearsal.operators.ordering import with_row_number
from rehearsal.schemas import RESULT_FIELDS, TABLE_SCHEMAS
from rehearsal.sources.table_store import RESET, Commit, CommitConflict, TableStore
from rehearsal.sources.tables import empty_table

_SCHEMA = f"{TABLE_SCHEMAS['replay_results']}, run_id string"
# Label prefix for commits that only reserve a sequence range, followed by the range's last number.
_TAKEN = "numbers-to-"


class ResultTable:
    """Replay results with a ``sequence`` number that increases across loads.

    The table is partitioned by ``run_id`` so that single-run queries can prune partitions. Rows
    may include columns beyond the result fields, such as their lane and settings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created, reset or appended to."""
        return bool(self.store.live_folders("results"))

    def create(self, results_df: DataFrame | None = None) -> None:
        """Create the table if absent, loading ``results_df`` with its existing sequence numbers."""
        if not self.exists():
            self._replace(results_df)

    def reset(self) -> None:
        """Truncate the table and restart the sequence."""
        self._replace(None)

    def read(self, extra_columns: str = "") -> DataFrame:
        """Return all rows, including any ``extra_columns`` given as DDL, such as ``lane int``."""
        return self.store.read(
            "results", ", ".join(filter(None, [_SCHEMA, extra_columns]))
        )

    def last_sequence(self) -> int:
        """Return the highest allocated sequence number, or 0 if there is none.

        At most the latest non-empty load is scanned.
        """
        labels = self.store.labels().items()
        reservation_id, label = max(
            (c for c in labels if c[1].startswith(_TAKEN)), default=("", "0")
        )
        for folder in reversed(self.store.folders_after("results", reservation_id)):
            last = (
                self.store.read("results", _SCHEMA, [folder])
                .agg(F.max("sequence"))
                .first()[0]
            )
            if last is not None:
                return last
        return int(label.removeprefix(_TAKEN))

    def append(self, df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
        """Append rows, numbered consecutively by ``order``, and return the stored rows."""
        numbered_df = with_serial_number(df, order)
        return self.add(numbered_df, numbered_df.count())

    def add(self, df: DataFrame, max_serial: int, **options: str) -> DataFrame:
        """Append rows with a unique ``serial`` from 1 to ``max_serial``, allowing concurrent writes.

        A metadata-only commit first reserves a sequence range. Writers contend only for that
        reservation, so rows are written once regardless of concurrency. A failed writer leaves a
        gap in the sequence but no rows. ``options`` are passed to the Parquet writer.
        """
        while True:
            with suppress(CommitConflict):
                with self.store.commit() as reservation:
                    last = self.last_sequence()
                    reservation.label = f"{_TAKEN}{last + max_serial}"
                with self.store.sequel(reservation) as commit:
                    return _write_after(last, commit, df, **options)

    def write(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Append rows within a commit. ``serial`` must be positive and unique within ``df``."""
        return _write_after(self.last_sequence(), commit, df)

    def _replace(self, results_df: DataFrame | None) -> None:
        if results_df is None:
            results_df = empty_table(self.store.spark, _SCHEMA)
        with self.store.commit(RESET) as commit:
            commit.replace("results", _with_run_id(results_df), ["run_id"])


def with_serial_number(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add ``serial``, a consecutive 1-based row number ordered by ``order``."""
    return with_row_number(df, order, name="serial").drop("group_size")


def _write_after(last: int, commit: Commit, df: DataFrame, **options: str) -> DataFrame:
    extra_columns = [
        name for name in df.columns if name not in {"serial", *RESULT_FIELDS}
    ]
    numbered_df = df.select(
        (col("serial") + last).alias("sequence"), *RESULT_FIELDS, *extra_columns
    )
    return commit.append("results", _with_run_id(numbered_df), ["run_id"], **options)


def _with_run_id(results_df: DataFrame) -> DataFrame:
    if "run_id" in results_df.columns:
        return results_df
    return results_df.withColumn("run_id", run_label(col("run_timestamp")))
