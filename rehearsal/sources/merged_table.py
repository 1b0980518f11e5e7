"""A merge-on-read aggregate table with incremental upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rehearsal.sources.folders import Folder
from rehearsal.sources.table_store import Commit, TableStore

MergeFunction = Callable[[DataFrame], DataFrame]


class MergedTable:
    """A table with one row per key, aggregated by ``merge_fn``.

    ``merge_fn`` must preserve the schema and give the same result whether applied incrementally
    or all at once, as sum, min and max do. Each merge then writes only its own partial aggregate,
    at a cost independent of the table's size, and the stored parts are combined on read.
    When the last ``max_parts`` parts are of similar size, the next merge compacts them. A large
    part is only rewritten once newer parts total half its size, so each row is rewritten a
    logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFunction,
        max_parts: int = 16,
    ):
        self.store = TableStore(spark, path)
        self._fold = merge_fn
        self._max_parts = max_parts

    def merge(self, df: DataFrame, label: str = "load") -> None:
        """Atomically upsert rows into the table."""
        with self.store.commit(label) as commit:
            self.write(commit, df)

    def write(self, commit: Commit, df: DataFrame) -> None:
        """Upsert rows within an existing commit, compacting recent parts if needed."""
        recent_parts, total_bytes = [], 0
        for part in reversed(self.store.live_folders("rows")):
            part_bytes = Folder(self.store.spark, part).size()
            if recent_parts and part_bytes > 2 * total_bytes:
                break
            recent_parts = [part, *recent_parts]
            total_bytes = total_bytes + part_bytes
        if len(recent_parts) < self._max_parts:
            commit.append("rows", self._fold(df))
        else:
            stored_df = self.store.read("rows", df.schema, recent_parts)
            commit.replace_last(
                "rows", len(recent_parts), self._fold(stored_df.unionByName(df))
            )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Return the merged rows. If ``schema`` is given, an unwritten table reads as empty."""
        parts = self.store.live_folders("rows")
        stored_df = self.store.read("rows", schema, parts)
        return self._fold(stored_df) if len(parts) > 1 else stored_df
