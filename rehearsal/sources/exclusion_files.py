"""Read and write exclusion patterns as a single-column CSV file or a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rehearsal.functions.delimited import CSV_OPTIONS, quote_field
from rehearsal.schemas import TABLE_SCHEMAS
from rehearsal.sources.table_store import TableStore

_SCHEMA = TABLE_SCHEMAS["exclusion_patterns"]


def write_pattern_file(patterns_df: DataFrame, path: str) -> None:
    """Write ``query_pattern`` as headerless CSV to a new directory. Nulls become empty lines."""
    patterns_df.select(coalesce(quote_field(col("query_pattern")), lit(""))).write.text(
        path
    )


def read_pattern_file(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV or Parquet patterns, preserving line breaks, quotes and surrounding whitespace."""
    reader = spark.read.schema(_SCHEMA)
    if path.endswith(".parquet"):
        return reader.parquet(path)
    return reader.options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


class ExclusionPatternTable:
    """A stored table of the active exclusion patterns."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def reload(self, pattern_file: str) -> None:
        """Overwrite the table from a file. A missing or malformed file leaves it unchanged."""
        with self._store.commit() as commit:
            commit.replace(
                "patterns", read_pattern_file(self._store.spark, pattern_file)
            )

    def read(self) -> DataFrame:
        """Return the patterns, or an empty DataFrame before the first load."""
        return self._store.read("patterns", _SCHEMA)
