"""Count tokens with a persistent cache, so each text is encoded only once per tokenizer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first, octet_length, sha2, unhex

from rehearsal.llm.batches import map_text_batches, sanitize_text
from rehearsal.llm.tokenization import Encoder
from rehearsal.operators.relational import broadcast_if_small, null_safe_join
from rehearsal.sources.folders import Folder, materialize, scratch_scope


def content_digest() -> Column:
    """Return the SHA-256 digest of the normalised text.

    Normalisation never changes the token count: nulls become empty strings, and invalid UTF-8 is
    repaired as it is for the tokenizer. Case, whitespace and Unicode forms all affect the count,
    so they also affect the digest.
    """
    return unhex(sha2(sanitize_text(), 256))


class CountCache:
    """A persistent cache of ``n_tokens`` by content ``digest``, partitioned by tokenizer version.

    The cache is append-only and each entry is independently valid, so interrupted runs and
    duplicate writes are safe.
    """

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder):
        self.encoder = encoder
        self._spark = spark
        self._path = f"{path}/tokenizer={encoder.version}"
        Folder(spark, self._path).create()

    def entries(self) -> DataFrame:
        """Read the current cache entries, which may contain duplicate digests."""
        return self._spark.read.schema("digest binary, n_tokens bigint").parquet(
            self._path
        )

    def add(self, texts: DataFrame) -> None:
        """Encode each ``text`` and store its token count under its ``digest``."""
        counts = texts.select(
            "digest", map_text_batches(self.encoder.count, "bigint").alias("n_tokens")
        )
        counts.write.parquet(self._path, mode="append")


def count_tokens(docs: DataFrame, cache: CountCache) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, caching any new counts.

    Cache lookups use only digests. Texts are reread only if there are cache misses, and are
    deduplicated before the shuffle, so each uncached text is encoded once.

    Returns one row per input row, including duplicates and null IDs. Null or empty texts have zero
    bytes and tokens. Texts are never truncated. Other columns are ignored.
    """
    n_bytes = octet_length(sanitize_text()).cast("bigint").alias("n_bytes")
    digest = content_digest().alias("digest")
    doc_digests = materialize(docs.select("doc_id", n_bytes, digest))
    with scratch_scope():
        cache_misses = materialize(
            doc_digests.select("digest")
            .distinct()
            .join(cache.entries(), "digest", "left_anti")
        )
        if n_misses := cache_misses.count():
            # Spark pushes the join below the aggregation when there are few cache misses.
            texts = docs.groupBy(digest).agg(first("text").alias("text"))
            cache.add(
                texts.join(
                    broadcast_if_small(cache_misses, n_misses), "digest", "left_semi"
                )
            )
    counts = cache.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return null_safe_join(doc_digests, counts, ["digest"]).drop("digest")
