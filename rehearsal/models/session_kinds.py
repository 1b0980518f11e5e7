"""Identify client types by clustering sessions on their distribution of statement types."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, sqrt

from rehearsal.functions.sql_tokens import statement_kind
from rehearsal.operators.relational import broadcast_if_small
from rehearsal.schemas import SESSION
from rehearsal.sources.folders import materialize
from rehearsal.sources.table_store import TableStore

# The statement types that count towards each share. All others make up ``other_share``.
SHARE_TYPES = {
    "read_share": ("select", "with"),
    "write_share": ("insert", "update", "delete"),
    "control_share": ("begin", "start", "commit", "end", "rollback", "abort"),
}
SHARES = (*SHARE_TYPES, "other_share")

_MIXES_PER_TASK = 500_000


def session_shares(commands: DataFrame) -> DataFrame:
    """Return each session's read, write, control and other statement shares, which sum to 1."""
    counts = [count_if(col("kind").isin(*types)) for types in SHARE_TYPES.values()]
    counts.append(F.count("*") - sum(counts))
    return (
        commands.withColumn("kind", statement_kind(col("sql")))
        .groupBy(*SESSION)
        .agg(
            *[(count / F.count("*")).alias(name) for name, count in zip(SHARES, counts)]
        )
    )


def _with_features(shares: DataFrame) -> DataFrame:
    return shares.withColumn("features", array_to_vector(array(*SHARES)))


def _with_clusters(shares: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means on the distinct share vectors, weighted by session count.

    The vectors are partitioned and sorted deterministically, so the same sessions always produce
    the same clusters.
    """
    vector_counts = materialize(shares.groupBy(*SHARES).count())
    n_vectors = vector_counts.count()
    if n_vectors < 2:
        return shares.withColumn("cluster", lit(0))
    n_partitions = ceil(n_vectors / _MIXES_PER_TASK)
    training_data = vector_counts.repartition(
        n_partitions, *SHARES
    ).sortWithinPartitions(*SHARES)
    estimator = KMeans(k=n_clusters, seed=1, weightCol="count", predictionCol="cluster")
    return estimator.fit(_with_features(training_data)).transform(
        _with_features(shares)
    )


def cluster_sessions(shares: DataFrame, n_clusters: int, path: str) -> DataFrame:
    """Add each session's ``cluster`` and centroid ``distance``, and save centroids to ``path``."""
    clustered = _with_clusters(materialize(shares), n_clusters)
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("sessions"), array(*map(avg, SHARES)).alias("centre")
    )
    with TableStore(shares.sparkSession, path).commit() as commit:
        centroids = commit.replace("centres", centroids)
    squared_diffs = [
        (col(name) - col("centre")[index]) ** 2 for index, name in enumerate(SHARES)
    ]
    return clustered.join(broadcast_if_small(centroids, n_clusters), "cluster").select(
        *SESSION, *SHARES, "cluster", sqrt(sum(squared_diffs)).alias("distance")
    )
