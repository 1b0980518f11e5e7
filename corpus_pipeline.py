"""Pipeline from raw documents to packed training sequences. Part of ``rehearsal.llm``.

Each stage consumes the previous stage's output. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages treat null text as empty, read text
without truncation, and return no rows for empty input. All but the last preserve the input
columns, regardless of their names, including any nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rehearsal.llm.batches import unique_column_name
from rehearsal.llm.decontamination import drop_leaks
from rehearsal.llm.jaccard_join import drop_near_duplicates
from rehearsal.llm.jobs import TOXIC_FROM, read_corpus, toxicity_model
from rehearsal.llm.packing import pack_documents
from rehearsal.llm.secret_scan import redact_secrets
from rehearsal.llm.tokenization import Encoder
from rehearsal.llm.toxicity import score_toxicity
from rehearsal.sources.folders import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored as toxic by the lexicon trained on the labels. Empty texts are kept."""
    toxicity_col = unique_column_name(docs, "toxicity")
    scored_df = score_toxicity(docs, toxicity_model(spark, sf_dir), toxicity_col)
    return scored_df.filter(col(toxicity_col)["score"] < TOXIC_FROM).drop(toxicity_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows sharing 80% of their five-word shingles, keeping the lowest id per group.

    Exact duplicate rows are removed too. Texts with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing 80% of a benchmark item's five-word shingles. Empty texts are kept."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the redacted text. No rows are dropped."""
    return redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with a checksum and sequence position."""
    return pack_documents(docs, Encoder.load(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    with scratch_scope():
        for stage_num, (_, stage) in enumerate(STAGES, start=1):
            docs = materialize(
                stage(spark, docs, sf_dir), outlast_scope=stage_num == len(STAGES)
            )
    return docs
