"""Pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the ``documents`` schema. Edge cases are handled as documented by the
operators in ``milepost.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import decontamination, parity_join, queries, secret_ledger
from milepost.llm.frames import restore_columns, set_aside, temp_column_name
from milepost.sources.scratch import release_staged, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. All are kept if there are no labels."""
    labels = queries.read(spark, sf_dir, "labels")
    scored_df = queries.with_quality(set_aside(docs, "doc_id", "text"), labels)
    return restore_columns(scored_df.filter("predicted = 1"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping each cluster's smallest ID."""
    return parity_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where redaction changes the text length."""
    if "n_chars" not in docs.columns:
        return secret_ledger.redact_secrets(docs)
    original_length_col = temp_column_name()
    length = F.length("text")
    redacted_df = secret_ledger.redact_secrets(
        docs.withColumn(original_length_col, length)
    )
    n_chars = F.when(length != F.col(original_length_col), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a sequence and an offset."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        previous_docs = docs
        docs = stage(apply_stage(spark, docs, sf_dir))
        release_staged(previous_docs)
    return docs
