"""Queries that run each operator with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). They may have additional columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import (
    decontamination,
    nbsvm,
    packing,
    parity_join,
    secret_ledger,
    suffix_tree,
    surrogates,
    tokens,
    url_templates,
    warc,
    weak_supervision,
)
from milepost.sources.scratch import OutputPath, stage
from milepost.sources.tables import table_path

Folder = str | os.PathLike

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "word_bpe_49k.json"

URL_RULES = (
    url_templates.UrlRule("com", "/", is_block=False),
    url_templates.UrlRule("example.com", "/en/", is_block=True),
    url_templates.UrlRule("www.example.com", "/en/", is_block=False),
    url_templates.UrlRule("net", "/es/", is_block=True),
    url_templates.UrlRule("net", "/fr/", is_block=True),
)

# Number of folds to split the documents into. One fold is held out from training.
_CLASSIFIER_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10


def archive_pages(
    spark: SparkSession, data: Folder, output: OutputPath = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and read the records back."""
    archives = warc.write_archives(
        warc.pages_to_chunks(read(spark, data, "pages")), output
    )
    return warc.resolve_records(warc.read_chunks(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def replace_personal_data(
    spark: SparkSession, data: Folder, key: str = ""
) -> DataFrame:
    """Return all documents with their PII replaced by keyed surrogates.

    If ``key`` is empty, it is derived from all the original texts, so results are deterministic for
    a given corpus. Pass a secret key to keep surrogates stable as the corpus changes.
    """
    docs = read(spark, data, "documents").select("doc_id", "text")
    if not key:
        hashes = (
            F.xxhash64(F.lit(salt), "text").cast("decimal(38, 0)") for salt in range(2)
        )
        key = ":".join(map(str, docs.agg(*map(F.sum, hashes)).first()))
    return surrogates.replace_entities(docs, key)


def benchmark_overlap(spark: SparkSession, data: Folder) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs = read(spark, data, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read(spark, data, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data: Folder) -> DataFrame:
    """Score all documents with a probabilistic suffix tree trained on 90% of them."""
    docs = read(spark, data, "documents")
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    return suffix_tree.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data: Folder) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.85 on four-word shingles, and count links."""
    docs = read(spark, data, "documents")
    return parity_join.jaccard_link_counts(docs, shingle_words=4, threshold=0.85)


def secret_findings(
    spark: SparkSession, data: Folder, output: OutputPath = None
) -> DataFrame:
    """List the secrets found in each document. With an ``output``, later runs are incremental."""
    docs = read(spark, data, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_ledger.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return secret_ledger.scan_history(docs, output).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data: Folder) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the junk rate of its URL template."""
    is_junk = url_templates.looks_like_junk(F.col("html"))
    return url_templates.classify_urls(
        read(spark, data, "pages"), is_junk, URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def quality_votes(spark: SparkSession, data: Folder) -> DataFrame:
    """Flag documents that pass the length and repetition filters and the label model as kept."""
    docs = read(spark, data, "documents").select("doc_id", "text")
    signals = stage(weak_supervision.with_signals(docs).drop("text"))
    probability = weak_supervision.fit_label_model(signals).probability()
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return signals.withColumn("probability", probability).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("probability") >= 0.5)).alias("kept"),
        "probability",
    )


def packed_sequences(
    spark: SparkSession, data: Folder, tokenizer_file: str = ""
) -> DataFrame:
    """Pack every document's tokens into as few training sequences as possible.

    The tokenizer defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    return packing_plan(read(spark, data, "documents"), tokenizer_file)


def quality_scores(spark: SparkSession, data: Folder) -> DataFrame:
    """Score every document's quality with a classifier trained on 80% of the labels."""
    docs = read(spark, data, "documents").select("doc_id", "text")
    return with_quality(docs, read(spark, data, "labels")).select(
        "doc_id",
        _is_held_out(_CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        "predicted",
    )


def read(spark: SparkSession, data_dir: Folder, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted``, training on the ``quality`` labels that are not held out."""
    train_df = labels.filter(~_is_held_out(_CLASSIFIER_FOLDS)).selectExpr(
        "doc_id", "quality AS label"
    )
    return nbsvm.classify(docs, nbsvm.fit_classifier(docs, train_df), QUALITY_THRESHOLD)


def packing_plan(docs: DataFrame, tokenizer_file: str = "") -> DataFrame:
    """Return each document chunk with its token id checksum, assigned sequence and offset."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = tokens.tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def _is_held_out(n_folds: int) -> Column:
    """Flag holdout documents by a hash of ``doc_id`` alone. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)
