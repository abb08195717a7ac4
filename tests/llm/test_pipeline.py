"""Tests for the corpus pipeline. All texts and credentials are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm import queries
from tests.llm import by_hand
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    junk,
    prose,
    get_tokenizer_path,
    write_tables,
)
from tests.support import collect_sorted_rows


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = prose(rng, 40)
    clean_texts = [prose(rng, 150) for _ in range(80)]
    dirty_texts = [
        f"{prose(rng, 150)} password=made-up-value",
        *[
            clean_texts[0],
            apply_random_edits(rng, clean_texts[1], 2),
            f"{prose(rng, 150)} {benchmark_item}",
        ],
        *(junk(rng, 150) for _ in range(40)),
    ]
    docs = list(enumerate(clean_texts + dirty_texts))
    labels = [(doc_id, int(doc_id < 84)) for doc_id in range(len(docs) - 5)]
    data_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_item)]
    )

    redacted_doc = 80, dirty_texts[0].replace("password=made-up-value", "[REDACTED]")
    expected = by_hand.token_pieces(
        [*docs[:80], redacted_doc], Tokenizer.from_file(get_tokenizer_path())
    )
    assert [
        row[:5] for row in collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
    ] == list(expected)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_all_columns_of_edge_case_rows(spark, awkward_corpus, name):
    docs_df = queries.read(spark, awkward_corpus, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, awkward_corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[2:] for row in result_df.collect()} == {tuple(CONFLICTING_COLUMNS)}


def test_packs_all_edge_case_rows(spark, awkward_corpus):
    docs_df = queries.read(spark, awkward_corpus, "documents")
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, awkward_corpus)
    assert packed_df.filter("piece = 0").count() == docs_df.count()


def test_empty_tables_pass_through_all_stages(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_redaction_updates_n_chars_only_for_changed_texts(spark):
    docs_df = documents(spark, ["é secret=made-up-value", "plain", None]).withColumn(
        "n_chars", F.lit(-1)
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    assert collect_sorted_rows(redacted_df) == [
        (0, "é [REDACTED]", 12),
        (1, "plain", -1),
        (2, None, -1),
    ]
