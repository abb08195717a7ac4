"""Test each query against its reference implementation on sample, edge-case and empty tables."""

import math
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from milepost.llm import queries
from tests.llm import by_hand
from tests.llm.support import read_rows, get_tokenizer_path
from tests.support import assert_same_rows


@pytest.fixture(params=["medium_data", "awkward_corpus", "empty_corpus"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(folder):
    return read_rows(folder, "documents")


def check_schema_and_collect(df, expected_schema: str) -> list:
    """Assert that the leading columns have the expected names and types, then collect the rows."""
    expected_dtypes = [tuple(column.split()) for column in expected_schema.split(",")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return df.collect()


def test_archive_pages(spark, folder):
    rows = check_schema_and_collect(
        queries.archive_pages(spark, folder),
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint",
    )
    expected = by_hand.archive_pages(read_rows(folder, "pages", "page_id", "html"))
    assert_same_rows([row[:5] for row in rows], list(expected))


def test_replace_personal_data(spark, folder, docs):
    rows = check_schema_and_collect(
        queries.replace_personal_data(spark, folder), "doc_id bigint, text string"
    )
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    original_docs = set(docs)
    assert all((row[:2] in original_docs) == (row.n_replaced == 0) for row in rows)
    original_pii = set().union(*(by_hand.find_pii(text) for _, text in docs))
    assert not any(by_hand.find_pii(row.text) & original_pii for row in rows)
    assert all(
        by_hand.find_pii(text) for _, text in original_docs - {row[:2] for row in rows}
    )


def test_benchmark_overlap(spark, folder, docs):
    rows = check_schema_and_collect(
        queries.benchmark_overlap(spark, folder),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
    )
    assert_same_rows(
        rows, list(by_hand.benchmark_overlap(docs, read_rows(folder, "benchmark")))
    )


def test_language_model_scores(spark, folder, docs):
    rows = check_schema_and_collect(
        queries.language_model_scores(spark, folder),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
    assert_same_rows([row[:6] for row in rows], list(by_hand.unigram_scores(docs)))
    assert all(-math.inf < row.score < 0 for row in rows)
    if len(docs) >= 1000:
        held_out_rows = [row for row in rows if row.held_out]
        assert sum(row.score for row in held_out_rows) > 0.95 * sum(
            row.base_score for row in held_out_rows
        )


def test_near_duplicate_groups(spark, folder, docs):
    result_df = queries.near_duplicate_groups(spark, folder)
    rows = check_schema_and_collect(
        result_df,
        "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
    )
    n_links = Counter(row for link in by_hand.links(docs, 4, 0.85) for row in link)
    components = by_hand.components(docs, 4, 0.85)
    assert_same_rows(rows, [(*row, n_links[i]) for i, row in enumerate(components)])


def test_secret_findings(spark, folder, docs):
    rows = check_schema_and_collect(
        queries.secret_findings(spark, folder),
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string",
    )
    assert_same_rows([row[:5] for row in rows], list(by_hand.secret_findings(docs)))
    assert all(by_hand.sha256(row.spans) == row.base_sha256 for row in rows)


def test_url_verdicts(spark, folder):
    rows = check_schema_and_collect(
        queries.url_verdicts(spark, folder),
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    expected = by_hand.url_rules(read_rows(folder, "pages", "page_id", "url"))
    assert_same_rows([row[:4] for row in rows], list(expected))
    for row in rows:
        rule_verdict = (
            "allow" if row.rule in ("com/", "www.example.com/en/") else "block"
        )
        assert row.verdict in ([rule_verdict] if row.rule else ["allow", "block"])


def test_quality_votes(spark, folder, docs):
    rows = check_schema_and_collect(
        queries.quality_votes(spark, folder),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    assert_same_rows([row[:7] for row in rows], list(by_hand.quality_signals(docs)))
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in rows
    )
    if len(docs) >= 1000:
        labels = dict(read_rows(folder, "labels"))
        eval_rows = [
            row for row in rows if row.doc_id in labels and not row.base_failed
        ]
        assert sum(row.kept == labels[row.doc_id] for row in eval_rows) > 0.98 * len(
            eval_rows
        )


def test_packed_sequences(spark, folder, docs):
    rows = check_schema_and_collect(
        queries.packed_sequences(spark, folder),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint",
    )
    expected = by_hand.token_pieces(docs, Tokenizer.from_file(get_tokenizer_path()))
    assert_same_rows([row[:5] for row in rows], list(expected))
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1


def test_quality_scores(spark, folder, docs):
    result_df = queries.quality_scores(spark, folder)
    rows = check_schema_and_collect(
        result_df, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    expected = [(doc_id, by_hand.held_out(doc_id, 5)) for doc_id, _ in docs]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    if len(docs) >= 1000:
        labels = dict(read_rows(folder, "labels"))
        held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
        assert sum(
            row.predicted == labels[row.doc_id] for row in held_out_rows
        ) > 0.96 * len(held_out_rows)
