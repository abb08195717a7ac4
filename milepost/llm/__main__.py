"""Command-line entry point for the corpus queries."""

from milepost.cli import main
from milepost.llm import queries

QUERIES = [
    queries.archive_pages,
    queries.replace_personal_data,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.secret_findings,
    queries.url_verdicts,
    queries.quality_votes,
    queries.packed_sequences,
    queries.quality_scores,
]

main(jobs={query.__name__: query for query in QUERIES})
