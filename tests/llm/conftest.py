import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward_corpus"),
        CONFLICTING_COLUMNS,
        **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))
