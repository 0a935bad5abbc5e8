"""Fixtures for edge-case inputs that every corpus operator must handle."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.with_conflicting_columns(
        corpus.make_documents(spark, corpus.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.make_documents(spark, [])
