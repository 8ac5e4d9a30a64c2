"""Fixtures for the sample corpus and small synthetic corpora."""

import pytest

from liftcast.llm.tables import read_corpus
from tests.compare import collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="package")
def sample_texts(spark, data_dir):
    """Return the sample corpus texts, keyed by document ID."""
    return {
        row["doc_id"]: row["text"]
        for row in collect_dicts(read_corpus(spark, data_dir))
    }


@pytest.fixture(scope="package")
def odd_docs(spark):
    """Return the edge-case texts with a duplicate last row and extra columns whose names collide with the operators'."""
    return with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS.items(), max(EDGE_CASE_TEXTS.items())]
        )
    )


@pytest.fixture(scope="package")
def no_docs(spark):
    return make_documents_df(spark, [])
