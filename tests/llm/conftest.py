import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds documents from ``(doc_id, text, lang, source)``; trailing fields default to null."""

    def make_documents(rows):
        padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
        return spark.createDataFrame(
            [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
            DOCUMENT_SCHEMA,
        ).coalesce(2)

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(documents):
    return with_conflicting_columns(documents(EDGE_CASE_DOCUMENTS))
