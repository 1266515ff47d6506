import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    with_colliding_columns,
)


@pytest.fixture(scope="session")
def documents(table) -> Callable[[list], DataFrame]:
    """Return a factory for documents from (id, text) pairs, with extra collision-prone columns."""
    return lambda texts: with_colliding_columns(
        table(DOCUMENTS_SCHEMA, make_document_rows(texts))
    ).coalesce(2)


@pytest.fixture(scope="session")
def vocabulary() -> Callable[[str], str]:
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
