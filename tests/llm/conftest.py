import os

import pytest

from tests.llm.support import make_corpus, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(make_corpus(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return make_corpus(spark, [])
