import pytest
from tokenizers import Tokenizer

from fundlake.llm.queries import get_tokenizer_path
from tests.builders import make_df
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, add_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return add_conflicting_columns(make_df(DOCS_SCHEMA, EDGE_CASE_ROWS)).coalesce(2)


@pytest.fixture
def no_docs(spark):
    return make_df(DOCS_SCHEMA, [])


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
