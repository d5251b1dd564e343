"""Shared fixtures: small edge-case DataFrames and the tokenizer used by the token tests."""

import pytest
import tokenizers

from tests.llm.odd_rows import make_edge_case_documents, with_conflicting_columns
from wordheft.llm.queries import TOKENIZER_FILE, load_training_tokenizer
from wordheft.llm.tokenizer import resolve_vocabulary_path


@pytest.fixture(scope="session")
def odd_docs(spark):
    df = spark.createDataFrame(make_edge_case_documents(), "doc_id long, text string")
    return with_conflicting_columns(df).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return load_training_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder: encode a whole text with ``tokenizers`` and append the end-of-text id."""
    reference = tokenizers.Tokenizer.from_file(
        str(resolve_vocabulary_path(TOKENIZER_FILE))
    )
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 0]
