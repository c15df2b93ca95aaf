"""Fixtures for small corpora with edge-case rows. All texts are synthetic."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df


@pytest.fixture(scope="session")
def given_docs(spark, learning_dir) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{learning_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def library_ids():
    """Return a factory that loads a tokenizer file as a reference encoder, calling ``tokenizers`` on the whole text."""

    def load_encoder(filename: str):
        tokenizer = Tokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], filename))
        )
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder
