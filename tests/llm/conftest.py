"""Small corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import read_rows


@pytest.fixture(scope="session")
def documents(table):
    """Factory that builds a DataFrame of ``doc_id`` and ``text`` from texts, with IDs starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def odd_corpus_dir(tiny_dir, tmp_path_factory):
    """The tiny corpus with edge-case texts, null languages and sources, and one text that makes up a third of it."""
    docs = read_rows(tiny_dir, "documents")
    docs += [{"text": text} for text in EDGE_CASE_TEXTS] + [docs[3]] * 100
    tables = {name: read_rows(tiny_dir, name) for name in ("benchmark", "embeddings")}
    docs_with_ids = [{**doc, "doc_id": i - 5} for i, doc in enumerate(docs)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        tiny_dir,
        documents=docs_with_ids,
        **tables
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tiny_dir, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("empty-corpus"),
        tiny_dir,
        documents=[],
        benchmark=[],
        embeddings=[],
    )
