"""Corpus fixtures shared by all LLM job tests."""

from __future__ import annotations

import os

import pytest

from tests.llm.corpora import Corpus, write_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_docs(tmp_path_factory) -> Corpus:
    return write_edge_case_corpus(tmp_path_factory.mktemp("awkward-corpus"))


@pytest.fixture(scope="session")
def empty_docs(tmp_path_factory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="session")
def stored_docs() -> Corpus:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return Corpus.read(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=["awkward_docs", "empty_docs", "stored_docs"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(request.param)
