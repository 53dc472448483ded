"""Shared fixtures and Hypothesis settings for the corpus tests."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture
def odd_docs(frame):
    return with_conflicting_columns(frame(make_edge_case_documents(), DOCUMENT_SCHEMA))


@pytest.fixture
def no_docs(frame):
    return frame([], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the shared documents left-joined with their labels."""
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    return documents.merge(pd.read_parquet(f"{data_dir}/labels.parquet"), how="left")
