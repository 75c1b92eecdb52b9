"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents.

    Covers nulls, blank and very long texts, duplicate IDs and rows, and conflicting column names.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS).checkpoint())


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])
