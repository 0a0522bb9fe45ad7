"""Fixtures that build small corpora for the corpus operator tests."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

# Column names the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMNS = (
    "assessment blocks bucket content copies count digest draw gram group hit hit_words items kept key key_0 label "
    "members n_words node original payload position rank rate record root row salt score size text_key words"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    dotted_map_column = {"a.b": create_map(lit("k"), lit(1))}
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS} | dotted_map_column
    )


@pytest.fixture
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition documents DataFrame with extra conflicting columns."""
    return lambda *rows: with_conflicting_columns(
        frame("doc_id BIGINT, text STRING", *rows).repartition(3)
    )


@pytest.fixture
def pages(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition web pages DataFrame with extra conflicting columns."""
    return lambda *rows: with_conflicting_columns(
        frame("page_id BIGINT, url STRING, html STRING", *rows).repartition(3)
    )


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
