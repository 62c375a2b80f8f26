import os

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record every Arrow table collected to the driver through ``toArrow`` during the test."""
    dataframe_cls, tables = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        tables.append(original_to_arrow(df))
        return tables[-1]

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return tables
