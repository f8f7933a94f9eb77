import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tripstrata.llm.jobs import create_document_encoder
from tripstrata.llm.tokens import DocumentEncoder


@pytest.fixture
def odd_documents(spark) -> DataFrame:
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def encoder(spark) -> DocumentEncoder:
    return create_document_encoder(spark)
