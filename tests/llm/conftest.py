import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def awkward_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
