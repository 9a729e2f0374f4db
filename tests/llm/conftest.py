import pytest


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    from aqflow.llm.workers import ship_package
    ship_package(spark)


@pytest.fixture()
def documents(spark):
    """Builds documents from texts; extra columns clash with names that operators use inside."""
    def build(texts, sources=None):
        rows = [(i, t, (sources or ["a"] * len(texts))[i], i, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, row long, bucket string")
    return build
