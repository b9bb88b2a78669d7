import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Documents from (id, text) pairs, with a further column whose name operators use inside."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, high string")
