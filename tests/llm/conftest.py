import pytest
from pyspark import cloudpickle

import funnelscope.llm


@pytest.fixture(scope="session", autouse=True)
def _ship_to_workers():
    """Python workers get the subpackage by value, wherever the tests are started."""
    cloudpickle.register_pickle_by_value(funnelscope.llm)


@pytest.fixture()
def table(spark):
    def make(rows, schema="doc_id long, text string, lang string, source string"):
        return spark.createDataFrame(rows, schema)
    return make
