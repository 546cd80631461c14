import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slackwater.session import SPARK_CONFIG
from tests.datasets import Dataset, generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """The shared sample dataset at its smallest scale factor."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small tables with many ties, nulls, duplicates and late rows, streamed in three batches."""
    return Dataset.write(
        tmp_path_factory.mktemp("awkward"),
        deliveries=3,
        **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started(request, spark, dataset):
    """Run a test module's queries concurrently, since a single query leaves most cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(dataset.run, spark, query)
        for query in dict.fromkeys(queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query):
    """The Arrow result of the query set by ``parametrize_queries``, run on ``dataset``."""
    return started[query].result()
