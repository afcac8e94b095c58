"""Shared fixtures for the Spark session and test data directories."""

import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import datasets


@pytest.fixture(scope="session")
def samples_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.maxMetadataStringLength", "10000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Return the directory selected by an indirect parameter: small, medium, odd or empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def start(spark):
    """Yield a function that submits a job once per directory and returns a future of its DataFrame.

    A job on small tables leaves most cores idle, so modules submit their jobs before the tests run.
    """
    pool = ThreadPoolExecutor(4)

    def run_job(job, input_dir):
        result_df = job(spark, input_dir)
        result_df.toArrow()
        return result_df

    yield functools.cache(functools.partial(pool.submit, run_job))
    pool.shutdown(cancel_futures=True)
