import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from changewatch.session import build_local_session, temporary_settings
from changewatch.sources.folders import SHARED_FOLDER_SETTING
from tests import awkward
from tests.support import CLUSTER_LIKE_SETTINGS, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    }
    return build_local_session(8, settings)


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_source(test_data):
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def large_source(test_data):
    return os.path.join(test_data, "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory, awkward_tables):
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def like_a_cluster(spark):
    with temporary_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after every Parquet write by dropping all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_with_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    return written_paths


@pytest.fixture(scope="session")
def outcomes_by_test():
    return {}


@pytest.fixture
def check_job(request, spark, outcomes_by_test, job):
    """Return a function that runs ``check(session, job)`` in an isolated session with the given settings.

    On small tables, stage scheduling dominates a job's runtime. The first parametrized case of a test therefore runs
    the check for all selected jobs concurrently, and each case passes or fails on the cached result for its own job.
    """

    def run_in_new_session(check, selected_job, settings):
        session = spark.newSession()
        with temporary_settings(session, settings):
            check(session, selected_job)

    def run_check(check, settings=None):
        if request.function not in outcomes_by_test:
            jobs = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                futures = {
                    selected_job: pool.submit(
                        run_in_new_session, check, selected_job, settings or {}
                    )
                    for selected_job in jobs
                }
            outcomes_by_test[request.function] = futures
        outcomes_by_test[request.function][job].result()

    return run_check
