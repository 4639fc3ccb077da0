import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tapwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large, fractional UTC offset, since results must not depend on the time zone."""
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tapwatch-tests", **options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so Spark plans joins as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def running_jobs():
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, spark, running_jobs):
    """Return a function that collects a job's result as an Arrow table.

    Small jobs leave most cores idle, so all of a test's parametrised ``job`` cases are submitted together.
    """
    pool, futures = running_jobs

    def run_job(job, folder):
        return job(spark, folder).toArrow()

    def get_result(job, folder):
        if (job, folder) not in futures:
            cases = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {(case, folder): pool.submit(run_job, case, folder) for case in cases}
            )
        return futures.pop((job, folder)).result()

    return get_result
