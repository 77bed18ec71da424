import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hashpulse.session import build_session
from tests import awkward_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The test data spans a daylight saving time transition in this zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_feed.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_feed.write(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def side_by_side(request):
    """Provide a helper that submits ``run_case`` with each selected case's parameters and returns futures by case ID.

    Query planning dominates small Spark jobs, so running the cases concurrently saves most of their runtime.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case):
        cases = [
            item.callspec
            for item in request.session.items
            if item.function is test_func
        ]
        return {case.id: pool.submit(run_case, **case.params) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
