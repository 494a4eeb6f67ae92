from concurrent.futures import ThreadPoolExecutor

import pytest

from gleanery.jobs import JOBS
from gleanery.session import create_local_session
from tests.samples import generate_edge_case_tables
from tests.support import get_data_dir, write_tables


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "background_job" in item.keywords)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
    }
    session = create_local_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    return {
        "supplied": get_data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request, spark, folders):
    """Yield futures for the selected background jobs. Planning dominates small jobs, so they parallelize well."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "background_job" in item.keywords
    ]
    session = spark.newSession()

    def run_job(job, tables):
        return JOBS[job](session, folders[tables]).toArrow()

    with ThreadPoolExecutor(3) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
