import os

import pytest

from carsift.session import build_session
from tests.odd_tables import build_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = build_session("carsift-tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return the directory of the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    """Return the directory of the smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, ties, duplicates and malformed data."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **build_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_scale(spark):
    """Apply ``LARGE_SCALE_SETTINGS`` for the duration of the test."""
    for key, value in LARGE_SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def plans(spark):
    """Return a function that lists the physical plans executed since its last call, or since the test started."""

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 200, 0), 200)
        return {
            run.executionId(): run for run in map(recent.apply, range(recent.size()))
        }

    def get_new_plans():
        new_runs = {
            run_id: run
            for run_id, run in get_recent_executions().items()
            if run_id > max(seen_ids)
        }
        seen_ids.update(new_runs)
        return [run.physicalPlanDescription() for run in new_runs.values()]

    seen_ids = {-1, *get_recent_executions()}
    return get_new_plans
