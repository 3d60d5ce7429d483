import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.limits import BROADCAST_BYTES, ROWS_PER_GROUP
from milepost.plans.catalog import PLANS
from milepost.session import build_session
from milepost.warehouse.tables import Warehouse
from tests import awkward_fleet
from tests.support import arrow_to_rows, write_data_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so small buffers and short plan descriptions reduce overhead.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn1g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table code paths on small tables and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(ROWS_PER_GROUP, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"), str(tmp_path / "checkpoints"))


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{data_root}/sf0.01",
        "medium": f"{data_root}/sf0.1",
        "awkward": write_data_set(
            tmp_path_factory.mktemp("awkward"), **awkward_fleet.tables()
        ),
        "empty": write_data_set(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def plan_runs(request, spark, strained_spark, data_dirs):
    """Submit the plans that the selected tests need. They mostly wait on Spark, so several run concurrently."""

    def run_plan(plan, data_set):
        session = strained_spark if data_set == "awkward" else spark
        return PLANS[plan](session, data_dirs[data_set]).toArrow()

    test_params = [
        test.callspec.params
        for test in request.session.items
        if "outcome" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        key: pool.submit(run_plan, *key)
        for key in dict.fromkeys(
            (params["plan"], params["data_set"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(plan_runs, plan, data_set):
    """Return the result of ``plan`` on ``data_set`` as an Arrow table; both are parameters of the test."""
    return plan_runs[plan, data_set].result()


@pytest.fixture
def rows(outcome):
    return arrow_to_rows(outcome)


@pytest.fixture
def data_dir(data_dirs, data_set):
    return data_dirs[data_set]
