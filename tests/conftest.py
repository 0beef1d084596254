import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from guestkeep.session import build_session
from tests.samples import (
    write_edge_case_tables,
    write_extreme_tables,
    write_tables,
    write_worked_example,
)

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Daylight saving and a half-hour offset expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session("guestkeep tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    """Path to a dataset of about 150 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Path to a dataset of about 1,500 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large():
    """Path to a dataset of about 15,000 customers, for statistical checks with tight tolerances."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    return write_extreme_tables(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    return write_worked_example(tmp_path_factory.mktemp("example"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run a check concurrently for all selected cases of a parametrised test, reporting each result separately.

    Query planning dominates the runtime on small tables, so this is several times faster than running sequentially.
    """

    def run(check):
        if request.node not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(max_workers=6) as pool:
                finished_cases.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        return finished_cases[request.node].result()

    return run


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written or collected, keyed by job name."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            plans[spark.sparkContext.getLocalProperty("tested_job")].append(plan)
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for action in ("collect", "toArrow"):
        monkeypatch.setattr(
            df_class, action, with_plan_capture(getattr(df_class, action))
        )
    return plans
