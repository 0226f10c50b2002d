import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from casemill.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so tests can simulate task failures and retries, as on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that uses large-table plans on small data: no auto-broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def computed_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    plans = []

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint)
    )
    return plans
