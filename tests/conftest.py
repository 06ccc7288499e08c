"""Local SparkSession fixture shared by all tests."""

import pytest

from tallygrid.session import get_session
from tests.plan_log import event_log_settings

pytest.register_assert_rewrite("tests.support", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "tallygrid tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.default.parallelism": "2",
            "spark.stage.maxConsecutiveAttempts": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
            **event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
