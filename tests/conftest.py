import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import EdgeCaseGenerator, write_datasets
from tripstrata.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, since results must be time zone independent."""
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("session-warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(1).datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


class CommitFailureInjector:
    """Injects a failure right after every table commit except the first `spare` commits."""

    spare = 0

    def after_commit(self) -> None:
        self.spare -= 1
        if self.spare < 0:
            raise InterruptedError("stopped by the test")

    def until_done(self, job: Callable, *args) -> int:
        """Retry the job until it succeeds and return the number of injected failures."""
        for n_failures in range(20):
            try:
                job(*args)
                return n_failures
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
        raise AssertionError("the job makes no progress")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark session options and restore the original values after the test."""
    original_conf = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the query plans used for large inputs: salted joins with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("tripstrata.operators.joins.ROWS_PER_SALT", 5)
