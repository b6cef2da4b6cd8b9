"""One Spark session for all tests, and the job runs that they share."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.session import build_session
from tests.made_up import write_synthetic_tables
from tests.support import SYNTHETIC_DATASET, Run, get_data_dir

CONCURRENT_JOBS = 4


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Put the tests that wait for a job last, so that the jobs finish while the other tests run."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tiny data the optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    return build_session("tests", "local[*]", settings)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Builds a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def scattered_table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Like ``table``, in a session that treats small data as large: no partition is merged and nothing is broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda schema, rows=(): create_local_dataframe(session, rows, schema)


@pytest.fixture(scope="session", autouse=True)
def started_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple, Future]]:
    """Start every job that a selected test asks for. Small jobs mostly wait on Spark, so several run at a time."""
    made_up = write_synthetic_tables(tmp_path_factory.mktemp(SYNTHETIC_DATASET))
    wanted = [
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    ]

    def run_on(job: Callable, data_set: str, out_dir: Path) -> Run:
        return Run.of(
            spark,
            job,
            made_up if data_set == SYNTHETIC_DATASET else get_data_dir(data_set),
            out_dir,
        )

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    cases = dict.fromkeys(wanted)
    yield {
        (job, name): pool.submit(
            run_on, job, name, tmp_path_factory.mktemp(job.__name__)
        )
        for job, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request: pytest.FixtureRequest, started_runs: dict[tuple, Future]) -> Run:
    """The finished run of the job and data set that ``support.runs`` chose."""
    return started_runs[request.param].result()
