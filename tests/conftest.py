"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path
from threading import Event, Thread

import pytest

from fleetvitals.session import build_session
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry a failed task once, since a cluster would retry it too.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny plans once each, so favor fast compilation and small pages over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The telemetry spans the start of DST in this zone, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("fleetvitals tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_fleet(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows(spark):
    return generate_edge_case_fleet(seed=1)


@pytest.fixture(scope="session")
def odd_data(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture
def lost_shuffles(spark):
    """Simulate losing the only worker as each of a few upcoming shuffles produces output. Yield the lost shuffle IDs."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    first_shuffle_id = sc.newShuffleId() + 1
    host = sc.env().blockManager().blockManagerId().host()
    finished, lost_shuffle_ids = Event(), []

    def simulate_worker_loss():
        # Spark aborts a stage after four consecutive failed attempts.
        for shuffle_id in range(first_shuffle_id, first_shuffle_id + 6, 2):
            while not tracker.getNumAvailableOutputs(shuffle_id):
                if finished.wait(0.002):
                    return
            sc.dagScheduler().workerRemoved("worker", host, "lost in a test")
            lost_shuffle_ids.append(shuffle_id)

    thread = Thread(target=simulate_worker_loss)
    thread.start()
    yield lost_shuffle_ids
    finished.set()
    thread.join()
