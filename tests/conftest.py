import os
from contextlib import ExitStack
from itertools import count
from pathlib import Path

import pytest

from rollbook.session import build_session
from rollbook.store.manifest import write_manifest
from tests.support.messy import generate_messy_tables
from tests.support.sessions import FORCE_SHUFFLE_CONF, configured, recorded_writes
from tests.support.tables import JobHarness, student, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(configured(spark, conf))


@pytest.fixture
def spread_out(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return JobHarness(spark, tmp_path_factory.mktemp("empty")).input_dir


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("messy")
    write_tables(input_dir, messy)
    return str(input_dir)


@pytest.fixture
def campus(spark, tmp_path):
    """Return a job harness with an empty input directory and a new store."""
    return JobHarness(spark, tmp_path)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Run a job and inject a failure just before its nth commit, after the data files are written."""

    def run(campus, job, nth=1, **options):
        commit_counter = count(1)

        def write_manifest_or_fail(*args):
            if next(commit_counter) == nth:
                raise InterruptedError("stopped on purpose")
            write_manifest(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(
                "rollbook.store.tables.write_manifest", write_manifest_or_fail
            )
            campus.run(job, **options)

    return run


@pytest.fixture
def writes():
    """Record the tables written during the test, including scratch tables."""
    with recorded_writes() as written_tables:
        yield written_tables


@pytest.fixture
def school(campus):
    """Seed two students enrolled in course 1, which is worth 6 credits in each of two degrees.

    Course 2 is worth 8 credits in degree 1 and requires a balance of 10. Student 1 has 5 credits.
    """
    campus.deliver(
        degrees=[(1, "Law"), (2, "Art")],
        courses=[(1, "Logic", 6, 1000, 1, None, 0), (2, "Ethics", 8, 1001, 1, 1, 10)],
        course_degrees=[(1, 1), (1, 2), (2, 1)],
        students=[student(1), student(2)],
        enrolments=[(1, 1, 1, "24S1"), (2, 2, 1, "24S1")],
        grade_sheets=[(1, 1, 0), (2, 2, 70)],
        approvals=[(1, 1, 1, False), (2, 1, 2, False)],
        credit_ledger=[(4, 1, 1, 5)],
    )
    return campus
