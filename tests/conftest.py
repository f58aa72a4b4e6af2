import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmark.queries.registry import QUERIES
from reelmark.session import build_session, create_isolated_session
from reelmark.sources.scratch import scratch_scope
from tests import awkward_tables, planted_tables

pytest.register_assert_rewrite("tests.support", "tests.guarantees")

# The suite runs thousands of short jobs, which don't benefit from the slower C2 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)

MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark():
    """Provide a local session in a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        "reelmark tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
            "spark.stage.maxConsecutiveAttempts": 100,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": 10,
            "spark.python.sql.dataFrameDebugging.enabled": False,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """Provide a session without auto-broadcast or partition coalescing to mimic large tables."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        },
    )


@pytest.fixture(params=["spark", "at_scale"])
def any_scale(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01/", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("planted"), planted_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def background(spark):
    """Provide a thread pool and a dict of its futures, keyed by test function."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_query(request, background, name):
    """Provide a function that runs the parametrized query ``name`` and returns its dtypes and rows.

    A small query leaves most cores idle, so a test's first case submits the queries for all cases.
    """
    pool, futures_by_test = background

    def collect_result(name, session, input_dir):
        with scratch_scope(session):
            result_df = QUERIES[name](session, input_dir)
            return result_df.dtypes, result_df.collect()

    def run(session, input_dir):
        test = request.function
        if test not in futures_by_test:
            cases = [item for item in request.session.items if item.function is test]
            names = [case.callspec.params["name"] for case in cases]
            futures_by_test[test] = {
                name: pool.submit(collect_result, name, session, input_dir)
                for name in names
            }
        return futures_by_test[test].pop(name).result()

    return run
