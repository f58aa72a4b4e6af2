"""Verify query results while simulating executor loss by dropping shuffle output and cached blocks."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import SQL_STATEMENTS, assert_matches_sql

# Queries that compute intermediate row counts or rely on row IDs, partition IDs, salts or caches.
FAULT_INJECTION_QUERIES = [
    "medallion_run",
    "movie_pagerank",
    "similar_movies",
    "weighted_ranking",
    "movie_rating_spread",
    "rejected_ratings",
    "rating_revisions",
    "user_activity",
]
SECONDS_BETWEEN_LOSSES = 0.5


def get_latest_keys(scala_map):
    return sorted(int(key) for key in scala_map.keys().mkString(" ").split())[-4:]


@pytest.fixture(scope="module", autouse=True)
def losses(spark):
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    spark_env = jvm.org.apache.spark.SparkEnv.get()
    output_tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()

    def inject_faults():
        rng, n_lost = random.Random(0), 0
        while not stop_event.wait(SECONDS_BETWEEN_LOSSES):
            for shuffle_id in get_latest_keys(output_tracker.shuffleStatuses()):
                if n_outputs := output_tracker.getNumAvailableOutputs(shuffle_id):
                    partition = rng.randrange(n_outputs)
                    # Spark may have cleaned up the shuffle in the meantime.
                    with suppress(Py4JJavaError):
                        output_tracker.unregisterMapOutput(
                            shuffle_id, partition, block_manager.blockManagerId()
                        )
                        n_lost += 1
            for rdd_id in get_latest_keys(spark_context.getPersistentRDDs()):
                block_id = jvm.org.apache.spark.storage.RDDBlockId(
                    rdd_id, rng.randrange(3)
                )
                block_manager.master().removeBlock(block_id)
        return n_lost

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        yield
        stop_event.set()
    assert future.result()


@pytest.mark.parametrize("name", FAULT_INJECTION_QUERIES)
def test_partition_recomputation_preserves_results(
    run_query, at_scale, awkward_dir, name
):
    result = run_query(at_scale, awkward_dir)
    assert_matches_sql(result, SQL_STATEMENTS[name], awkward_dir, allow_empty=False)
