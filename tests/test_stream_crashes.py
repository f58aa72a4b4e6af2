"""Crash each streaming job after it writes its second batch but before Spark commits it.

Logs are compacted before every batch, so the replayed batch also exercises compaction.
"""

from contextlib import suppress
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from reelmark.queries.registry import QUERIES
from reelmark.sources import batch_tables
from reelmark.streaming.job import StreamJob
from tests.guarantees import CHECKS, Facts
from tests.support import SQL_STATEMENTS, SimulatedCrash, assert_matches_sql

STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.fixture(scope="module", autouse=True)
def crash_and_restart():
    original_run = StreamJob.run
    started_jobs = set()
    crashed_jobs = set()

    def run_with_crash(job, *streams):
        started_jobs.add(job)
        original_store = job.store

        def store_and_crash(batch_df, batch_id):
            original_store(batch_df, batch_id)
            if batch_id == 1:
                crashed_jobs.add(job)
                raise SimulatedCrash

        with patch.object(job, "store", store_and_crash), suppress(
            StreamingQueryException
        ):
            return original_run(job, *streams)
        return original_run(job, *streams)

    compact_every_batch = patch.object(batch_tables, "BATCHES_PER_FOLD", 1)
    with patch.object(StreamJob, "run", run_with_crash), compact_every_batch:
        yield
    assert started_jobs and crashed_jobs == started_jobs


@pytest.mark.parametrize(
    "name", [name for name in STREAM_QUERIES if name in SQL_STATEMENTS]
)
def test_replayed_batch_causes_no_data_loss_or_duplicates(
    run_query, spark, awkward_dir, name
):
    result = run_query(spark, awkward_dir)
    assert_matches_sql(result, SQL_STATEMENTS[name], awkward_dir, allow_empty=False)


@pytest.mark.parametrize("name", [name for name in STREAM_QUERIES if name in CHECKS])
def test_replayed_batch_preserves_invariants(run_query, spark, planted_dir, name):
    _, rows = run_query(spark, planted_dir)
    CHECKS[name](rows, Facts(planted_dir))
