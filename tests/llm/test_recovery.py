"""Test that operators that shuffle return the same rows when shuffle output is lost mid-run."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

import corpus_pipeline
from renewcast.llm import queries
from tests.support import assert_same_rows

# Inject failures rarely enough that no stage exhausts its four attempts.
SHUFFLES_PER_LOSS = 4


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Every few shuffles, notify the scheduler that the worker holding all map output was lost."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()

    def get_latest_shuffle_id() -> int:
        return max(
            map(int, tracker.shuffleStatuses().keys().mkString(" ").split()), default=0
        )

    def inject_failures() -> None:
        next_failure_id = get_latest_shuffle_id() + SHUFFLES_PER_LOSS
        while not stop_event.wait(0.005):
            if (
                shuffle_id := get_latest_shuffle_id()
            ) >= next_failure_id and tracker.getNumAvailableOutputs(shuffle_id):
                sc.dagScheduler().workerRemoved(
                    "worker", block_manager_id.host(), "lost for a test"
                )
                next_failure_id = shuffle_id + SHUFFLES_PER_LOSS

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def get_retried_stages(spark: SparkSession) -> set[int]:
    """Return the IDs of stages that needed more than one attempt."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return {stage.stageId for stage in stages if stage.currentAttemptId > 0}


def test_results_are_unchanged_after_shuffle_output_loss(spark, tables, many_slices):
    jobs = (corpus_pipeline.run, queries.substring_dedup, queries.exact_dedup)
    baseline = [job(spark, tables).toArrow() for job in jobs]
    with losing_shuffle_output(spark):
        recovered = [job(spark, tables).toArrow() for job in jobs]
    for actual, expected in zip(recovered, baseline):
        assert_same_rows(actual, expected)
    assert get_retried_stages(spark)
