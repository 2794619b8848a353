from functools import partial
from time import sleep

import pytest

from fieldreach.concurrency import run_concurrently
from tests.support import InjectedFailure


def test_returns_results_in_submission_order(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(12)]
    ) == list(range(12))


def test_actions_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        assert run_concurrently(
            spark, [partial(sc.getLocalProperty, "spark.scheduler.pool")]
        ) == ["reports"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_failure_is_raised_after_other_actions_complete(spark):
    completed = []

    def fail():
        raise InjectedFailure

    def finish_slowly():
        sleep(0.3)
        completed.append(True)

    with pytest.raises(InjectedFailure):
        run_concurrently(spark, [fail, finish_slowly])
    assert completed
