"""Tests for loads under connection limits and deadlines, including hung reads."""

import threading
import time
from threading import Event

import pytest

from tableferry import Limits, TableFormatWarehouse, load_within_limits
from tableferry.deadlines import Deadline
from tableferry.errors import InvalidSpec
from tests.helpers import DataFrameSource, bag, make_load_spec

SLEEP_PREDICATE = "reflect('java.lang.Thread', 'sleep', 600000L + id) = ''"


def peak_concurrent_usage(results, get_usage) -> int:
    return max(
        sum(
            get_usage(other)
            for other in results
            if other.start_no <= result.start_no < other.end_no
        )
        for result in results
    )


def test_known_sizes_determine_start_order(spark, warehouse):
    source = DataFrameSource(a=spark.range(3), b=spark.range(3))
    specs = [make_load_spec("a", "id", 2), make_load_spec("b")]
    results = load_within_limits(
        source, warehouse, specs, 1, Limits(sizes={specs[1].target: 9})
    )
    assert [result.start_no for result in results] == [3, 1]


@pytest.mark.parametrize(
    "stuck",
    [make_load_spec("stuck", "id", 2), make_load_spec("stuck", mode="append")],
    ids=["bounds", "copy"],
)
def test_hung_read_is_cancelled_and_releases_connections(spark, warehouse, stuck):
    source = DataFrameSource(
        stuck=spark.range(2).where(SLEEP_PREDICATE), next=spark.range(5)
    )
    warehouse.overwrite(spark.range(7, 8), stuck.target)
    limits = Limits(connections=1, deadlines={stuck.target: 2})
    stuck_result, next_result = load_within_limits(
        source, warehouse, [stuck, make_load_spec("next")], limits=limits
    )

    assert (stuck_result.status, stuck_result.row_count) == ("failed", 0)
    assert stuck_result.error == "deadline: cancelled after 2 seconds"
    assert (next_result.row_count, next_result.start_no) == (5, 3)
    assert bag(warehouse.read(stuck.target)) == bag([(7,)])
    stack_traces = spark._jvm.java.lang.Thread.getAllStackTraces()
    executor_threads = (
        thread
        for thread in stack_traces
        if thread.getName().startswith("Executor task")
    )
    assert not any(
        "sleep" in str(frame)
        for thread in executor_threads
        for frame in stack_traces[thread]
    )


def test_connection_wait_does_not_count_toward_deadline(spark, warehouse):
    source = DataFrameSource(
        stuck=spark.range(1).where(SLEEP_PREDICATE), next=spark.range(5)
    )
    specs = [make_load_spec("stuck"), make_load_spec("next")]
    limits = Limits(connections=1, seconds=5)
    results = load_within_limits(source, warehouse, specs, limits=limits)
    assert [result.status for result in results] == ["failed", "success"]


@pytest.mark.parametrize(
    ("budget", "outcome"), [(3, (1, "success")), (2, (0, "failed"))]
)
def test_uncancellable_load_holds_connections_and_never_publishes(
    spark, warehouse, budget, outcome
):
    source = DataFrameSource(stuck=spark.range(4), next=spark.range(4))
    stuck_spec = make_load_spec("stuck", "id", 2, bounds=(0, 3))
    next_spec = make_load_spec("next", "id", 2)
    write_done = Event()
    resume = Event()
    threads_before = set(threading.enumerate())

    def write_and_block(df, output_dir, write):
        write(df)
        if "/stuck/" in output_dir:
            write_done.set()
            resume.wait()

    limits = Limits(budget, deadlines={stuck_spec.target: 4}, grace_seconds=0.2)
    stuck_result, next_result = load_within_limits(
        source,
        warehouse.guarded(write_and_block),
        [stuck_spec, next_spec],
        limits=limits,
    )
    resume.set()
    for thread in set(threading.enumerate()) - threads_before:
        thread.join(30)

    assert write_done.is_set() and stuck_result.error.endswith("its reads did not stop")
    assert (next_result.connections, next_result.status) == outcome
    assert (
        not warehouse.exists(stuck_spec.target)
        and warehouse.unused_folders(stuck_spec.target) == []
    )


def test_deadline_does_not_cancel_publish_in_progress(spark):
    deadline = Deadline(spark, 0.5, 0)

    def publish_slowly() -> str:
        deadline.meet()
        time.sleep(1)
        return "published"

    assert deadline.run(publish_slowly) == "published"


def test_rejects_unenforceable_limits(spark):
    with pytest.raises(InvalidSpec):
        Limits(connections=0)
    source = DataFrameSource(t=spark.range(1))
    managed_warehouse = TableFormatWarehouse(spark, "orc")
    with pytest.raises(InvalidSpec):
        load_within_limits(
            source, managed_warehouse, [make_load_spec("t")], limits=Limits(seconds=9)
        )
