from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest

from tableferry.session import run_concurrently, shared_folder
from tests.helpers import SimulatedCrash


def session_without_setting(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    sc = session.sparkContext
    sc.master = master
    sc.getCheckpointDir.return_value = None

    def set_checkpoint_dir(path: str) -> None:
        sc.getCheckpointDir.return_value = path

    sc.setCheckpointDir = set_checkpoint_dir
    return session


def test_local_session_creates_default_shared_folder():
    assert Path(shared_folder(session_without_setting("local[4]"))).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_setting(master))


def test_concurrent_results_preserve_input_order(spark):
    second_done = Event()

    def process_item(item: int) -> int:
        if item == 0:
            second_done.wait(60)
        second_done.set()
        return item

    assert run_concurrently(spark, process_item, [0, 1]) == [0, 1]


def test_concurrent_tasks_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, sc.getLocalProperty, ["spark.jobGroup.id"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly", "nightly"]


def test_pending_tasks_do_not_start_after_interrupt(spark):
    started = []

    def record_and_crash(item: int) -> None:
        started.append(item)
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, record_and_crash, range(5), limit=1)
    assert started == [0]
