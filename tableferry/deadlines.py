"""Enforce timeouts by cancelling Spark jobs and verifying that they have stopped."""

from collections.abc import Callable
from concurrent.futures import Future
from threading import Lock, Thread
from time import monotonic, sleep
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tableferry.errors import DeadlineExceeded

Result = TypeVar("Result")

POLL_SECONDS = 0.05
MET, MISSED = "met", "missed"


class Deadline:
    """A timeout for a single operation, disabled if ``seconds`` is None.

    The operation calls ``meet`` just before publishing its result. Whichever happens first, that
    call or the timeout, sets the final state. An operation reported as cancelled can therefore
    never publish later, even if it couldn't be stopped.
    """

    def __init__(
        self, spark: SparkSession, seconds: float | None, grace_seconds: float
    ):
        self._spark = spark
        self._seconds = seconds
        self._grace_seconds = grace_seconds
        self._tag = f"tableferry-{uuid4().hex}"
        self._lock, self._state = Lock(), None

    def run(self, func: Callable[[], Result]) -> Result:
        """Return ``func()``. On timeout, cancel its Spark jobs and raise ``DeadlineExceeded``."""
        future, sc = Future(), self._spark.sparkContext

        def run_with_job_tag() -> None:
            try:
                sc.addJobTag(self._tag)
                sc.setInterruptOnCancel(True)
                future.set_result(func())
            except BaseException as error:
                future.set_exception(error)

        # Use a daemon thread so that a hung call cannot block process exit.
        worker = Thread(
            target=inheritable_thread_target(self._spark)(run_with_job_tag), daemon=True
        )
        worker.start()
        worker.join(self._seconds)
        if future.done() or self._settle(MISSED) == MET:
            return future.result()
        raise DeadlineExceeded(self._seconds, has_stopped=self._stop(worker))

    def check(self) -> None:
        """Raise if the operation was cancelled, so that it starts no new work."""
        if self._state == MISSED:
            raise DeadlineExceeded(self._seconds)

    def meet(self) -> None:
        """Mark the deadline as met to prevent cancellation, or raise if already cancelled."""
        self._settle(MET)
        self.check()

    def _settle(self, state: str) -> str:
        with self._lock:
            self._state = self._state or state
            return self._state

    def _stop(self, worker: Thread) -> bool:
        """Cancel the operation's jobs and return whether it stopped within the grace period.

        Poll because cancellation only affects active jobs and returns before their tasks end.
        """
        grace_deadline = monotonic() + self._grace_seconds
        while worker.is_alive() or self._has_running_tasks():
            self._spark.sparkContext.cancelJobsWithTag(self._tag)
            if monotonic() > grace_deadline:
                return False
            sleep(POLL_SECONDS)
        return True

    def _has_running_tasks(self) -> bool:
        sc = self._spark.sparkContext
        tracker = sc.statusTracker()
        # PySpark's status tracker can look up jobs by group but not by tag, so use the JVM's.
        job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(self._tag)
        for job in filter(None, map(tracker.getJobInfo, job_ids)):
            stages = filter(None, map(tracker.getStageInfo, job.stageIds))
            if job.status == "RUNNING" or any(
                stage.numActiveTasks > 0 for stage in stages
            ):
                return True
        return False
