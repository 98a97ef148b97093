"""Test helpers for capturing task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Task:
    started: int
    ended: int
    rows_read: int
    bytes_written: int
    shuffle_rows_read: int
    shuffle_bytes_written: int
    scans: str


@contextmanager
def logged_tasks(spark: SparkSession, base_dir: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the tasks that succeeded within the block."""
    log_dir = base_dir / uuid4().hex
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    tasks: list[Task] = []
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    tasks += _parse_successful_tasks(
        list(map(json.loads, (log_dir / "events").read_text().splitlines()))
    )


def max_concurrent_tasks(tasks: list[Task]) -> int:
    return max(
        sum(t.started <= task.started < t.ended for t in tasks) for task in tasks
    )


def _parse_successful_tasks(events: list[dict]) -> Iterator[Task]:
    stages = (event["Stage Info"] for event in events if "Stage Info" in event)
    scans_by_stage = {
        stage["Stage ID"]: " ".join(
            rdd["Name"] + rdd.get("Scope", "") for rdd in stage["RDD Info"]
        )
        for stage in stages
    }
    for event in events:
        if event.get("Task End Reason") == {"Reason": "Success"}:
            task_info = event["Task Info"]
            metrics = event["Task Metrics"]
            yield Task(
                task_info["Launch Time"],
                task_info["Finish Time"],
                metrics["Input Metrics"]["Records Read"],
                metrics["Output Metrics"]["Bytes Written"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                scans_by_stage.get(event["Stage ID"], ""),
            )
