"""Collect Spark execution metrics from a dedicated event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Job count, input and shuffle row counts, and physical plans as trees and text."""

    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    plans: list[dict] = field(default_factory=list)
    plan_texts: list[str] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` that is populated when the ``with`` block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = ExecutionMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            metrics.jobs += event["Event"] == "SparkListenerJobStart"
            if "Task Metrics" in event:
                metrics.rows_read += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                shuffle_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
                metrics.rows_shuffled += shuffle_metrics["Shuffle Records Written"]
            if event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["sparkPlanInfo"])
                metrics.plan_texts.append(event["physicalPlanDescription"])
