"""Collect Spark task metrics for a block of code, using an event log enabled only while the block runs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metrics for the tasks run inside the block.

    ``read`` is the number of rows read from files, ``shuffled`` and ``shuffled_bytes`` are the shuffle rows and bytes
    written, and ``task_bytes`` is the peak execution memory that any one task used for sorting or aggregation.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for task_metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in event_log)
        ):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["task_bytes"] = max(
                metrics["task_bytes"], task_metrics["Peak Execution Memory"]
            )
