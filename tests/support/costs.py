"""Collect Spark task input and shuffle metrics for a block of code from the session's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_EXCLUDED_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    *(
        f"SparkListener{name}"
        for name in ("JobStart", "StageSubmitted", "StageCompleted", "TaskStart")
    ),
]


def build_event_log_config(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
    }


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    events = []
    listener_bus.waitUntilEmpty(120_000)
    start_offset = log_path.stat().st_size
    yield events
    listener_bus.waitUntilEmpty(120_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events += [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ]


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the rows and bytes read and shuffled during the block."""
    metrics = Counter()
    with logged_events(spark) as events:
        yield metrics
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
        metrics["bytes_read"] += task_metrics["Input Metrics"]["Bytes Read"]
        metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
