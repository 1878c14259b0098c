"""The live monitor end to end, as three chained streaming queries.

1. flows -> 10-flow windows -> scores -> detections (``detection.start_detection``);
2. detections -> alerts, restored events, health, episodes, class counts, report gate
   (``monitor.start_monitor``), reading the detections sink as a stream;
3. accepted alerts -> incident reports (``reports.start_reports``).

Spark allows one stateful Python operator per query, so the stages hand over through
checkpointed, idempotent sinks; each stage can be stopped and resumed on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowwatch.operators.reports import ReportGenerator
from flowwatch.session import ensure_dir
from flowwatch.streaming import detection, monitor, reports


# Files of detections that the monitor reads in one micro-batch.
MOST_FILES = 1000


@dataclass
class LiveQueries:
    detect: StreamingQuery
    monitor: StreamingQuery
    reports: StreamingQuery

    def process_all_available(self) -> None:
        """Drain all three stages in order (for replays and tests)."""
        self.detect.processAllAvailable()
        self.monitor.processAllAvailable()
        self.reports.processAllAvailable()

    def stop(self) -> None:
        for q in (self.detect, self.monitor, self.reports):
            q.stop()


def start_live_detection(spark: SparkSession, flows: DataFrame, features: list[str],
                         params: DataFrame, profiles: DataFrame, sink_dir: str, checkpoint_dir: str,
                         generator: ReportGenerator | None = None,
                         trigger: dict | None = None) -> LiveQueries:
    """Start the three stages. Sinks live under `sink_dir`, checkpoints under `checkpoint_dir`."""
    ensure_dir(spark, f"{sink_dir}/detections")
    q1 = detection.start_detection(flows, features, params, sink_dir, f"{checkpoint_dir}/detect",
                                   trigger)
    detections = (spark.readStream.schema(detection.DETECTION_STREAM_SCHEMA + ", batch_id int").option("maxFilesPerTrigger", MOST_FILES)
                  .parquet(f"{sink_dir}/detections").drop("batch_id"))
    q2 = monitor.start_monitor(detections, f"{sink_dir}/monitor", f"{checkpoint_dir}/monitor",
                               trigger)
    q3 = reports.start_reports(spark, f"{sink_dir}/monitor", profiles, f"{sink_dir}/reports",
                               f"{checkpoint_dir}/reports", generator, trigger)
    return LiveQueries(q1, q2, q3)
