"""Incident reports for accepted alerts, produced by a second streaming query that reads the
report gate's sink, so that slow report generation never holds up detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwatch.operators.reports import ReportGenerator, generate_reports
from flowwatch.streaming.monitor import OUTPUT_SCHEMA
from flowwatch.streaming.sinks import follow_batches, read_batches, read_sink, write_batch

REPORT_SCHEMA = ("device_id long, report_no long, detection_id long, attack_type string, "
                 "confidence_pct double, report string, source string")
# Batches of the gate that one micro-batch reads, so that a backlog is worked off in steps.
MOST_BATCHES = 100


def _write_reports(monitor_sink: str, sink_dir: str, profiles: DataFrame, generator: ReportGenerator | None):
    gate = f"{monitor_sink}/gate"

    def write(batches: DataFrame, batch_id: int) -> None:
        rows = read_batches(batches.sparkSession, gate, batches, OUTPUT_SCHEMA.replace("kind string, ", ""))
        accepted = rows.filter("accepted").select(
            "device_id", "report_no", "detection_id", F.col("predicted_label").alias("label"),
            "confidence", "prob_normal", "prob_ddos", "prob_botnet")
        write_batch(generate_reports(accepted, profiles, generator), f"{sink_dir}/reports",
                    batch_id)
    return write


def start_reports(spark: SparkSession, monitor_sink: str, profiles: DataFrame, sink_dir: str,
                  checkpoint: str, generator: ReportGenerator | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Follow the monitor's gate sink and write one report per accepted alert.

    The gate's commit list names each batch once, also one that is written again after a failure,
    and each micro-batch here overwrites its own output. So every accepted alert gets exactly one
    report across retries and restarts of either query, and no state is kept."""
    writer = (follow_batches(spark, f"{monitor_sink}/gate", MOST_BATCHES).writeStream
              .foreachBatch(_write_reports(monitor_sink, sink_dir, profiles, generator))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_reports(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, f"{sink_dir}/reports", REPORT_SCHEMA).drop("batch_id")
