"""Capture files loaded as they arrive in a folder, each exactly once.

Spark's file stream remembers which files it has read, also across restarts, and hands over whole
files. They go through the same parser as a batch load; flows and the verdict on each file are
written to idempotent sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowwatch.session import ensure_dir
from flowwatch.sources.capture_files import capture_text, numbered_lines, parse_captures, usable_rows
from flowwatch.streaming.sinks import read_sink, write_batch

# Files that one micro-batch loads, so that a backlog is worked off in steps.
MOST_FILES = 1000
FLOWS_SCHEMA = "source_file string, label string, class_id int, columns array<string>, cells array<string>"
FILES_SCHEMA = "source_file string, data_rows long, mapped long, reason string"


def start_capture_ingest(spark: SparkSession, folder: str, out: str, checkpoint: str) -> StreamingQuery:
    """Load all capture files that lie in `folder` and were not loaded before, then stop.

    Writes mapped flows to `out`/flows, and one row per file to `out`/files, with the reason if it is
    skipped. Files that are still being written must bear another name than `*.csv`."""
    ensure_dir(spark, folder)

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows, files = parse_captures(numbered_lines(batch))
        write_batch(usable_rows(rows, files).select("source_file", "label", "class_id", "columns", "cells"), f"{out}/flows", batch_id)
        write_batch(files, f"{out}/files", batch_id)

    text = capture_text(spark.readStream.option("maxFilesPerTrigger", MOST_FILES), spark, folder)
    return text.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_files(spark: SparkSession, out: str) -> DataFrame:
    """One row per file seen so far; `reason` is NULL for those that were loaded."""
    return read_sink(spark, f"{out}/files", FILES_SCHEMA).drop("batch_id")


def read_flows(spark: SparkSession, out: str) -> DataFrame:
    """The mapped flows of all loaded files, cells as text beside their column names."""
    return read_sink(spark, f"{out}/flows", FLOWS_SCHEMA).drop("batch_id")
