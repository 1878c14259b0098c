"""A per-device status table kept current by merging batches of detections.

Each batch (a micro-batch of a detections stream, or any batch cut by arrival time) is merged
into two versioned tables under one folder:

* ``history``: every accepted detection with its position and health in tenths;
* ``status``: one row per device (latest detection, totals, final health and band). Every batch
  writes the whole table anew, so older ones may be deleted.

Rows whose id is already stored are dropped (the earliest delivery of an id wins); only the id
column of the history is read for that. A device whose new rows all come after its latest stored
one goes on from its status row. Where late rows arrive, the device's rows from the earliest of
them onwards are read from the history, renumbered, and their health is folded again from the last
row before. Versions are written per batch id with overwrite, so a retried batch replaces its own
output, and readers keep the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwatch.operators import monitor
from flowwatch.operators.ordering import (DEFAULT_BUCKET_SECONDS, DEFAULT_CHUNK_ROWS, chunked,
                                          earliest_delivery, number_rows, time_bucket)
from flowwatch.session import checkpoint_dir
from flowwatch.streaming.sinks import latest_versions, read_sink, write_batch

DEVICE = "device_id"
HISTORY_SCHEMA = ("detection_id long, device_id long, flow_ts timestamp, predicted_label string, "
                  "confidence double, prob_normal double, prob_ddos double, prob_botnet double, "
                  "seq long, health_tenths long")
STATUS_SCHEMA = ("device_id long, last_seq long, flow_ts timestamp, predicted_label string, "
                 "confidence double, state string, total long, final_health double, "
                 "final_band string, last_id long, health_tenths long")
# New ids up to this number are sent to the tasks that look for them among the stored ones.
SENT_IDS = 1_000_000
_ROW = ["detection_id", DEVICE, "flow_ts", "predicted_label", "confidence", "prob_normal",
        "prob_ddos", "prob_botnet"]


def _key(ts: str = "flow_ts", ident: str = "detection_id"):
    return F.struct(F.col(ts).alias("t"), F.col(ident).alias("i"))


def _new_rows(batch: DataFrame, past: DataFrame) -> DataFrame:
    """The batch's detections whose id isn't stored yet, each id once."""
    incoming = earliest_delivery(batch, "detection_id", _ROW).checkpoint()
    ids = incoming.select("detection_id")
    if incoming.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    stored = past.select("detection_id").join(ids, "detection_id", "left_semi")
    return incoming.join(stored, "detection_id", "left_anti").checkpoint()


def _newest_status(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The status table as written last, or last before a batch.

    Two versions are read, since the newest may be in the middle of being written.
    """
    table = read_sink(spark, f"{table_dir}/status", STATUS_SCHEMA)
    if before is not None:
        table = table.filter(F.col("batch_id") < before)
    newest = table.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()
    return latest_versions(table.filter(F.col("batch_id").isin([r["batch_id"] for r in newest])), [DEVICE])


def merge_status_batch(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> None:
    """Merge one batch of detections into the history and status tables under `table_dir`."""
    checkpoint_dir(spark)
    past = read_sink(spark, f"{table_dir}/history", HISTORY_SCHEMA) \
        .filter(F.col("batch_id") < batch_id)
    redo = new = _new_rows(batch, past)
    if new.isEmpty():
        return
    known = _newest_status(spark, table_dir, batch_id)
    starts = new.groupBy(DEVICE).agg(F.min(_key()).alias("_k"))
    touched = known.join(starts, DEVICE).checkpoint()
    late = _key(ident="last_id") > F.col("_k")
    prefix = touched.filter(~late).select(DEVICE, F.col("last_seq").alias("_offset"),
                                          F.col("health_tenths").alias("start_tenths"))
    if not touched.filter(late).isEmpty():
        stored = latest_versions(past.join(touched.filter(late).select(DEVICE, "_k"), DEVICE),
                                 ["detection_id"])
        prefix = prefix.unionByName(
            stored.filter(_key() < F.col("_k"))
            .groupBy(DEVICE).agg(F.max_by(F.struct("seq", "health_tenths"), _key()).alias("p"))
            .select(DEVICE, F.col("p.seq").alias("_offset"),
                    F.col("p.health_tenths").alias("start_tenths")))
        redo = new.unionByName(stored.filter(_key() >= F.col("_k")).select(*_ROW))
    numbered = number_rows(redo, DEVICE, ["flow_ts", "detection_id"],
                           time_bucket("flow_ts", DEFAULT_BUCKET_SECONDS))
    numbered = (numbered.join(prefix.select(DEVICE, "_offset"), DEVICE, "left")
                .withColumn("seq", F.col("seq") + F.coalesce("_offset", F.lit(0))).drop("_offset"))
    ordered = chunked(numbered, DEVICE, chunk_rows).checkpoint()
    health = monitor.health_score(ordered, start=prefix.select(DEVICE, "start_tenths"))
    rows = ordered.join(health.select("detection_id",
                                      (F.round(F.col("health") * 10)).cast("long")
                                      .alias("health_tenths")), "detection_id").checkpoint()
    write_batch(rows.select(*_ROW, "seq", "health_tenths"), f"{table_dir}/history", batch_id)
    latest = rows.groupBy(DEVICE).agg(F.max_by(F.struct(
        "seq", "flow_ts", "predicted_label", "confidence", "detection_id", "health_tenths"),
        F.col("seq")).alias("l"))
    final = F.col("l.health_tenths") / F.lit(10.0)
    status = latest.select(
        DEVICE, F.col("l.seq").alias("last_seq"), "l.flow_ts", "l.predicted_label",
        "l.confidence",
        F.when(F.col("l.predicted_label") == "Normal", F.lit("secure"))
        .otherwise(F.lit("threat")).alias("state"),
        F.col("l.seq").alias("total"), final.alias("final_health"),
        monitor.health_band(final).alias("final_band"),
        F.col("l.detection_id").alias("last_id"), "l.health_tenths")
    write_batch(status.unionByName(known.join(starts, DEVICE, "left_anti")),
                f"{table_dir}/status", batch_id)


def read_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current status table: the latest version of every device."""
    return _newest_status(spark, table_dir).drop("last_id", "health_tenths")


def start_status_upsert(detections: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of a detections stream into the status table."""
    spark = detections.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_status_batch(spark, batch, table_dir, batch_id)

    writer = (detections.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
