"""Live 10-flow windows and their scores from a stream of flow-log rows.

A stateful operator per device keeps the greatest accepted (timestamp, flow_id), the number of
accepted flows and the last nine accepted flow vectors. Rows are walked in arrival order
(received_at, flow_id); a row not newer than the greatest accepted one is dropped and counted as
late. From the tenth accepted flow on, every accepted flow completes a window. Windows are scored
in ``foreachBatch`` with the same batch scorer as the offline job, so live and offline scores
agree, and written to per-batch idempotent sinks.

Scored windows are also published as detection-log rows (sink ``detections``), which the live
monitor reads as its own stream (see ``live``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from flowwatch.operators import model
from flowwatch.operators.sequences import WINDOW, aligned_vector
from flowwatch.session import ship_package
from flowwatch.streaming.sinks import read_sink, write_batch

STATE_SCHEMA = "max_ts long, max_id long, idx long, late long, buf array<array<double>>, " \
               "buf_ids array<long>"
OUTPUT_SCHEMA = ("device_id long, kind string, flow_idx long, last_flow_id long, "
                 "window array<array<double>>, label string, flow_ts_us long, late long")
_NAMES = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Output rows as a frame; fields a row does not set are None (not NaN)."""
    cells = np.empty((len(rows), len(_NAMES)), dtype=object)
    for i, row in enumerate(rows):
        for j, name in enumerate(_NAMES):
            cells[i, j] = row.get(name)
    return pd.DataFrame(cells, columns=_NAMES)


WINDOWS_SCHEMA = ("device_id long, flow_idx long, last_flow_id long, window array<array<double>>, "
                  "label string, flow_ts_us long")
SCORES_SCHEMA = ("device_id long, flow_idx long, last_flow_id long, flow_ts_us long, label string, "
                 "prob_normal double, prob_ddos double, prob_botnet double, predicted string, "
                 "confidence double")


def window_device(key, batches, state):
    """State function: accept one device's new flows in arrival order and emit full windows."""
    device = int(key[0])
    if state.exists:
        max_ts, max_id, idx, late, buf, buf_ids = state.get
        buf = [list(v) for v in (buf or [])]
        buf_ids = list(buf_ids or [])
    else:
        max_ts, max_id, idx, late, buf, buf_ids = None, None, 0, 0, [], []
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["recv_us", "flow_id"], kind="stable")
    out = []
    for ts, fid, vec, label in zip(pdf["ts_us"].tolist(), pdf["flow_id"].tolist(),
                                   pdf["_vec"].tolist(), pdf["label"].tolist()):
        if max_ts is not None and (ts, fid) <= (max_ts, max_id):
            late += 1
            continue
        max_ts, max_id = ts, fid
        idx += 1
        v = [float(x) for x in (vec.tolist() if isinstance(vec, np.ndarray) else vec)]
        if len(buf) == WINDOW - 1:
            out.append(dict(device_id=device, kind="window", flow_idx=idx, last_flow_id=fid,
                            window=buf + [v], label=label if isinstance(label, str) else None,
                            flow_ts_us=ts))
        buf = (buf + [v])[-(WINDOW - 1):]
        buf_ids = (buf_ids + [fid])[-(WINDOW - 1):]
    out.append(dict(device_id=device, kind="late", late=late))
    state.update((max_ts, max_id, idx, late, buf, buf_ids))
    yield _frame(out)


def window_stream(flows: DataFrame, features: list[str]) -> DataFrame:
    """Stateful window rows (kind 'window') and late counts (kind 'late') from a flow stream."""
    ship_package(flows.sparkSession)
    staged = flows.select("device_id", "flow_id", F.unix_micros("timestamp").alias("ts_us"),
                          F.unix_micros("received_at").alias("recv_us"),
                          aligned_vector(flows, features).alias("_vec"), "label")
    return staged.groupBy("device_id").applyInPandasWithState(
        window_device, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _detect_batches(sink_dir: str, params: DataFrame):
    weights = model.broadcast_params(params)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        windows = batch.filter(F.col("kind") == "window").select(
            "device_id", "flow_idx", "last_flow_id", "window", "label", "flow_ts_us")
        write_batch(windows, f"{sink_dir}/windows", batch_id)
        scored = model.score_windows(windows, params, ["device_id", "flow_idx", "last_flow_id",
                                                       "flow_ts_us", "label"], weights=weights).persist()
        write_batch(scored, f"{sink_dir}/scores", batch_id)
        write_batch(scores_as_detections(scored), f"{sink_dir}/detections", batch_id)
        write_batch(batch.filter(F.col("kind") == "late").select("device_id", "late"),
                    f"{sink_dir}/late", batch_id)
        scored.unpersist()
        batch.unpersist()
    return write


def start_detection(flows: DataFrame, features: list[str], params: DataFrame, sink_dir: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start live windowing and scoring: windows, scores and late counts go to sinks."""
    writer = (window_stream(flows, features).writeStream
              .foreachBatch(_detect_batches(sink_dir, params))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_windows(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, f"{sink_dir}/windows", WINDOWS_SCHEMA).drop("batch_id", "flow_ts_us")


def read_scores(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, f"{sink_dir}/scores", SCORES_SCHEMA).drop("batch_id")


def read_late_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Late rows dropped per device (the latest running count)."""
    rows = read_sink(spark, f"{sink_dir}/late", "device_id long, late long")
    return rows.groupBy("device_id").agg(F.max_by("late", "batch_id").alias("late"))


def scores_as_detections(scores: DataFrame) -> DataFrame:
    """Scored windows as detection-log rows: the window's last flow gives the event time and id,
    and its arrival order equals its event order."""
    ts = F.timestamp_micros(F.col("flow_ts_us"))
    return scores.select(F.col("last_flow_id").alias("detection_id"), "device_id",
                         ts.alias("flow_ts"), ts.alias("received_at"),
                         F.col("predicted").alias("predicted_label"), "confidence",
                         "prob_normal", "prob_ddos", "prob_botnet",
                         F.col("label").alias("true_label"))


DETECTION_STREAM_SCHEMA = ("detection_id long, device_id long, flow_ts timestamp, "
                           "received_at timestamp, predicted_label string, confidence double, "
                           "prob_normal double, prob_ddos double, prob_botnet double, "
                           "true_label string")
