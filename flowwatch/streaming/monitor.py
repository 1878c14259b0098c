"""The live monitor over a stream of detections.

One stateful operator per device (``transformWithStateInPandas``) walks the device's rows of each
micro-batch in arrival order (received_at, detection_id). A row whose (flow_ts, detection_id) is
not greater than the greatest already accepted is dropped as late, which also drops repeats.
Accepted rows get the next sequence number and update a constant-size state: previous label,
alert count, health in tenths, class counts, the open attack episode and the last accepted report.
Results therefore equal the batch jobs over the accepted rows, whatever the micro-batch cuts, and
survive restarts through the query checkpoint. A stream can start from the states that a batch run
has stored (``device_states``), so that health, episodes and report cooldowns go on from there.

The operator emits rows of several kinds (event, gate, episode, counts, late); ``start_monitor``
fans them out to per-batch idempotent sinks with ``foreachBatch``.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from flowwatch.functions.labels import CLASS_NAMES
from flowwatch.operators.monitor import (
    ALERT_MIN_CONFIDENCE, HEALTH_ATTACK_STEP, HEALTH_MAX, HEALTH_NORMAL_STEP, HEALTH_START,
    REPORT_COOLDOWN_SECONDS, REPORT_MIN_CONFIDENCE, REPORT_REPEAT_FLOWS, alert_flag, health_band)
from flowwatch.session import ship_package
from flowwatch.streaming.sinks import latest_versions, read_sink, write_batch

ATTACKS = ("DDoS", "Botnet")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE_SCHEMA = (
    "max_ts long, max_id long, seq long, prev_label string, alerts long, health long, "
    "n_normal long, n_ddos long, n_botnet long, last_label string, last_conf double, "
    "ep_no long, ep_open boolean, ep_first_seq long, ep_last_seq long, ep_start long, "
    "ep_end long, ep_label string, ep_windows long, ep_ddos long, ep_botnet long, "
    "ep_max_conf double, g_has boolean, g_label string, g_seq long, g_ts long, reports long, "
    "late long")

OUTPUT_COLUMNS = [
    ("device_id", "long"), ("kind", "string"), ("seq", "long"), ("detection_id", "long"),
    ("flow_ts_us", "long"), ("predicted_label", "string"), ("confidence", "double"),
    ("prob_normal", "double"), ("prob_ddos", "double"), ("prob_botnet", "double"),
    ("status", "string"), ("alert_no", "long"), ("health", "long"), ("accepted", "boolean"),
    ("report_no", "long"), ("episode_no", "long"), ("first_seq", "long"), ("last_seq", "long"),
    ("start_ts_us", "long"), ("end_ts_us", "long"), ("first_label", "string"),
    ("windows", "long"), ("ddos_windows", "long"), ("botnet_windows", "long"),
    ("max_confidence", "double"), ("is_open", "boolean"), ("n_normal", "long"),
    ("n_ddos", "long"), ("n_botnet", "long"), ("total", "long"), ("last_label", "string"),
    ("last_confidence", "double"), ("late", "long")]
OUTPUT_SCHEMA = ", ".join(f"{n} {t}" for n, t in OUTPUT_COLUMNS)
_NAMES = [n for n, _ in OUTPUT_COLUMNS]


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Output rows as a frame; fields a row does not set are None (not NaN).

    It is made in one piece, since a series for each field costs more than the rows of most devices."""
    return pd.DataFrame(np.array([[r.get(n) for n in _NAMES] for r in rows], dtype=object), columns=_NAMES)


_INITIAL = dict(max_ts=None, max_id=None, seq=0, prev_label=None, alerts=0, health=HEALTH_START,
                n_normal=0, n_ddos=0, n_botnet=0, last_label=None, last_conf=None, ep_no=0,
                ep_open=False, ep_first_seq=None, ep_last_seq=None, ep_start=None, ep_end=None,
                ep_label=None, ep_windows=0, ep_ddos=0, ep_botnet=0, ep_max_conf=None,
                g_has=False, g_label=None, g_seq=None, g_ts=None, reports=0, late=0)
_STATE_FIELDS = [f.split()[0] for f in STATE_SCHEMA.split(", ")]


def _episode_row(device, s, is_open):
    return dict(device_id=device, kind="episode", episode_no=s["ep_no"],
                first_seq=s["ep_first_seq"], last_seq=s["ep_last_seq"], start_ts_us=s["ep_start"],
                end_ts_us=s["ep_end"], first_label=s["ep_label"], windows=s["ep_windows"],
                ddos_windows=s["ep_ddos"], botnet_windows=s["ep_botnet"],
                max_confidence=s["ep_max_conf"], is_open=is_open)


def monitor_device(key, batches, state):
    """State function: advance one device's monitor over its rows of a micro-batch."""
    device = int(key[0])
    s = dict(zip(_STATE_FIELDS, state.get)) if state.exists else dict(_INITIAL)
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["recv_us", "detection_id"], kind="stable")
    cooldown = int(REPORT_COOLDOWN_SECONDS * 1_000_000)
    out = []
    touched = False
    for r in pdf.itertuples(index=False):
        ts, did = int(r.flow_ts_us), int(r.detection_id)
        if s["max_ts"] is not None and (ts, did) <= (s["max_ts"], s["max_id"]):
            s["late"] += 1
            continue
        s["max_ts"], s["max_id"] = ts, did
        s["seq"] += 1
        seq, label, conf = s["seq"], r.predicted_label, float(r.confidence)
        attack = label in ATTACKS
        alert = attack and conf >= ALERT_MIN_CONFIDENCE
        alert_no = None
        if alert:
            s["alerts"] += 1
            alert_no = s["alerts"]
        if alert:
            status = "alert"
        elif label == "Normal" and s["prev_label"] in ATTACKS:
            status = "restored"
        else:
            status = "routine"
        step = HEALTH_ATTACK_STEP if attack else (HEALTH_NORMAL_STEP if label == "Normal" else 0)
        s["health"] = min(HEALTH_MAX, max(0, s["health"] + step))
        if label == "Normal":
            s["n_normal"] += 1
        elif label == "DDoS":
            s["n_ddos"] += 1
        elif label == "Botnet":
            s["n_botnet"] += 1
        s["last_label"], s["last_conf"] = label, conf
        if attack:
            if not s["ep_open"]:
                s.update(ep_no=s["ep_no"] + 1, ep_open=True, ep_first_seq=seq, ep_start=ts,
                         ep_label=label, ep_windows=0, ep_ddos=0, ep_botnet=0, ep_max_conf=conf)
            s["ep_last_seq"], s["ep_end"] = seq, ts
            s["ep_windows"] += 1
            s["ep_ddos"] += int(label == "DDoS")
            s["ep_botnet"] += int(label == "Botnet")
            s["ep_max_conf"] = max(s["ep_max_conf"], conf)
            touched = True
        elif s["ep_open"]:
            out.append(_episode_row(device, s, False))
            s["ep_open"] = False
            touched = False
        if attack and conf >= REPORT_MIN_CONFIDENCE:
            ok = (not s["g_has"]) or (ts >= s["g_ts"] + cooldown and (
                label != s["g_label"] or seq >= s["g_seq"] + REPORT_REPEAT_FLOWS))
            report_no = None
            if ok:
                s.update(g_has=True, g_label=label, g_seq=seq, g_ts=ts, reports=s["reports"] + 1)
                report_no = s["reports"]
            out.append(dict(device_id=device, kind="gate", seq=seq, detection_id=did,
                            flow_ts_us=ts, predicted_label=label, confidence=conf,
                            prob_normal=float(r.prob_normal), prob_ddos=float(r.prob_ddos),
                            prob_botnet=float(r.prob_botnet), accepted=ok, report_no=report_no))
        s["prev_label"] = label
        out.append(dict(device_id=device, kind="event", seq=seq, detection_id=did, flow_ts_us=ts,
                        predicted_label=label, confidence=conf, prob_normal=float(r.prob_normal),
                        prob_ddos=float(r.prob_ddos), prob_botnet=float(r.prob_botnet),
                        status=status, alert_no=alert_no, health=s["health"]))
    if s["ep_open"] and touched:
        out.append(_episode_row(device, s, True))
    out.append(dict(device_id=device, kind="counts", n_normal=s["n_normal"], n_ddos=s["n_ddos"],
                    n_botnet=s["n_botnet"], total=s["seq"], last_seq=s["seq"],
                    last_label=s["last_label"], last_confidence=s["last_conf"], late=s["late"],
                    alert_no=s["alerts"], episode_no=s["ep_no"], report_no=s["reports"], health=s["health"]))
    state.update(tuple(s[f] for f in _STATE_FIELDS))
    yield _frame(out)


class DeviceMonitor(StatefulProcessor):
    """Keeps the monitor state of each device; one that is silent for `forget_after_s` starts anew."""

    def __init__(self, forget_after_s: int | None = None):
        self._forget_ms = forget_after_s and forget_after_s * 1000

    def init(self, handle) -> None:
        self._value = handle.getValueState("monitor", STATE_SCHEMA, self._forget_ms)

    def handleInitialState(self, key, initial: pd.DataFrame, timer) -> None:
        stored = json.loads(initial["state"].iloc[0])
        self.update(tuple(stored.get(f) for f in _STATE_FIELDS))

    def handleInputRows(self, key, rows, timer):
        yield from monitor_device(key, rows, self)

    def close(self) -> None:
        pass

    @property
    def exists(self) -> bool:
        return self._value.exists()

    @property
    def get(self) -> tuple:
        return tuple(self._value.get())

    def update(self, state: tuple) -> None:
        self._value.update(state)


def monitor_stream(detections: DataFrame, states: DataFrame | None = None,
                   forget_after_s: int | None = None) -> DataFrame:
    """Stateful monitor rows from a streaming detections frame (columns as the detection log).

    `states` are stored ``device_states`` to start from; they count in the first micro-batch only.
    """
    ship_package(detections.sparkSession)
    staged = detections.select(
        "device_id", "detection_id", F.unix_micros("flow_ts").alias("flow_ts_us"),
        F.unix_micros("received_at").alias("recv_us"), "predicted_label", "confidence",
        "prob_normal", "prob_ddos", "prob_botnet")
    initial = states and states.select("device_id", F.to_json(F.struct(*_STATE_FIELDS)).alias("state")).groupBy("device_id")
    return staged.groupBy("device_id").transformWithStateInPandas(
        DeviceMonitor(forget_after_s), OUTPUT_SCHEMA, "append", "ProcessingTime" if forget_after_s else "None", initial)


SINKS = ("events", "gate", "episodes", "counts")


def _fan_out(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for kind, sink in (("event", "events"), ("gate", "gate"), ("episode", "episodes"),
                           ("counts", "counts")):
            write_batch(batch.filter(F.col("kind") == kind).drop("kind"),
                        f"{sink_dir}/{sink}", batch_id)
        batch.unpersist()
    return write


def start_monitor(detections: DataFrame, sink_dir: str, checkpoint: str,
                  trigger: dict | None = None, name: str | None = None,
                  states: DataFrame | None = None, forget_after_s: int | None = None) -> StreamingQuery:
    """Start the live monitor: stateful rows to the events, gate, episodes and counts sinks.

    `states` continues devices from a batch run. With `forget_after_s`, devices that are silent for
    so many seconds leave the state; Spark then runs a micro-batch at every trigger, also without rows."""
    writer = (monitor_stream(detections, states, forget_after_s).writeStream.foreachBatch(_fan_out(sink_dir))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    # This kind of state needs the RocksDB store; a query keeps the settings that it started with.
    conf = detections.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def _ts(col: str):
    return F.timestamp_micros(F.col(col))


def read_events(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, f"{sink_dir}/events", OUTPUT_SCHEMA).drop("batch_id")


def stream_alerts_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Alert and restored events with alert numbers (alerts only)."""
    ev = read_events(spark, sink_dir)
    return ev.filter(F.col("status").isin("alert", "restored")).select(
        "device_id", "seq", "detection_id", _ts("flow_ts_us").alias("flow_ts"), "status",
        "predicted_label", "confidence", "alert_no")


def stream_health_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    ev = read_events(spark, sink_dir)
    health = F.col("health") / F.lit(10.0)
    return ev.select("device_id", "seq", "detection_id", _ts("flow_ts_us").alias("flow_ts"),
                     health.alias("health"), health_band(health).alias("band"))


def stream_gate_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    g = read_sink(spark, f"{sink_dir}/gate", OUTPUT_SCHEMA).drop("batch_id")
    return g.select("device_id", "seq", "detection_id", _ts("flow_ts_us").alias("flow_ts"),
                    F.col("predicted_label").alias("label"), "confidence", "accepted", "report_no")


def stream_episodes_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    e = latest_versions(read_sink(spark, f"{sink_dir}/episodes", OUTPUT_SCHEMA),
                        ["device_id", "episode_no"])
    return e.select("device_id", "episode_no", "first_seq", "last_seq",
                    _ts("start_ts_us").alias("start_ts"), _ts("end_ts_us").alias("end_ts"),
                    "first_label", "windows", "ddos_windows", "botnet_windows", "max_confidence",
                    "is_open")


def stream_counts_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    c = latest_versions(read_sink(spark, f"{sink_dir}/counts", OUTPUT_SCHEMA), ["device_id"])
    return c.filter(F.col("total") > 0).select(
        "device_id", "n_normal", "n_ddos", "n_botnet", "total", "last_seq", "last_label",
        "last_confidence",
        F.when(F.col("last_label") == "Normal", F.lit("secure")).otherwise(F.lit("threat"))
        .alias("state"))


def stream_summary_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per-device run summary from the monitor's sinks."""
    ev = read_events(spark, sink_dir)
    eps = stream_episodes_table(spark, sink_dir).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("episodes"))
    base = ev.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("analysed"), F.count_if(F.col("status") == "alert").alias("alerts"),
        F.min("flow_ts_us").alias("_first"), F.max("flow_ts_us").alias("_last"),
        F.max_by("health", "seq").alias("_h"))
    final = F.col("_h") / F.lit(10.0)
    return base.join(eps, "device_id", "left").select(
        "device_id", "analysed", "alerts",
        (F.col("alerts") * 100.0 / F.col("analysed")).alias("alert_rate_pct"),
        _ts("_first").alias("first_ts"), _ts("_last").alias("last_ts"),
        ((F.col("_last") - F.col("_first")) / 1e6).alias("duration_s"),
        final.alias("final_health"), health_band(final).alias("final_band"),
        F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"))


def device_states(ordered: DataFrame, health: DataFrame, episodes: DataFrame, gate: DataFrame) -> DataFrame:
    """The monitor state of each device after a batch run, for a stream to go on from.

    Input: ordered detections and their ``health_score``, ``attack_episodes`` and ``report_gate``.
    """
    label, us = F.col("predicted_label"), F.unix_micros("flow_ts")
    seen = ordered.groupBy("device_id").agg(
        F.max("seq").alias("seq"), F.count_if(alert_flag()).alias("alerts"),
        *[F.count_if(label == name).alias(f"n_{name.lower()}") for name in CLASS_NAMES],
        F.max_by(F.struct(us.alias("max_ts"), F.col("detection_id").alias("max_id"), label.alias("last_label"),
                          F.col("confidence").alias("last_conf")), "seq").alias("last"))
    last_episode = episodes.groupBy("device_id").agg(F.max_by(F.struct(
        F.col("episode_no").alias("ep_no"), F.col("is_open").alias("ep_open"), F.col("first_seq").alias("ep_first_seq"),
        F.col("last_seq").alias("ep_last_seq"), F.unix_micros("start_ts").alias("ep_start"), F.unix_micros("end_ts").alias("ep_end"),
        F.col("first_label").alias("ep_label"), F.col("windows").alias("ep_windows"), F.col("ddos_windows").alias("ep_ddos"),
        F.col("botnet_windows").alias("ep_botnet"), F.col("max_confidence").alias("ep_max_conf")), "episode_no").alias("episode"))
    last_report = gate.where("accepted").groupBy("device_id").agg(F.max_by(F.struct(
        F.lit(True).alias("g_has"), F.col("label").alias("g_label"), F.col("seq").alias("g_seq"), us.alias("g_ts"),
        F.col("report_no").alias("reports")), "seq").alias("report"))
    final = health.groupBy("device_id").agg(F.round(F.max_by("health", "seq") * 10).cast("long").alias("health"))
    zero = {f: F.coalesce(f, F.lit(0)).cast("long") for f in ("ep_no", "reports")} | {f: F.coalesce(f, F.lit(False)) for f in ("ep_open", "g_has")}
    return (seen.join(final, "device_id").join(last_episode, "device_id", "left").join(last_report, "device_id", "left")
            .select("device_id", "seq", "alerts", "health", *[f"n_{n.lower()}" for n in CLASS_NAMES], "last.*",
                    F.col("last.last_label").alias("prev_label"), "episode.*", "report.*", F.lit(0).cast("long").alias("late"))
            .withColumns(zero).select("device_id", *_STATE_FIELDS))


def continued_summary(spark: SparkSession, sink_dir: str, states: DataFrame) -> DataFrame:
    """Per device, what history and stream have come to: rows of either, alerts, episodes, reports and health."""
    live = latest_versions(read_sink(spark, f"{sink_dir}/counts", OUTPUT_SCHEMA), ["device_id"]).select(
        "device_id", "total", "late", F.struct(F.col("alert_no").alias("alerts"), F.col("episode_no").alias("episodes"),
                                               F.col("report_no").alias("reports"), "health").alias("now"))
    past = states.select("device_id", "seq", F.struct("alerts", F.col("ep_no").alias("episodes"), "reports", "health").alias("then"))
    zero = F.lit(0).cast("long")
    history, final = F.coalesce("seq", zero), F.col("now.health") / F.lit(10.0)
    return (past.join(live, "device_id", "full").withColumn("now", F.coalesce("now", "then"))
            .select("device_id", history.alias("history_rows"), (F.coalesce("total", history) - history).alias("live_rows"),
                    F.coalesce("late", zero).alias("dropped_rows"), "now.alerts", "now.episodes", "now.reports",
                    final.alias("final_health"), health_band(final).alias("final_band")))
