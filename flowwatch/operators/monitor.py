"""Monitoring operators over a device's detections in event order: alerts, status changes, attack
episodes, health, report gating, running counts and per-device summaries.

All of them take the output of ``order_detections``: detections deduplicated by id, numbered per
device by (flow_ts, detection_id) and chunked (see ``ordering``), so that none of them needs a
task that holds a whole device.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from flowwatch.functions.labels import is_attack
from flowwatch.functions.numeric import pct
from flowwatch.operators.chains import BLOCK_ROWS, chain_members, first_at_least
from flowwatch.operators.ordering import (
    CHUNK, DEFAULT_BUCKET_SECONDS, DEFAULT_CHUNK_ROWS, SEQ, chunked, earliest_delivery, key_totals,
    number_rows, previous_values, running_sums, time_bucket)
from flowwatch.session import checkpoint_dir, ship_package

DEVICE = "device_id"
ALERT_MIN_CONFIDENCE = 0.85
REPORT_MIN_CONFIDENCE = 0.90
REPORT_COOLDOWN_SECONDS = 20
REPORT_REPEAT_FLOWS = 20
# Health in tenths of a point: start, change per attack and per normal detection, bounds.
HEALTH_START, HEALTH_ATTACK_STEP, HEALTH_NORMAL_STEP, HEALTH_MAX = 1000, -15, 4, 1000
HEALTHY_ABOVE, DEGRADED_ABOVE = 70.0, 30.0

DETECTION_COLUMNS = ("detection_id", DEVICE, "flow_ts", "predicted_label", "confidence",
                     "prob_normal", "prob_ddos", "prob_botnet", "true_label")


def unique_detections(detections: DataFrame) -> DataFrame:
    """One row per detection_id: the earliest delivery (re-deliveries arrive later)."""
    return earliest_delivery(detections, "detection_id", DETECTION_COLUMNS)


def order_detections(detections: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
                     materialize: bool = True) -> DataFrame:
    """Deduplicate and number each device's detections by (flow_ts, detection_id) from 1.

    The result is read by several branches of every monitoring plan (chunk totals, carried
    values, the rows themselves), so by default it is checkpointed once to the session's reliable
    checkpoint folder; the checkpoint keeps the (device, chunk) partitioning."""
    unique = unique_detections(detections)
    if materialize:
        # Both the bucket counts and the rows read the deduplicated table: keep it for the
        # checkpoint job instead of deduplicating twice, then release it.
        unique = unique.persist(StorageLevel.MEMORY_AND_DISK)
    d = number_rows(unique, DEVICE, ["flow_ts", "detection_id"],
                    time_bucket("flow_ts", bucket_seconds))
    out = chunked(d, DEVICE, chunk_rows)
    if materialize:
        checkpoint_dir(out.sparkSession)
        out = out.checkpoint()
        unique.unpersist()
    return out


def alert_flag(label: str = "predicted_label", conf: str = "confidence",
               min_confidence: float = ALERT_MIN_CONFIDENCE) -> Column:
    return is_attack(F.col(label)) & (F.col(conf) >= F.lit(min_confidence))


def with_alert_numbers(ordered: DataFrame) -> DataFrame:
    """Add `is_alert` and `alert_no` (running count of the device's alerts; set on alerts only)."""
    flagged = ordered.withColumn("is_alert", alert_flag())
    numbered = running_sums(flagged, DEVICE, {"alert_no": F.col("is_alert").cast("long")})
    return numbered.withColumn("alert_no", F.when(F.col("is_alert"), F.col("alert_no")))


def threshold_alerts(ordered: DataFrame) -> DataFrame:
    """Confident attack detections (confidence >= 0.85, unrounded), numbered per device."""
    return (with_alert_numbers(ordered).filter("is_alert")
            .select(DEVICE, SEQ, "alert_no", "detection_id", "flow_ts",
                    F.col("predicted_label").alias("label"),
                    pct(F.col("confidence"), 1).alias("confidence_pct"),
                    pct(F.col("prob_normal"), 1).alias("p_normal"),
                    pct(F.col("prob_ddos"), 1).alias("p_ddos"),
                    pct(F.col("prob_botnet"), 1).alias("p_botnet"),
                    F.lit("attack").alias("phase")))


def with_status(ordered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add `status`: alert, restored (Normal right after any attack prediction) or routine."""
    prev = previous_values(ordered, DEVICE, {"_prev_label": "predicted_label"}, chunk_rows)
    status = (F.when(alert_flag(), F.lit("alert"))
              .when((F.col("predicted_label") == "Normal") & is_attack(F.col("_prev_label")),
                    F.lit("restored"))
              .otherwise(F.lit("routine")))
    return prev.withColumn("status", status).drop("_prev_label")


def status_events(ordered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return with_status(ordered, chunk_rows).select(
        DEVICE, SEQ, "detection_id", "flow_ts", "predicted_label", "confidence", "status")


def attack_episodes(ordered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Maximal runs of consecutive non-Normal predictions per device (gaps and islands), with
    the number of alerts (confidence >= 0.85) inside each run in column `alerts`.

    Each run start is marked with the previous row, starts are counted into an episode number,
    and the runs are aggregated with partial aggregation, so a long run spread over many chunks
    costs no more than a short one.
    """
    att = ordered.withColumn("_att", is_attack(F.col("predicted_label")))
    prev = previous_values(att, DEVICE, {"_prev_att": "_att"}, chunk_rows)
    starts = prev.withColumn("_start", F.col("_att") & ~F.coalesce(F.col("_prev_att"), F.lit(False)))
    numbered = running_sums(starts, DEVICE, {"episode_no": F.col("_start").cast("long")})
    episodes = (numbered.filter("_att").groupBy(DEVICE, "episode_no").agg(
        F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq"),
        F.min_by("flow_ts", SEQ).alias("start_ts"), F.max_by("flow_ts", SEQ).alias("end_ts"),
        F.min_by("predicted_label", SEQ).alias("first_label"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("predicted_label") == "DDoS").alias("ddos_windows"),
        F.count_if(F.col("predicted_label") == "Botnet").alias("botnet_windows"),
        F.max("confidence").alias("max_confidence"),
        F.count_if(F.col("confidence") >= F.lit(ALERT_MIN_CONFIDENCE)).alias("alerts")))
    totals = key_totals(ordered, DEVICE)
    return (episodes.join(totals, DEVICE)
            .withColumn("is_open", F.col("last_seq") == F.col("_key_rows"))
            .select(DEVICE, "episode_no", "first_seq", "last_seq", "start_ts", "end_ts",
                    "first_label", "windows", "ddos_windows", "botnet_windows",
                    "max_confidence", "is_open", "alerts"))


EPISODE_COLUMNS = ("device_id", "episode_no", "first_seq", "last_seq", "start_ts", "end_ts",
                   "first_label", "windows", "ddos_windows", "botnet_windows", "max_confidence",
                   "is_open")


def health_band(health: Column) -> Column:
    return (F.when(health > HEALTHY_ABOVE, F.lit("Healthy"))
            .when(health > DEGRADED_ABOVE, F.lit("Degraded"))
            .otherwise(F.lit("Critical")))


def _health_step() -> Column:
    return (F.when(is_attack(F.col("predicted_label")), F.lit(HEALTH_ATTACK_STEP))
            .when(F.col("predicted_label") == "Normal", F.lit(HEALTH_NORMAL_STEP))
            .otherwise(F.lit(0)).cast("long"))


def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0).cast("long")), F.lit(HEALTH_MAX).cast("long"))


def _chunk_starts(maps: DataFrame) -> DataFrame:
    """Health at the start of each chunk (device, chunk, _start), from the chunk maps in order.

    A chunk map (a, lo, hi) sends a start value x to min(hi, max(lo, x + a)). A device has few of them."""
    listed = maps.groupBy(DEVICE).agg(F.array_sort(F.collect_list(F.struct(CHUNK, "a", "lo", "hi"))).alias("_maps"), F.max("_dev_start").alias("_h"))
    none = F.array().cast(f"array<struct<{CHUNK}: bigint, _start: bigint>>")
    starts = F.aggregate("_maps", F.struct(F.col("_h").alias("h"), none.alias("done")), lambda acc, m: F.struct(
        F.least(m["hi"], F.greatest(m["lo"], acc["h"] + m["a"])).alias("h"),
        F.concat(acc["done"], F.array(F.struct(m[CHUNK].alias(CHUNK), acc["h"].alias("_start")))).alias("done")))
    return listed.select(DEVICE, F.inline(starts["done"]))


def _fold_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clamp-and-add fold over the rows of many chunks in order, each from its start value.

    Steps are clamp maps (see ``_chunk_starts``) and maps compose, so all prefixes come from a scan
    that doubles its reach in every pass. The health after a chunk's first row is known: a map with
    equal bounds, which nothing before it changes. So one scan serves all chunks of a batch."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        device, chunk, step, start = (batch.column(c).to_numpy() for c in (DEVICE, CHUNK, "_step", "_start"))
        first = np.append(True, (device[1:] != device[:-1]) | (chunk[1:] != chunk[:-1]))
        before = start[first]
        # A chunk may go on from the batch before.
        if last and last[:2] == (device[0], chunk[0]):
            before[0] = last[2]
        add, low, high = step.copy(), np.zeros_like(step), np.full_like(step, HEALTH_MAX)
        low[first] = high[first] = np.clip(before + step[first], 0, HEALTH_MAX)
        reach = 1
        while reach < len(add):
            a, lo, hi = add[reach:], low[reach:], high[reach:]
            joined = (add[:-reach] + a, np.clip(low[:-reach] + a, lo, hi), np.clip(high[:-reach] + a, lo, hi))
            add[reach:], low[reach:], high[reach:] = joined
            reach *= 2
        last = device[-1], chunk[-1], low[-1]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (DEVICE, SEQ, "detection_id", "_ts_us")), pa.array(low)],
                                         names=[DEVICE, SEQ, "detection_id", "_ts_us", "_tenths"])


def health_score(ordered: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Per-detection health (start 100, -1.5 per attack, +0.4 per Normal, clamped every step).

    Computed in integer tenths. Each chunk is reduced on the JVM to the composed clamp map
    (a, lo, hi); a device's few chunk maps are chained to give every chunk its start value; then
    the rows of all chunks are folded in parallel, many chunks at a time. `start` optionally gives a device's health in
    tenths before its first row (device_id, start_tenths), to continue an earlier run.
    """
    ship_package(ordered.sparkSession)
    steps = ordered.withColumn("_step", _health_step())
    big = F.lit(10 ** 15).cast("long")
    init = F.struct(F.lit(0).cast("long").alias("a"), (-big).alias("lo"), big.alias("hi"))
    maps = (steps.groupBy(DEVICE, CHUNK)
            .agg(F.aggregate(F.array_sort(F.collect_list(F.struct(SEQ, "_step"))), init,
                             lambda acc, x: F.struct((acc["a"] + x["_step"]).alias("a"),
                                                     _clamp(acc["lo"] + x["_step"]).alias("lo"),
                                                     _clamp(acc["hi"] + x["_step"]).alias("hi")))
                 .alias("m"))
            .select(DEVICE, CHUNK, "m.a", "m.lo", "m.hi"))
    if start is None:
        maps = maps.withColumn("_dev_start", F.lit(HEALTH_START).cast("long"))
    else:
        maps = (maps.join(start.select(DEVICE, F.col("start_tenths").alias("_dev_start")),
                          DEVICE, "left")
                .withColumn("_dev_start", F.coalesce("_dev_start", F.lit(HEALTH_START).cast("long"))))
    number = lambda c: F.col(c).cast("long").alias(c)
    rows = (steps.select(DEVICE, CHUNK, SEQ, "detection_id", "_step", F.unix_micros("flow_ts").alias("_ts_us"))
            .join(_chunk_starts(maps), [DEVICE, CHUNK])
            .select(*map(number, (DEVICE, CHUNK, SEQ, "detection_id", "_step", "_ts_us", "_start")))
            .repartition(DEVICE, CHUNK).sortWithinPartitions(DEVICE, CHUNK, SEQ))
    folded = rows.mapInArrow(_fold_steps, f"{DEVICE} long, {SEQ} long, detection_id long, _ts_us long, _tenths long")
    health = F.col("_tenths") / F.lit(10.0)
    return folded.select(DEVICE, SEQ, "detection_id",
                         F.timestamp_micros("_ts_us").alias("flow_ts"),
                         health.alias("health"), health_band(health).alias("band"))


def _next_reports(cands: DataFrame, cooldown_us: int, repeat_flows: int) -> DataFrame:
    """For each candidate, the position of the one that would be accepted after it: (device, pos, next).

    That is the first one after the cooldown, if its label differs; else whichever comes first, the
    next change of label or the first candidate that is far enough along the sequence.
    """
    after = first_at_least(cands, DEVICE, {
        "_calm": (F.col("_ts_us"), F.col("_ts_us") + cooldown_us, DEFAULT_BUCKET_SECONDS * 1_000_000),
        "_far": (F.col(SEQ), F.col(SEQ) + repeat_flows, 1 << 16)})
    changes = cands.where("_change = 1").select(DEVICE, (F.col("_run") - 1).alias("_run"), F.col("pos").alias("_changed"))
    at_calm = cands.select(DEVICE, "_run", F.col("pos").alias("_calm"), F.col("label").alias("_label")).join(changes, [DEVICE, "_run"], "left")
    repeated = F.least(F.greatest("_calm", "_far"), "_changed")
    return (cands.select(DEVICE, "pos", "label").join(after, [DEVICE, "pos"]).join(at_calm.drop("_run"), [DEVICE, "_calm"], "left")
            .select(DEVICE, "pos", F.when(F.col("_label") == F.col("label"), repeated).otherwise(F.col("_calm")).alias("next")))


def report_gate(ordered: DataFrame, min_confidence: float = REPORT_MIN_CONFIDENCE,
                cooldown_seconds: float = REPORT_COOLDOWN_SECONDS,
                repeat_flows: int = REPORT_REPEAT_FLOWS, with_probabilities: bool = False,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Decide which confident attack detections open an incident report.

    Per device, in sequence order, a candidate (attack, confidence >= 0.90) is accepted when it
    is the first, or when at least `cooldown_seconds` of event time passed since the last
    accepted one and either its label differs or `repeat_flows` positions passed.

    An accepted candidate alone fixes the next one, so the accepted ones are a chain of links (see
    ``chains``), found in a number of rounds that grows with the logarithm of the candidates.
    """
    checkpoint_dir(ordered.sparkSession)
    cands = (ordered.filter(is_attack(F.col("predicted_label"))
                            & (F.col("confidence") >= F.lit(min_confidence)))
             .select(DEVICE, CHUNK, SEQ, "detection_id", "flow_ts", F.col("predicted_label").alias("label"),
                     "confidence", "prob_normal", "prob_ddos", "prob_botnet",
                     F.unix_micros("flow_ts").alias("_ts_us")))
    cands = chunked(running_sums(cands, DEVICE, {"pos": F.lit(1).cast("long")}), DEVICE, block_rows, "pos")
    cands = previous_values(cands, DEVICE, {"_before": "label"}, block_rows, "pos")
    change = (~F.col("label").eqNullSafe(F.col("_before"))).cast("long")
    cands = running_sums(cands.withColumn("_change", change), DEVICE, {"_run": F.col("_change")}, "pos").checkpoint()
    links = _next_reports(cands, int(cooldown_seconds * 1_000_000), repeat_flows)
    # Past the last candidate stands the end of the chain.
    accepted = chain_members(links, DEVICE, block_rows).withColumnRenamed("number", "report_no")
    return cands.join(accepted, [DEVICE, "pos"], "left").select(
        DEVICE, SEQ, "detection_id", "flow_ts", "label",
        "confidence", F.col("report_no").isNotNull().alias("accepted"), "report_no",
        *(["prob_normal", "prob_ddos", "prob_botnet"] if with_probabilities else []))


def running_class_counts(ordered: DataFrame) -> DataFrame:
    """Cumulative count and share of each predicted class per device after every detection."""
    counted = running_sums(ordered, DEVICE, {
        "n_normal": (F.col("predicted_label") == "Normal").cast("long"),
        "n_ddos": (F.col("predicted_label") == "DDoS").cast("long"),
        "n_botnet": (F.col("predicted_label") == "Botnet").cast("long")})
    total = F.col(SEQ)
    return counted.select(DEVICE, SEQ, "detection_id", "n_normal", "n_ddos", "n_botnet",
                          total.alias("total"),
                          (F.col("n_normal") / total).alias("share_normal"),
                          (F.col("n_ddos") / total).alias("share_ddos"),
                          (F.col("n_botnet") / total).alias("share_botnet"))


def clock_text(ts: Column) -> Column:
    """HH:MM:SS of a timestamp in UTC, whatever the session time zone."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.pmod(secs, F.lit(86400))
    return F.format_string("%02d:%02d:%02d", F.floor(day / 3600), F.floor(F.pmod(day, 3600) / 60),
                           F.pmod(day, 60))


def recent_predictions(ordered: DataFrame, k: int = 120) -> DataFrame:
    """Each device's k latest detections, newest first, with the monitor's log line."""
    totals = key_totals(ordered, DEVICE)
    recent = ordered.join(totals, DEVICE).filter(F.col(SEQ) > F.col("_key_rows") - F.lit(k))
    line = F.format_string("%s | Flow #%d | %s | %.1f%%", clock_text(F.col("flow_ts")),
                           F.col(SEQ), F.col("predicted_label"), pct(F.col("confidence"), 1))
    return recent.select(DEVICE, (F.col("_key_rows") - F.col(SEQ) + 1).cast("int").alias("rank"),
                         SEQ, "detection_id", "flow_ts", "predicted_label", "confidence",
                         line.alias("line"))


def recent_alerts(alerts: DataFrame, k: int = 25) -> DataFrame:
    """Each device's k latest alerts, newest first (input: ``threshold_alerts``)."""
    counts = alerts.groupBy(DEVICE).agg(F.max("alert_no").alias("_n_alerts"))
    return (alerts.join(counts, DEVICE)
            .filter(F.col("alert_no") > F.col("_n_alerts") - F.lit(k))
            .select(DEVICE, (F.col("_n_alerts") - F.col("alert_no") + 1).cast("int").alias("rank"),
                    "alert_no", SEQ, "detection_id", "flow_ts", "label", "confidence_pct"))


def current_status(ordered: DataFrame) -> DataFrame:
    """Latest detection per device, flagged secure or threat (partial aggregation, no window)."""
    latest = F.max_by(F.struct(SEQ, "flow_ts", "predicted_label", "confidence", "prob_normal",
                               "prob_ddos", "prob_botnet"), F.col(SEQ))
    agg = ordered.groupBy(DEVICE).agg(latest.alias("l"), F.count(F.lit(1)).alias("total"))
    return agg.select(
        DEVICE, F.col("l.seq").alias("last_seq"), "l.flow_ts", "l.predicted_label",
        "l.confidence", "l.prob_normal", "l.prob_ddos", "l.prob_botnet",
        F.when(F.col("l.predicted_label") == "Normal", F.lit("secure"))
        .otherwise(F.lit("threat")).alias("state"),
        "total")


def run_summary(ordered: DataFrame, health: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per-device summary: rows analysed, alerts and rate, time covered, final health, episodes."""
    base = ordered.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("analysed"), F.count_if(alert_flag()).alias("alerts"),
        F.min("flow_ts").alias("first_ts"), F.max("flow_ts").alias("last_ts"))
    final = health.groupBy(DEVICE).agg(F.max_by("health", SEQ).alias("final_health"))
    n_ep = episodes.groupBy(DEVICE).agg(F.count(F.lit(1)).alias("episodes"))
    return (base.join(final, DEVICE).join(n_ep, DEVICE, "left")
            .select(DEVICE, "analysed", "alerts",
                    (F.col("alerts") * 100.0 / F.col("analysed")).alias("alert_rate_pct"),
                    "first_ts", "last_ts",
                    ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1e6)
                    .alias("duration_s"),
                    "final_health", health_band(F.col("final_health")).alias("final_band"),
                    F.coalesce(F.col("episodes"), F.lit(0)).cast("long").alias("episodes")))


def devices_under_attack(episodes: DataFrame, health: DataFrame) -> DataFrame:
    """Episodes holding at least one alert, with the health just before and at their end.

    Input: ``attack_episodes`` (with its alert counts) and ``health_score``. Health is looked up
    by one equi-join on (device, position) for both ends of an episode.
    """
    hit = episodes.filter(F.col("alerts") > 0)
    ends = hit.select("*", F.explode(F.array(F.col("first_seq") - 1, F.col("last_seq"))).alias(SEQ))
    at = lambda position: F.max(F.when(F.col(SEQ) == position, F.col("health")))
    keep = [DEVICE, "episode_no", "start_ts", "end_ts", "first_label", "alerts", "is_open", "first_seq", "last_seq"]
    return (ends.join(health.select(DEVICE, SEQ, "health"), [DEVICE, SEQ], "left").groupBy(*keep)
            .agg(F.coalesce(at(F.col("first_seq") - 1), F.lit(100.0)).alias("health_before"),
                 at(F.col("last_seq")).alias("health_after"))
            .select(DEVICE, "episode_no", "start_ts", "end_ts", "first_label", "alerts",
                    "health_before", "health_after", "is_open"))
