"""Questions about true attacks and about the whole fleet, over ordered detections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.functions.labels import is_attack
from flowwatch.operators.monitor import DEVICE, alert_flag
from flowwatch.operators.ordering import DEFAULT_CHUNK_ROWS, SEQ, previous_values, running_sums

HOUR_US = 3_600_000_000
THRESHOLDS_PCT = range(50, 100, 5)


def _in_true_attacks(ordered: DataFrame, chunk_rows: int) -> DataFrame:
    """Add `_att`, whether a row belongs to a true attack, and `attack_no`, that attack's number.

    An attack is a maximal run of rows of one device whose true label is DDoS or Botnet."""
    marked = ordered.withColumn("_att", is_attack(F.col("true_label")))
    before = previous_values(marked, DEVICE, {"_before": "_att"}, chunk_rows)
    starts = before.withColumn("_start", F.col("_att") & ~F.coalesce(F.col("_before"), F.lit(False)))
    return running_sums(starts, DEVICE, {"attack_no": F.col("_start").cast("long")})


def attack_detection_delay(ordered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every true attack with its alerts and how long the first one took, in windows and seconds."""
    numbered = _in_true_attacks(ordered, chunk_rows)
    alert_seq = F.when(alert_flag(), F.col(SEQ))
    attacks = numbered.filter("_att").groupBy(DEVICE, "attack_no").agg(
        F.min_by("true_label", SEQ).alias("first_label"), F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq"),
        F.min_by("flow_ts", SEQ).alias("start_ts"), F.max_by("flow_ts", SEQ).alias("end_ts"),
        F.count(alert_seq).alias("alerts"), F.min(alert_seq).alias("_seq"), F.min_by("flow_ts", alert_seq).alias("_ts"))
    return attacks.select(
        DEVICE, "attack_no", "first_label", "first_seq", "last_seq", "start_ts", "end_ts", "alerts",
        (F.col("alerts") > 0).alias("detected"), (F.col("_seq") - F.col("first_seq")).alias("delay_windows"),
        F.when(F.col("alerts") > 0, (F.unix_micros("_ts") - F.unix_micros("start_ts")) / 1e6).alias("delay_s"))


def alert_threshold_tradeoff(ordered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For each alert threshold: alerts on labelled rows, false ones, attacks found, and the mean delay.

    Rows are summed up by the number of thresholds that they reach, so that none is counted ten times."""
    reached = sum((F.col("confidence") >= F.lit(t / 100)).cast("int") for t in THRESHOLDS_PCT)
    level = F.when(is_attack(F.col("predicted_label")), reached).otherwise(0)
    rows = _in_true_attacks(ordered, chunk_rows).withColumn("_level", level).groupBy(
        DEVICE, F.when(F.col("_att"), F.col("attack_no")).alias("attack_no"), "_level").agg(
        F.count("true_label").alias("alerts"), F.count_if(F.col("true_label") == "Normal").alias("false_alerts"),
        F.min(F.unix_micros("flow_ts")).alias("_ts"))
    start = rows.where("attack_no IS NOT NULL").groupBy(DEVICE, "attack_no").agg(F.min("_ts").alias("_start"))
    # One row for each attack, or device without one, and threshold.
    steps = rows.where("_level > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("_level"))).alias("_step"))
    each = steps.groupBy(DEVICE, "attack_no", "_step").agg(F.sum("alerts").alias("alerts"), F.sum("false_alerts").alias("false_alerts"), F.min("_ts").alias("_ts"))
    found = each.join(start, [DEVICE, "attack_no"], "left").groupBy("_step").agg(
        F.sum("alerts").alias("alerts"), F.sum("false_alerts").alias("false_alerts"), F.count("attack_no").alias("detected"),
        F.avg((F.col("_ts") - F.col("_start")) / 1e6).alias("mean_delay_s"))
    thresholds = F.explode(F.array(*[F.struct(F.lit(i).alias("_step"), F.lit(t).alias("threshold_pct")) for i, t in enumerate(THRESHOLDS_PCT, 1)]))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (start.agg(F.count(F.lit(1)).alias("attacks")).select("attacks", thresholds.alias("_t")).select("attacks", "_t.*")
            .join(found, "_step", "left").select(
                "threshold_pct", zero("alerts"), zero("false_alerts"), "attacks", zero("detected"),
                F.when(F.col("attacks") > 0, F.coalesce("detected", F.lit(0)) * 100.0 / F.col("attacks")).alias("detected_pct"), "mean_delay_s"))


def _hour(ts: str) -> Column:
    """Full UTC hours since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_US))


def fleet_attack_timeline(ordered: DataFrame, episodes: DataFrame, alerts: DataFrame, gate: DataFrame) -> DataFrame:
    """Per hour with a detection: activity, devices under attack, new episodes, alerts and reports.

    Input: ordered detections and their ``attack_episodes``, ``threshold_alerts`` and ``report_gate``.
    An episode counts in every hour from that of its start to that of its end."""
    hours = ordered.groupBy(_hour("flow_ts").alias("hour"), DEVICE).agg(F.count(F.lit(1)).alias("n")).groupBy("hour").agg(
        F.sum("n").alias("detections"), F.count(F.lit(1)).alias("devices_seen"))
    attacked = (episodes.select(DEVICE, F.explode(F.sequence(_hour("start_ts"), _hour("end_ts"))).alias("hour")).distinct()
                .groupBy("hour").agg(F.count(F.lit(1)).alias("devices_under_attack")))
    counted = {"new_episodes": (episodes, "start_ts"), "alerts": (alerts, "flow_ts"), "reports": (gate.filter("accepted"), "flow_ts")}
    out = hours.join(attacked, "hour", "left")
    for name, (events, ts) in counted.items():
        out = out.join(events.groupBy(_hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias(name)), "hour", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select(F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"), "detections", "devices_seen",
                      *map(zero, ["devices_under_attack", *counted]))
