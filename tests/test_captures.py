"""Capture files, drift, saved fits and fleet questions on small made-up inputs."""

import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.operators import cleaning, drift, fleet, monitor
from flowwatch.operators.sequences import sliding_windows
from flowwatch.plans.preparation import check_stored_training_set

FILES = {
    "good": ["", '"label",rate,"note"', "BenignTraffic,1.5,x", 'DDoS-SYN_Flood,inf,"a, ""b"""', " \t", "Unknown,2", "BenignTraffic"],
    "other_order": ["note,label,extra", "n,BenignTraffic,1"],
    "open": ["label,rate", '"BenignTraffic,1'], "long": ["label", "BenignTraffic,1"], "blank": [" ", ""],
    "unnamed": ["Label,rate", "BenignTraffic,1"], "unmapped": ["label", "Unknown"], "header_only": ["label"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i, text) for f, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_drift_is_the_largest_gap(spark):
    long = lambda rows: spark.createDataFrame(rows, "feature string, value double")
    train = long([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", 0.0), ("b", None), ("c", 1.0)])
    new = long([("a", 3.0), ("a", 4.0), ("b", -0.0)])
    got = {r["feature"]: tuple(r)[1:] for r in drift.distribution_distance(train, new, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": (4, 2, 0.5), "b": (1, 1, 0.0), "c": (1, 0, None), "d": (0, 0, None)}


def _detections(spark, rows):
    """(device, second, true, predicted, confidence) as a detection log."""
    table = [(i, d, s, p, c, 0.0, 0.0, 0.0, t) for i, (d, s, t, p, c) in enumerate(rows)]
    return (spark.createDataFrame(table, "detection_id long, device_id long, s long, predicted_label string, confidence double, "
                                         "prob_normal double, prob_ddos double, prob_botnet double, true_label string")
            .withColumn("flow_ts", F.timestamp_seconds("s")).withColumn("received_at", F.col("flow_ts")))


def test_detection_delay(spark):
    log = [(1, 0, "Normal", "DDoS", 0.9), (1, 10, "DDoS", "Normal", 0.9), (1, 25, "DDoS", "DDoS", 0.5), (1, 40, "Botnet", "DDoS", 0.9),
           (1, 50, None, "Normal", 0.9), (1, 60, "DDoS", "Normal", 0.9)]
    ordered = monitor.order_detections(_detections(spark, log), chunk_rows=2)
    got = sorted(tuple(r)[1:5] + tuple(r)[7:] for r in fleet.attack_detection_delay(ordered, chunk_rows=2).collect())
    assert got == [(1, "DDoS", 2, 4, 1, True, 2, 30.0), (2, "DDoS", 6, 6, 0, False, None, None)]


def test_threshold_tradeoff_matches_a_plain_count(spark):
    rng = random.Random(7)
    log = [(d, 10 * i, rng.choice(["Normal", "Normal", "DDoS", "DDoS", "Botnet", None]), rng.choice(["Normal", "DDoS", "Botnet"]),
            rng.choice([0.49, 0.5, 0.6999, 0.85, 0.8499, 0.95, 1.0])) for d in (1, 2) for i in range(80)]
    got = {r["threshold_pct"]: tuple(r)[1:] for r in fleet.alert_threshold_tradeoff(monitor.order_detections(_detections(spark, log), 7), 7).collect()}
    assert sorted(got) == list(range(50, 100, 5))
    attacks, before = [], None
    for row in log:
        if row[2] in ("DDoS", "Botnet"):
            if before is None or before[0] != row[0]:
                attacks.append([])
            attacks[-1].append(row)
        before = row if row[2] in ("DDoS", "Botnet") else None
    for pct, (alerts, false, n, detected, detected_pct, delay) in got.items():
        alert = lambda r: r[3] != "Normal" and r[4] >= pct / 100
        delays = [next(r[1] for r in a if alert(r)) - a[0][1] for a in attacks if any(map(alert, a))]
        assert (alerts, false) == (sum(alert(r) and r[2] is not None for r in log), sum(alert(r) and r[2] == "Normal" for r in log))
        assert (n, detected, detected_pct, delay) == (len(attacks), len(delays), pytest.approx(100 * len(delays) / len(attacks)), pytest.approx(np.mean(delays)))
    none = fleet.alert_threshold_tradeoff(monitor.order_detections(_detections(spark, [(1, 1, None, "Normal", 0.5)])))
    assert [tuple(r)[1:] for r in none.collect()] == [(0, 0, 0, 0, None, None)] * 10


def test_timeline_counts_an_episode_in_every_hour_it_touches(spark):
    hour = 3600
    log = [(1, 11 * hour - 60, None, "DDoS", 0.95), (1, 13 * hour, None, "DDoS", 0.5), (1, 13 * hour + 1, None, "Normal", 0.9)]
    log += [(2, h * hour + 5, None, "Normal", 0.9) for h in range(10, 16)]
    ordered = monitor.order_detections(_detections(spark, log))
    got = fleet.fleet_attack_timeline(ordered, monitor.attack_episodes(ordered), monitor.threshold_alerts(ordered), monitor.report_gate(ordered))
    assert [tuple(r)[1:] for r in got.orderBy("hour_start").collect()] == [
        (2, 2, 1, 1, 1, 1), (1, 1, 1, 0, 0, 0), (1, 1, 1, 0, 0, 0), (3, 2, 1, 0, 0, 0), (1, 1, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0)]


def test_saved_fit_cleans_like_the_fit(spark):
    rows = [(i, "f", i, i % 3, float(i % 7) if i % 5 else None, 1.0, None if i % 2 else 1.0) for i in range(60)]
    flows = spark.createDataFrame(rows, "record_id long, source_file string, file_row long, class_id int, a double, b double, c double")
    fit = cleaning.fit_cleaning(flows, ["a", "b", "c"])
    table = cleaning.fit_as_table(spark, fit)
    assert [tuple(r)[1:] for r in table.orderBy("position").collect()] == [
        ("a", 0.2, 3.0, True, None), ("b", 0.0, 1.0, False, "low variance"), ("c", 0.5, None, False, "sparse")]
    assert sorted(cleaning.clean(flows, cleaning.fit_from_table(table)).collect()) == sorted(cleaning.clean(flows, fit).collect())


def test_missing_parts_of_a_training_set_are_reported(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="windows, feature_list, scaler"):
        check_stored_training_set(spark, str(tmp_path))


def test_saved_fit_fills_absent_features(spark):
    fit = cleaning.CleaningFit(["rate", "extra"], ["rate", "extra"], [], [], {"rate": 2.0, "extra": 7.0}, {})
    flows = spark.createDataFrame([(1, "a", 1, 0, None), (2, "a", 2, 0, 5.0)], "record_id long, source_file string, file_row long, class_id int, rate double")
    assert sorted((r["record_id"], r["rate"], r["extra"]) for r in cleaning.clean(flows, fit).collect()) == [(1, 2.0, 7.0), (2, 5.0, 7.0)]
