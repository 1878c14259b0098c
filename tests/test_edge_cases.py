"""Hand-computed small cases for thresholds, folds, ties and cleaning rules, and results that do
not depend on chunk size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowwatch.operators import (cleaning, flows, metrics, monitor, sampling, scaling, sequences)
from flowwatch.operators.ordering import chunked, number_rows, value_bucket

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
DET = ("detection_id long, device_id long, flow_ts timestamp, received_at timestamp, "
       "predicted_label string, confidence double, prob_normal double, prob_ddos double, "
       "prob_botnet double, true_label string")


def detections(spark, rows, device=1):
    """rows: (seconds, label, confidence); probabilities put the rest on Normal."""
    out = []
    for i, (sec, label, conf) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=sec)
        probs = {"Normal": 0.0, "DDoS": 0.0, "Botnet": 0.0}
        probs[label] = conf
        if label != "Normal":
            probs["Normal"] = 1 - conf
        else:
            probs["DDoS"] = 1 - conf
        out.append((i + 1, device, ts, ts, label, conf, probs["Normal"], probs["DDoS"],
                    probs["Botnet"], label))
    return spark.createDataFrame(out, DET)


def scenario(spark, layout):
    rows, sec = [], 0
    for label, n in layout:
        for _ in range(n):
            rows.append((sec, label, 1.0))
            sec += 1
    return detections(spark, rows)


@pytest.mark.parametrize("chunk", [3, 1000])
def test_report_gate_example(spark, chunk):
    rows = [(0, "DDoS", .95), (10, "Botnet", .95), (20, "DDoS", .95), (40, "DDoS", .95),
            (41, "Botnet", .95)]
    # Positions 1, 30, 31, 35, 36: pad with routine Normal rows in between.
    seqs = [1, 30, 31, 35, 36]
    full, k = [], 0
    for s in range(1, 37):
        if s in seqs:
            full.append(rows[k])
            k += 1
        else:
            prev = full[-1][0] if full else 0
            full.append((prev, "Normal", .6))
    ordered = monitor.order_detections(detections(spark, full), chunk_rows=chunk)
    gate = monitor.report_gate(ordered).orderBy("seq").collect()
    assert [r["seq"] for r in gate] == seqs
    assert [r["accepted"] for r in gate] == [True, False, True, False, True]
    assert [r["report_no"] for r in gate] == [1, None, 2, None, 3]


@pytest.mark.parametrize("chunk", [4, 1000])
def test_scenarios_alerts_episodes_health(spark, chunk):
    cases = [
        ([("Normal", 50)], 0, [], None, 100.0, "Healthy"),
        ([("Normal", 15), ("DDoS", 35), ("Normal", 10)], 35, [(16, 50)], 51, 51.5, "Degraded"),
        ([("Normal", 15), ("Botnet", 40), ("Normal", 5), ("Botnet", 8)], 48,
         [(16, 55), (61, 68)], 56, 30.0, "Critical"),
    ]
    for layout, n_alerts, episodes, restored, health, band in cases:
        ordered = monitor.order_detections(scenario(spark, layout), chunk_rows=chunk)
        assert monitor.threshold_alerts(ordered).count() == n_alerts
        eps = monitor.attack_episodes(ordered, chunk).orderBy("episode_no").collect()
        assert [(r["first_seq"], r["last_seq"]) for r in eps] == episodes
        ev = monitor.status_events(ordered, chunk).filter("status = 'restored'").collect()
        assert [r["seq"] for r in ev][:1] == ([restored] if restored else [])
        h = monitor.health_score(ordered).orderBy(F.col("seq").desc()).first()
        assert h["health"] == pytest.approx(health) and h["band"] == band


def test_health_bands_and_clamp(spark):
    ordered = monitor.order_detections(scenario(spark, [("DDoS", 20)]), chunk_rows=7)
    last = monitor.health_score(ordered).orderBy(F.col("seq").desc()).first()
    assert (last["health"], last["band"]) == (70.0, "Degraded")
    ordered = monitor.order_detections(scenario(spark, [("DDoS", 70), ("Normal", 1)]),
                                       chunk_rows=9)
    last = monitor.health_score(ordered).orderBy(F.col("seq").desc()).first()
    assert (last["health"], last["band"]) == (0.4, "Critical")


def test_alert_threshold_is_unrounded(spark):
    rows = [(0, "DDoS", 0.85), (1, "DDoS", 0.8499), (2, "Normal", 0.99)]
    ordered = monitor.order_detections(detections(spark, rows))
    alerts = monitor.threshold_alerts(ordered).collect()
    assert [r["seq"] for r in alerts] == [1]


def test_status_low_confidence_attack_still_restores(spark):
    ordered = monitor.order_detections(detections(spark, [(0, "DDoS", .5), (1, "Normal", .9)]))
    st = [r["status"] for r in monitor.status_events(ordered).orderBy("seq").collect()]
    assert st == ["routine", "restored"]


def test_episode_first_label_and_separation(spark):
    rows = [(0, "Normal", .9), (1, "DDoS", .9), (2, "Botnet", .9), (3, "Normal", .9),
            (4, "Botnet", .9)]
    eps = monitor.attack_episodes(monitor.order_detections(detections(spark, rows)))
    got = [(r["first_seq"], r["last_seq"], r["first_label"], r["is_open"])
           for r in eps.orderBy("episode_no").collect()]
    assert got == [(2, 3, "DDoS", False), (5, 5, "Botnet", True)]


def test_roc_auc_examples(spark):
    def lab(truths, scores):
        rows = [(i, 1, T0, T0, "Normal", 0.5, 1 - s, s, 0.0, ["Normal", "DDoS"][t])
                for i, (t, s) in enumerate(zip(truths, scores))]
        return spark.createDataFrame(rows, DET)
    auc = {r["class_name"]: r["auc"]
           for r in metrics.roc_auc(lab([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), 2).collect()}
    assert auc["DDoS"] == pytest.approx(0.75)
    auc = {r["class_name"]: r["auc"]
           for r in metrics.roc_auc(lab([0, 0, 1, 1], [0.3] * 4)).collect()}
    assert auc["DDoS"] == pytest.approx(0.5)
    assert auc["Botnet"] is None


def test_label_map_strips_and_is_case_sensitive(spark):
    # Made-up raw labels with padding and casing variants.
    rows = [(1, " \tBenignTraffic\t"), (2, "benigntraffic"), (3, "XSS"), (4, " DoS-UDP_Flood "),
            (5, None), (6, "Mirai-udpplain")]
    df = spark.createDataFrame(rows, "record_id long, label string")
    got = {r["record_id"]: r["class_id"] for r in flows.with_classes(df).collect()}
    assert got == {1: 0, 2: None, 3: None, 4: 1, 5: None, 6: 2}


def test_sparse_rule_and_median(spark):
    vals = [1.0, 2.0, 3.0, 10.0, None, None, None, float("nan"), float("inf"), 4.0]
    rows = [(i, v, v if i < 4 else None) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "record_id long, a double, b double")
    rates = {r["feature"]: r["dropped"] for r in cleaning.missing_rates(df, ["a", "b"]).collect()}
    assert rates == {"a": True, "b": True}
    three = spark.createDataFrame([(i, float(i) if i > 2 else None) for i in range(10)],
                                  "record_id long, a double")
    assert not cleaning.missing_rates(three, ["a"]).first()["dropped"]
    med = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "a double")
    assert cleaning.feature_medians(med, ["a"]).first()["median"] == pytest.approx(2.5)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from flowwatch.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(4)
    rows = [(int(g), float(v)) for g in range(3) for v in rng.normal(g, 1, 501 + 100 * g)]
    rows += [(0, 7.0)] * 40
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.01, 0.5, 0.99],
                                              accuracy=50).collect()}
    for g in range(3):
        vals = np.array([v for k, v in rows if k == g])
        for i, q in enumerate([0.01, 0.5, 0.99]):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, q), rel=1e-12)


def test_minmax_transform_no_clip(spark):
    train = spark.createDataFrame([(2.0, 7.0), (4.0, 7.0)], "x double, c double")
    lits = scaling.scaler_literals(scaling.minmax_fit(train, ["x", "c"]))
    test = spark.createDataFrame([(5.0, 9.0)], "x double, c double")
    got = test.select(scaling.minmax_transform_array(test, lits).alias("f")).first()["f"]
    assert got == [pytest.approx(1.5), pytest.approx(2.0)]


def test_auto_scale_clip_rule(spark):
    scaler = [("x", 0.0, 10.0), ("y", 0.0, 10.0)]
    df = spark.createDataFrame([(1, 1, [1.04, 0.5]), (2, 1, [1.06, 0.5]), (3, 1, [float("inf"), -2.0])],
                               "upload_id long, row_no int, features array<double>")
    got = {r["upload_id"]: (r["rescaled"], r["features"])
           for r in scaling.auto_scale_clip(df, scaler).collect()}
    assert got[1] == (False, [1.0, 0.5])
    assert got[2][0] is True and got[2][1] == [pytest.approx(0.106), pytest.approx(0.05)]
    assert got[3] == (True, [1.0, 0.0])


def test_text_to_number_cases(spark):
    from flowwatch.functions.numeric import text_to_number
    # Made-up dirty cells of an uploaded table.
    cells = ["5e-3", ".5", "+1", " 7 ", "inf", "-inf", "Infinity", "", "NaN", "n/a", "1,25",
             "−5", "0x1A", "--", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r["v"] for r in df.select(text_to_number(F.col("c")).alias("v")).collect()]
    inf = float("inf")
    assert got == [0.005, 0.5, 1.0, 7.0, inf, -inf, inf, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_split_counts(spark):
    df = spark.createDataFrame([(i, 0) for i in range(100)] + [(1000 + i, 1) for i in range(7)],
                               "record_id long, class_id int")
    got = {(r["class_id"], r["split"]): r["count"]
           for r in sampling.assign_splits(df, 42).groupBy("class_id", "split").count().collect()}
    assert (got[(0, "train")], got[(0, "validation")], got[(0, "test")]) == (70, 15, 15)
    assert (got[(1, "train")], got.get((1, "validation"), 0), got[(1, "test")]) == (4, 1, 2)


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 3 + [(2,)], "class_id int")
    got = {r["class_id"]: r["weight"] for r in cleaning.class_weights(df).collect()}
    assert got == {0: pytest.approx(10 / 18), 1: pytest.approx(10 / 9), 2: pytest.approx(10 / 3)}


@pytest.mark.parametrize("chunk", [10, 11, 1000])
def test_window_counts(spark, chunk):
    rows = [(k, i, [float(i)]) for k, n in ((1, 9), (2, 10), (3, 12)) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "k long, i long, v array<double>")
    numbered = chunked(number_rows(df, "k", ["i"], value_bucket("i", 4)), "k", chunk,
                       repartition=False)
    win = sequences.sliding_windows(numbered, "k", "v", chunk)
    counts = {r["k"]: r["count"] for r in win.groupBy("k").count().collect()}
    assert counts == {2: 1, 3: 3}
    last = win.filter("k = 3").orderBy("seq").collect()[-1]["window"]
    assert [w[0] for w in last] == [float(x) for x in range(3, 13)]


def test_chunk_size_does_not_change_results(spark, sf01):
    det = spark.read.parquet(f"{sf01}/detections.parquet")
    small, big = monitor.order_detections(det, chunk_rows=7), monitor.order_detections(det)

    def rows(df, cols):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    for fn, cols in ((monitor.health_score, ["detection_id", "health"]),
                     (monitor.running_class_counts, ["detection_id", "n_ddos", "total"]),
                     (monitor.threshold_alerts, ["detection_id", "alert_no"]),
                     (monitor.report_gate, ["detection_id", "accepted", "report_no"])):
        assert rows(fn(small), cols) == rows(fn(big), cols)
    assert (rows(monitor.attack_episodes(small, 7), ["device_id", "episode_no", "first_seq"])
            == rows(monitor.attack_episodes(big), ["device_id", "episode_no", "first_seq"]))
