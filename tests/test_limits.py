"""Values that a small cap, a narrow bracket or a retry could get wrong."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.operators import cleaning, metrics, monitor, quantiles, sampling
from flowwatch.streaming import reports, sinks
from flowwatch.streaming.monitor import OUTPUT_SCHEMA


def test_jitter_has_the_stated_spread(spark):
    draws = spark.range(100_000).select(sampling._normal(7, F.col("id")).alias("z"))
    mean, sd = draws.agg(F.avg("z"), F.stddev("z")).first()
    assert abs(mean) < 0.02 and sd == pytest.approx(1.0, rel=0.02)


@pytest.mark.parametrize("margin", [None, 0.0])
def test_quantiles_are_exact_also_when_brackets_miss(spark, margin):
    rng = np.random.default_rng(1)
    values = {"even": rng.normal(size=4000), "ties": rng.integers(0, 3, 3001).astype(float), "one": np.array([4.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("even", None)]
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.99, 0.01, 0.5],
                                    accuracy=100, margin=margin or 0.001)
    for r in got.collect():
        assert list(r)[2:] == pytest.approx(np.quantile(values[r["g"]], [0.99, 0.01, 0.5]).tolist())
    assert got.count() == 3


def test_saturated_scores_rank_like_others(spark):
    rng = np.random.default_rng(2)
    p = np.where(rng.random(3000) < 0.97, 1 - rng.random(3000) * 1e-9, rng.random(3000))
    rows = [("Normal" if rng.random() < x / 2 else "DDoS", float(x), float((1 - x) / 2), float((1 - x) / 2)) for x in p]
    table = spark.createDataFrame(rows, "true_label string, prob_normal double, prob_ddos double, prob_botnet double")
    auc = {r["class_name"]: r["auc"] for r in metrics.roc_auc(table, chunk_rows=100).collect()}["Normal"]
    pos, neg = (np.array([r[1] for r in rows if (r[0] == "Normal") == want]) for want in (True, False))
    assert auc == pytest.approx(((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2))


def test_gate_needs_many_rounds(spark):
    """An accepted alert shifts all later decisions, so that each small chunk waits for the one before."""
    rows = [(i, 1, i, "DDoS", 0.95, 0.0, 1.0, 0.0, None) for i in range(60)]
    table = (spark.createDataFrame(rows, "detection_id long, device_id long, s long, predicted_label string, confidence double, "
                                         "prob_normal double, prob_ddos double, prob_botnet double, true_label string")
             .withColumn("flow_ts", F.timestamp_seconds("s")).withColumn("received_at", F.col("flow_ts")))
    ordered = monitor.order_detections(table, chunk_rows=4)
    accepted = [r["seq"] for r in monitor.report_gate(ordered, cooldown_seconds=7, repeat_flows=7, block_rows=4).filter("accepted").collect()]
    assert sorted(accepted) == list(range(1, 61, 7))


def test_no_rows_to_measure(spark):
    empty = spark.createDataFrame([], "true_label string, predicted_label string, prob_normal double, prob_ddos double, prob_botnet double")
    assert tuple(metrics.weighted_log_loss(empty).first()) == (0, None, None)
    rates = cleaning.missing_rates(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [(r["rows"], r["missing_rate"], r["dropped"]) for r in rates] == [(0, None, False)] * 2


def test_sink_is_found_on_the_default_file_system(spark, tmp_path):
    """Paths without a scheme belong to the session's default file system, not to the local disk."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./data", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        assert sinks.read_sink(spark, "/data/sink", "id long").count() == 0
        sinks.write_batch(spark.range(5), "/data/sink", 0)
        assert sinks.read_sink(spark, "/data/sink", "id long").count() == 5
    finally:
        conf.set("fs.defaultFS", before or "file:///")


def test_one_report_for_an_alert_that_is_written_twice(spark, tmp_path):
    profiles = spark.createDataFrame([("DDoS", "high", "d", "i", ["a"], ["b"], ["c"])],
                                     "class_name string, severity string, description string, impact string, "
                                     "indicators array<string>, actions array<string>, recommendations array<string>")
    fields = OUTPUT_SCHEMA.replace("kind string, ", "")
    known = {"device_id": 1, "report_no": 1, "detection_id": 9, "predicted_label": "DDoS", "confidence": 0.95,
             "accepted": True, "prob_normal": 0.0, "prob_ddos": 1.0, "prob_botnet": 0.0}
    names = [f.split()[0] for f in fields.split(", ")]
    batch = spark.createDataFrame([tuple(known.get(n) for n in names)], fields)
    for _ in range(2):  # the retry replaces the files of its batch by others
        sinks.write_batch(batch, f"{tmp_path}/monitor/gate", 0)
        query = reports.start_reports(spark, f"{tmp_path}/monitor", profiles, f"{tmp_path}/out", f"{tmp_path}/ckpt")
        query.processAllAvailable()
        query.stop()
    assert reports.read_reports(spark, f"{tmp_path}/out").count() == 1


def test_medians_are_exact_where_the_sketch_is_not(spark):
    """More distinct values than the sketch keeps apart, in an order that has nothing to do with their size."""
    n = 60_000
    values = spark.range(n).select(F.lit("a").alias("g"), F.pow(F.pmod(F.col("id") * 7919, F.lit(n)).cast("double"), F.lit(2.0)).alias("v"))
    got = quantiles.exact_quantiles(values, ["g"], "v", [0.5]).first()
    assert got["n"] == n and got["q0"] == ((n // 2 - 1) ** 2 + (n // 2) ** 2) / 2
