"""Greedy chains and the report gate against a plain walk."""

import random

import pytest
from pyspark.sql import functions as F

from flowwatch.operators import monitor
from flowwatch.operators.chains import chain_members, first_at_least


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_chain_follows_its_links(spark, block_rows):
    rng, rows, want = random.Random(2), [], set()
    for key in range(5):
        n = 1 if key == 4 else 70
        nxt = {p: p + (1 if key == 0 else rng.randrange(1, 9)) for p in range(1, n + 1)}
        rows += [(key, p, q) for p, q in nxt.items()]
        at = number = 1
        while at <= n:
            want.add((key, at, number))
            at, number = nxt[at], number + 1
    got = chain_members(spark.createDataFrame(rows, "k long, pos long, next long").repartition(3), "k", block_rows)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_first_value_that_is_large_enough(spark):
    values = sorted(random.Random(3).choices(range(40), k=50))
    rows = [(1, i, v) for i, v in enumerate(values, 1)] + [(2, 1, 7)]
    got = first_at_least(spark.createDataFrame(rows, "k int, pos long, v long"), "k", {"same": (F.col("v"), F.col("v"), 4.0), "more": (F.col("v"), F.col("v") + 5, 4.0)})
    first = lambda least: next((i for i, v in enumerate(values, 1) if v >= least), len(values) + 1)
    assert sorted(map(tuple, got.collect())) == [(1, i, first(v), first(v + 5)) for i, v in enumerate(values, 1)] + [(2, 1, 1, 2)]


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_gate_equals_a_plain_walk(spark, block_rows):
    """Bursts within a second, equal times, long pauses, and stretches of one label."""
    rng, rows = random.Random(4), []
    for device in range(3):
        at, label = 0, "DDoS"
        for i in range(120):
            at += rng.choice([0, 0, 1, 1, 3, 25])
            label = rng.choice(["DDoS", "Botnet"]) if rng.random() < 0.2 else label
            rows.append((device * 1000 + i, device, at, "Normal" if rng.random() < 0.1 else label, rng.choice([0.95, 0.9, 0.8999])))
    want = []
    for device in range(3):
        last = None
        for seq, (i, _, at, label, confidence) in enumerate((r for r in rows if r[1] == device), 1):
            if label != "Normal" and confidence >= 0.9:
                ok = last is None or at >= last[0] + 20 and (label != last[1] or seq >= last[2] + 20)
                last = (at, label, seq, (last[3] if last else 0) + 1) if ok else last
                want.append((i, ok, last[3] if ok else None))
    table = spark.createDataFrame(rows, "detection_id long, device_id long, s long, predicted_label string, confidence double").withColumns(
        {"flow_ts": F.timestamp_seconds("s"), "received_at": F.timestamp_seconds("s"), "true_label": F.lit("Normal"),
         **{p: F.lit(0.1) for p in ("prob_normal", "prob_ddos", "prob_botnet")}})
    got = monitor.report_gate(monitor.order_detections(table, chunk_rows=50), block_rows=block_rows)
    assert sorted(map(tuple, got.select("detection_id", "accepted", "report_no").collect())) == want
