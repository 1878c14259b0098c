"""The status table after merging batches, against the whole log at once. All rows are made up."""

from pyspark.sql import functions as F

from flowwatch.operators import monitor
from flowwatch.streaming import sinks, status

SCHEMA = ("detection_id long, device_id long, s long, predicted_label string, confidence double, "
          "prob_normal double, prob_ddos double, prob_botnet double, true_label string")


def _log(spark, ids):
    rows = [(i, i % 3, i // 2, ["Normal", "DDoS", "Botnet"][i * 7 % 11 % 3], 0.9, 0.1, 0.8, 0.1, None) for i in ids]
    return (spark.createDataFrame(rows, SCHEMA).withColumn("flow_ts", F.timestamp_seconds("s"))
            .withColumn("received_at", F.col("flow_ts")).drop("s"))


def _whole(spark, ids):
    health = monitor.health_score(monitor.order_detections(_log(spark, ids)))
    last = health.groupBy("device_id").agg(F.max("seq").alias("n"), F.max_by("health", "seq").alias("h"))
    return sorted(map(tuple, last.collect()))


def _stored(spark, folder):
    table = status.read_status(spark, folder)
    return sorted((r["device_id"], r["total"], r["final_health"]) for r in table.collect())


def test_rows_in_order_need_only_the_ids_of_the_history(spark, tmp_path):
    folder = str(tmp_path)
    status.merge_status_batch(spark, _log(spark, range(40)), folder, 0)
    blank = [F.col(c.split()[0]) if c.startswith("detection_id") else F.lit(None).cast(c.split()[1]).alias(c.split()[0])
             for c in status.HISTORY_SCHEMA.split(", ")]
    ids = spark.range(40).withColumnRenamed("id", "detection_id").select(*blank)
    sinks.write_batch(ids, f"{folder}/history", 0)
    # Two ids come again, and one device has nothing new.
    status.merge_status_batch(spark, _log(spark, [38, 39, *(i for i in range(40, 70) if i % 3)]), folder, 1)
    assert _stored(spark, folder) == _whole(spark, [*range(40), *(i for i in range(40, 70) if i % 3)])


def test_late_rows_and_retries_give_the_result_of_the_whole_log(spark, tmp_path):
    folder = str(tmp_path)
    late = [3, 4, 21, 50]
    batches = [[i for i in range(30) if i not in late], [*range(30, 60), 3, 21], late, range(60, 64)]
    for n, ids in enumerate(batches):
        for _ in range(2 if n == 2 else 1):
            status.merge_status_batch(spark, _log(spark, ids), folder, n, chunk_rows=4)
    assert _stored(spark, folder) == _whole(spark, range(64))


def test_health_folds_many_short_and_long_devices_at_once(spark):
    """Chunks that end within a batch or go on into the next one, against a plain loop. All rows are made up."""
    labels = {(d, i): ["Normal", "DDoS", "Botnet", "Normal"][(i // 9 + d * i) % 4] for d in range(60) for i in range(1 + 40 * (d % 7 == 0) + d % 5)}
    rows = [(d * 1000 + i, d, i, label, 0.9, 0.1, 0.8, 0.1, None) for (d, i), label in labels.items()]
    log = spark.createDataFrame(rows, SCHEMA).withColumn("flow_ts", F.timestamp_seconds("s")).withColumn("received_at", F.col("flow_ts")).drop("s")
    want, health = {}, {}
    for d, i in sorted(labels):
        health[d] = min(1000, max(0, health.get(d, 1000) + (4 if labels[d, i] == "Normal" else -15)))
        want[d * 1000 + i] = health[d] / 10
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        scored = monitor.health_score(monitor.order_detections(log, chunk_rows=12))
        assert "FlatMapGroupsInPandas" not in scored._jdf.queryExecution().toString()
        assert {r["detection_id"]: r["health"] for r in scored.collect()} == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
