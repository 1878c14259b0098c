"""Digests of stored flows: what they cover, and that a join with them leaves them in place."""

from pyspark.sql import functions as F

from flowwatch.sources.known_flows import flow_digest, stored_digests

def _digest():
    return flow_digest(F.col("class_id"), F.col("values"))


def _flows(spark, numbers):
    return spark.createDataFrame([(n % 3, [float(n), -0.0, 0.1]) for n in numbers], "class_id int, values array<double>")


def _unseen(spark, path, numbers):
    known = stored_digests(spark.read.parquet(f"{path}/flows"), _digest(), f"{path}/digests")
    new = _flows(spark, numbers).withColumn("digest", _digest()).join(known, "digest", "left_anti")
    return new, sorted(int(r["values"][0]) for r in new.collect())


def test_only_new_flows_are_left_and_moved(spark, tmp_path):
    tmp_path = tmp_path / "a day's flows"
    _flows(spark, range(50)).write.parquet(f"{tmp_path}/flows")
    assert _unseen(spark, tmp_path, range(40, 60))[1] == list(range(50, 60))
    _flows(spark, range(50, 55)).write.mode("append").parquet(f"{tmp_path}/flows")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new, left = _unseen(spark, tmp_path, range(40, 60))
        plan = new._jdf.queryExecution().sparkPlan().toString(), new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert left == list(range(55, 60))
    assert "Bucketed: true" in plan[0] and plan[1].split("Initial Plan")[-1].count("Exchange") == 1


def test_a_table_written_anew_is_covered_anew(spark, tmp_path):
    _flows(spark, range(10)).write.parquet(f"{tmp_path}/flows")
    assert _unseen(spark, tmp_path, range(12))[1] == [10, 11]
    _flows(spark, range(5, 15)).write.mode("overwrite").parquet(f"{tmp_path}/flows")
    assert _unseen(spark, tmp_path, range(16))[1] == [0, 1, 2, 3, 4, 15]


def test_flows_of_an_unlogged_write_are_read_again(spark, tmp_path):
    """As after a crash between the two writes: digests are there, but the log doesn't name their files."""
    _flows(spark, range(10)).write.parquet(f"{tmp_path}/flows")
    _unseen(spark, tmp_path, [])
    spark.createDataFrame([], "file string").write.mode("overwrite").parquet(f"{tmp_path}/digests/16/files")
    assert _unseen(spark, tmp_path, range(12))[1] == [10, 11]
    assert stored_digests(spark.read.parquet(f"{tmp_path}/flows"), _digest(), f"{tmp_path}/digests").count() == 10


def test_zero_has_one_sign(spark):
    rows = spark.createDataFrame([(1, [0.0, 2.0]), (1, [-0.0, 2.0]), (2, [0.0, 2.0])], "class_id int, values array<double>")
    a, b, c = [r[0] for r in rows.select(_digest()).collect()]
    assert a == b != c
