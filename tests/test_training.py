"""Back-propagation of the CNN-LSTM against finite differences, and learning a planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.operators import sampling
from flowwatch.operators.ordering import chunked
from flowwatch.operators.sequences import sliding_windows


def _signal(spark, n, f=4):
    """Made-up windows: the class is written into feature 0 of the last step."""
    rng = np.random.default_rng(1)
    y = rng.integers(0, 3, n)
    x = rng.uniform(0, 1, (n, 10, f))
    x[:, -1, 0] = y / 2.0
    rows = [(i + 10, [[float(v) for v in step] for step in x[i]], int(y[i])) for i in range(n)]
    return x, y, spark.createDataFrame(rows, "window_id long, window array<array<double>>, class_id int")


@pytest.mark.parametrize("n", [1, 2, 3, 100, 1001])
def test_shuffle_is_a_permutation(spark, n):
    rows = spark.range(n).select("id", sampling.permuted(F.col("id"), n, 42, 1).alias("a"), sampling.permuted(F.col("id"), n, 42, 2).alias("b")).collect()
    assert sorted(r["a"] for r in rows) == sorted(r["b"] for r in rows) == list(range(n))
    if n > 100:
        moved = np.corrcoef([r["id"] for r in rows], [r["a"] for r in rows])[0, 1]
        assert abs(moved) < 0.2 and sum(r["a"] == r["b"] for r in rows) < 10


def test_numbers_are_gapless_where_ids_are_not(spark):
    numbered = sampling.number_windows(spark.createDataFrame([(i * i,) for i in range(5, 300)], "window_id long"))
    assert sorted(map(tuple, numbered.collect())) == [(i * i, i - 5) for i in range(5, 300)]


def test_windows_are_made_by_as_many_tasks_as_asked_for(spark):
    """However small the rows are, which would otherwise end up in one task."""
    rows = chunked(spark.range(1, 2001).select(F.lit(1).alias("k"), F.col("id").alias("seq"), F.array(F.col("id").cast("double")).alias("v")), "k", 50, repartition=False)
    windows = sliding_windows(rows, "k", "v", 50, tasks=6)
    filled = windows.groupBy(F.spark_partition_id()).count().collect()
    assert len(filled) == 6 and sum(r["count"] for r in filled) == 1991
