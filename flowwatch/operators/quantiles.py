"""Exact quantiles with linear interpolation, without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer,
which does not survive a feature with billions of distinct values. Here:

1. an approximate sketch (``percentile_approx``, rank error 1/accuracy) brackets each wanted
   order statistic between two values;
2. one pass counts the values below the bracket and keeps the distinct values inside it, with
   their counts -- a few per 10,000 of the group;
3. the wanted order statistics are picked from the running counts of those candidates.

Every wanted quantile has a bracket of its own. If a bracket misses its rank (the sketch bound was
not met), that group is read again with wider brackets, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

DEFAULT_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY, names: Sequence[str] | None = None,
                    margin: float | None = None) -> DataFrame:
    """Per group: n (non-NULL values) and the linear-interpolation quantile at each prob.

    The quantile at p is the value at 0-based position (n - 1) * p, interpolated between the
    order statistics on either side (for p = 0.5 and even n, the mean of the two middle values).
    The per-group brackets and results have one row per group (groups are feature columns, or
    classes times features), so they are read to the driver and joined back by broadcast.
    `margin` is how far, in ranks as a share of the group, a bracket reaches on either side.
    """
    groups, probs = list(groups), list(probs)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    margin = 3.0 / accuracy if margin is None else margin
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    spark, keys = df.sparkSession, [vals.schema[g] for g in groups]
    # Brackets in ascending order of their quantile.
    order = sorted(range(len(probs)), key=probs.__getitem__)
    edges = [e for i in order for e in (max(0.0, probs[i] - margin), min(1.0, probs[i] + margin))]
    info = [tuple(r[g] for g in groups) + (r["_n"], r["_br"]) for r in vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_br")).collect()]
    bounds = F.broadcast(spark.createDataFrame(info, StructType(
        [*keys, StructField("_n", LongType()), StructField("_br", ArrayType(DoubleType()))])))
    # A value inside a bracket stands for itself, one between brackets for the next bracket's start.
    place = None
    for j in range(len(probs)):
        low, high = F.col("_br")[2 * j], F.col("_br")[2 * j + 1]
        before = F.struct(low.alias("v"), F.lit(False).alias("inside"))
        within = F.struct(F.col("_v").alias("v"), F.lit(True).alias("inside"))
        place = (place.when if place is not None else F.when)(F.col("_v") < low, before).when(F.col("_v") <= high, within)
    counted = (vals.join(bounds, groups).select(*groups, "_n", place.alias("_x")).filter("_x IS NOT NULL")
               .groupBy(*groups, "_n", "_x").agg(F.count(F.lit(1)).alias("_c")))
    last = F.sum("_c").over(Window.partitionBy(*groups).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_last", last).filter("_x.inside")
    picks = []
    for p in probs:
        for k in (F.floor((F.col("_n") - 1) * F.lit(float(p))), F.ceil((F.col("_n") - 1) * F.lit(float(p)))):
            picks.append(F.min(F.when((F.col("_last") - F.col("_c") <= k) & (k < F.col("_last")), F.col("_x.v")))
                         .alias(f"_o{len(picks)}"))
    chosen = {tuple(r[g] for g in groups): r for r in ranked.groupBy(*groups).agg(*picks).collect()}
    rows, missed = [], []
    for rec in info:
        key, n = rec[:len(groups)], rec[len(groups)]
        got = [chosen[key][f"_o{i}"] if key in chosen else None for i in range(len(picks))]
        if None in got:
            missed.append(key)
            continue
        part = [(n - 1) * p - math.floor((n - 1) * p) for p in probs]
        rows.append(key + (n,) + tuple(a + (b - a) * t for a, b, t in zip(got[::2], got[1::2], part)))
    result = spark.createDataFrame(rows, StructType(
        [*keys, StructField("n", LongType())] + [StructField(n, DoubleType()) for n in names]))
    if missed:
        again = vals.join(F.broadcast(spark.createDataFrame(missed, StructType(keys))), groups, "left_semi")
        result = result.unionByName(exact_quantiles(again, groups, "_v", probs, accuracy, names, margin * 16))
    return result


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                     rank_error: float = 0.01, names: Sequence[str] | None = None) -> DataFrame:
    """Per group: exact count n and sketch quantiles whose rank is within rank_error * n."""
    names = list(names or [f"q{i}" for i in range(len(probs))])
    accuracy = max(1, int(round(1.0 / rank_error)))
    agg = df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
