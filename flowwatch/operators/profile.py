"""Feature profiling: correlation with the class, feature ranking, the correlation matrix of
the top features, per-class winsorizing bounds and density histograms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.numeric import finite_or_null
from flowwatch.operators.moments import covariances
from flowwatch.operators.quantiles import exact_quantiles


def _correlations(cleaned: DataFrame, columns: list[str]) -> list[list[float | None]]:
    """Pearson r of every pair of columns; None where one of them has zero variance."""
    cov = covariances(cleaned, columns)
    if cov is None:
        return [[None] * len(columns) for _ in columns]
    dev = np.sqrt(cov.diagonal())
    return [[None if dev[i] == 0 or dev[j] == 0 else float(cov[i, j] / (dev[i] * dev[j])) for j in range(len(columns))] for i in range(len(columns))]


def label_correlation(cleaned: DataFrame, features: list[str], positions: dict) -> DataFrame:
    """|Pearson r| of each feature with class_id (NULL for zero variance), ranked descending,
    NULLs last, ties by the feature's column position. One aggregation pass."""
    found = _correlations(cleaned, ["class_id", *features])[0][1:]
    rows = cleaned.sparkSession.createDataFrame(
        [(f, positions[f], None if r is None else abs(r)) for f, r in zip(features, found)], "feature string, _pos int, abs_corr double")
    # One row per feature column: a global window over it is tiny. Correlations equal to 12
    # decimals count as ties (summation order moves the last bits), broken by column position.
    rank = F.row_number().over(Window.orderBy(F.round("abs_corr", 12).desc_nulls_last(), "_pos"))
    return rows.select("feature", "abs_corr", rank.cast("int").alias("rank"))


def top_features(ranking: DataFrame, k: int) -> list[str]:
    """Names of the k best-ranked features in rank order (at most one per feature column)."""
    return [r["feature"] for r in ranking.filter(F.col("rank") <= k).orderBy("rank").collect()]


def correlation_matrix(cleaned: DataFrame, features: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of `features`, diagonal included; NULL when either
    feature has zero variance. All pairs are aggregated in one pass."""
    found = _correlations(cleaned, features)
    return cleaned.sparkSession.createDataFrame(
        [(a, b, r if i != j or r is None else 1.0) for i, a in enumerate(features) for j, (b, r) in enumerate(zip(features, found[i]))],
        "feature_a string, feature_b string, r double")


def _class_values(mapped: DataFrame, features: list[str]) -> DataFrame:
    return (mapped.select("class_id", *[finite_or_null(F.col(f)).alias(f) for f in features])
            .unpivot(["class_id"], features, "feature", "value")
            .filter(F.col("value").isNotNull()))


def winsorize_bounds(mapped: DataFrame, features: list[str]) -> DataFrame:
    """Per class and feature: finite values n, interpolated 1% and 99% quantiles, and how many
    values fall below and above them."""
    vals = _class_values(mapped, features)
    q = exact_quantiles(vals, ["class_id", "feature"], "value", [0.01, 0.99],
                        names=["p01", "p99"])
    counts = (vals.join(q.select("class_id", "feature", "p01", "p99"), ["class_id", "feature"])
              .groupBy("class_id", "feature").agg(
                  F.count_if(F.col("value") < F.col("p01")).alias("n_low"),
                  F.count_if(F.col("value") > F.col("p99")).alias("n_high")))
    return (q.join(counts, ["class_id", "feature"])
            .select(F.col("class_id").cast("int"), "feature", "n", "p01", "p99",
                    "n_low", "n_high"))


def feature_histogram(mapped: DataFrame, features: list[str], bounds: DataFrame,
                      bins: int = 60) -> DataFrame:
    """Per class and feature: `bins` equal bins over the clipped range, empty bins included,
    with count and density count / (n * width)."""
    vals = (_class_values(mapped, features)
            .join(bounds.select("class_id", "feature", "p01", "p99"), ["class_id", "feature"])
            .withColumn("v", F.least(F.greatest(F.col("value"), F.col("p01")), F.col("p99"))))
    stats = vals.groupBy("class_id", "feature").agg(
        F.min("v").alias("_mn"), F.max("v").alias("_mx"), F.count(F.lit(1)).alias("_n"))
    stats = stats.select(
        "class_id", "feature", "_n",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    binned = (vals.join(stats, ["class_id", "feature"])
              .withColumn("bin", F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")) + 1,
                                         F.lit(bins)).cast("int"))
              .groupBy("class_id", "feature", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(binned, ["class_id", "feature", "bin"], "left")
            .select(F.col("class_id").cast("int"), "feature", "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    (F.coalesce("count", F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density")))
