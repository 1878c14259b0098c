"""Distance between the distributions of features in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.operators.ordering import CHUNK, running_sums
from flowwatch.session import checkpoint_dir


def distribution_distance(train: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Distance of each feature between two tables of (feature, value).

    Per feature: values on both sides and the Kolmogorov-Smirnov distance, as (feature, n_train,
    n_new, ks). NULLs don't count; ks is NULL if a side has no values.

    Distinct values are counted first and cut into ranges, so that running shares need no task that
    holds all values of a feature.
    """
    spark = train.sparkSession
    checkpoint_dir(spark)

    def values(side: DataFrame, is_new: int) -> DataFrame:
        # Adding zero makes the two zeros of floating point one value.
        return side.filter("value IS NOT NULL").select(
            "feature", (F.col("value") + F.lit(0.0)).alias("value"), F.lit(is_new).cast("long").alias("is_new"))

    counts = (values(train, 0).unionByName(values(new, 1)).groupBy("feature", "value")
              .agg(F.sum(1 - F.col("is_new")).alias("a"), F.sum("is_new").alias("b"))
              .repartitionByRange("feature", "value").withColumn(CHUNK, F.spark_partition_id()).checkpoint())
    totals = counts.groupBy("feature").agg(F.sum("a").alias("n_train"), F.sum("b").alias("n_new"))
    running = running_sums(counts, "feature", {"below_a": F.col("a"), "below_b": F.col("b")}, seq_col="value")
    gap = F.abs(F.try_divide("below_a", "n_train") - F.try_divide("below_b", "n_new"))
    ks = running.join(totals, "feature").groupBy("feature").agg(
        F.first("n_train").alias("n_train"), F.first("n_new").alias("n_new"), F.max(gap).alias("ks"))
    return (spark.createDataFrame([(f,) for f in features], "feature string").join(ks, "feature", "left")
            .select("feature", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), "ks"))
