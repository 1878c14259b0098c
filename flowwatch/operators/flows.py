"""Raw labelled flows: the label map, label and class audits, per-file verdicts and the quick
profiling sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.labels import CLASS_NAMES, class_id_of, class_name_of, strip_label


def with_classes(flows: DataFrame) -> DataFrame:
    """Add raw_label (stripped), class_id and class_name (NULL when the label is unmapped)."""
    stripped = strip_label("label")
    return (flows.withColumn("raw_label", stripped)
            .withColumn("class_id", class_id_of(F.col("raw_label")))
            .withColumn("class_name", class_name_of(F.col("class_id"))))


def mapped_flows(flows: DataFrame) -> DataFrame:
    """Rows whose label maps to a class; repeated rows stay."""
    return with_classes(flows).filter(F.col("class_id").isNotNull())


def encode_labels(flows: DataFrame) -> DataFrame:
    return mapped_flows(flows).select("record_id", "source_file", "file_row", "device_id",
                                      "raw_label", "class_id", "class_name")


def label_audit(flows: DataFrame) -> DataFrame:
    """Rows per stripped raw label (NULL labels form one group) with class or 'Other'."""
    # The aggregated table has one row per distinct label, so a global window over it is small.
    total = F.sum("n").over(Window.partitionBy())
    counts = with_classes(flows).groupBy("raw_label").agg(
        F.count(F.lit(1)).alias("n"), F.first("class_id").alias("class_id"))
    return counts.select(
        "raw_label", "n",
        F.coalesce(class_name_of(F.col("class_id")), F.lit("Other")).alias("class_name"),
        F.coalesce(F.col("class_id"), F.lit(-1)).cast("int").alias("class_id"),
        F.col("class_id").isNotNull().alias("in_map"),
        (F.col("n") * 100.0 / total).alias("share_pct"))


def class_distribution(mapped: DataFrame) -> DataFrame:
    """Count and share of mapped rows per class, all three classes included."""
    counts = mapped.agg(*[F.count_if(F.col("class_id") == i).alias(f"n{i}")
                          for i in range(len(CLASS_NAMES))],
                        F.count(F.lit(1)).alias("total"))
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("class_id"), F.lit(name).alias("class_name"),
                 F.col(f"n{i}").alias("n")) for i, name in enumerate(CLASS_NAMES)])).alias("x"),
        "total")
    return rows.select(F.col("x.class_id").cast("int").alias("class_id"), "x.class_name",
                       F.col("x.n").cast("long").alias("n"),
                       F.when(F.col("total") > 0, F.col("x.n") * 100.0 / F.col("total"))
                       .otherwise(F.lit(0.0)).alias("share_pct"))


def file_verdicts(flows: DataFrame) -> DataFrame:
    """Per capture file: rows, mapped rows per class, kept or skipped and why."""
    c = with_classes(flows)
    agg = c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("class_id").alias("mapped"),
        F.count_if(F.col("class_id") == 0).alias("normal"),
        F.count_if(F.col("class_id") == 1).alias("ddos"),
        F.count_if(F.col("class_id") == 2).alias("botnet"))
    return agg.select("source_file", "rows", "mapped", "normal", "ddos", "botnet",
                      (F.col("mapped") > 0).alias("kept"),
                      F.when(F.col("mapped") == 0, F.lit("no mapped rows")).alias("reason"))


def head_sample(flows: DataFrame, max_files: int = 20, rows_per_file: int = 5000) -> DataFrame:
    """First rows of the first capture files by name (binary order), repeated rows included.

    Only the `max_files` smallest names are kept (a top-k over distinct names), so the list that
    is broadcast back is bounded by the parameter.
    """
    files = (flows.select("source_file").distinct()
             .orderBy(F.col("source_file").cast("binary")).limit(max_files))
    return (flows.filter(F.col("file_row") <= rows_per_file)
            .join(F.broadcast(files), "source_file", "left_semi")
            .select("record_id", "source_file", "file_row", "label"))
