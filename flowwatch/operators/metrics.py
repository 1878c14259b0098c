"""Detector quality over labelled detections: accuracy, per-class recall, confusion matrix,
classification report, one-vs-rest ROC curves and areas, weighted log loss, and the prediction
summaries the monitor shows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.labels import CLASS_NAMES
from flowwatch.operators.monitor import DEVICE, unique_detections
from flowwatch.operators.ordering import chunked, number_rows, running_sums
from flowwatch.session import checkpoint_dir

PROB_COLUMNS = ("prob_normal", "prob_ddos", "prob_botnet")


def labelled_detections(detections: DataFrame) -> DataFrame:
    """One row per detection_id, only those with a true label."""
    return unique_detections(detections).filter(F.col("true_label").isNotNull())


def detection_accuracy(labelled: DataFrame) -> DataFrame:
    """Correct, total and accuracy per device, plus an all-devices row with device_id NULL."""
    agg = labelled.rollup(DEVICE).agg(
        F.count_if(F.col("predicted_label") == F.col("true_label")).alias("correct"),
        F.count(F.lit(1)).alias("total"))
    return agg.select(DEVICE, "correct", "total",
                      (F.col("correct") * 100.0 / F.col("total")).alias("accuracy_pct"))


def _classes(spark) -> DataFrame:
    return spark.createDataFrame(list(enumerate(CLASS_NAMES)), "class_id int, class_name string")


def per_class_accuracy(labelled: DataFrame) -> DataFrame:
    """Recall and support of each true class; classes with no rows have support 0, recall NULL."""
    counts = labelled.groupBy(F.col("true_label").alias("class_name")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col("predicted_label") == F.col("true_label")).alias("correct"))
    return (_classes(labelled.sparkSession).join(F.broadcast(counts), "class_name", "left")
            .select("class_id", "class_name",
                    F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                    F.coalesce("correct", F.lit(0)).cast("long").alias("correct"))
            .withColumn("recall", F.when(F.col("support") > 0,
                                         F.col("correct") / F.col("support"))))


def confusion_matrix(labelled: DataFrame) -> DataFrame:
    """All nine (true, predicted) cells with counts and row percentages."""
    spark = labelled.sparkSession
    grid = spark.createDataFrame(
        [(t, tn, p, pn) for t, tn in enumerate(CLASS_NAMES) for p, pn in enumerate(CLASS_NAMES)],
        "true_id int, true_name string, pred_id int, pred_name string")
    counts = labelled.groupBy(F.col("true_label").alias("true_name"),
                              F.col("predicted_label").alias("pred_name")).agg(
        F.count(F.lit(1)).alias("n"))
    cells = (grid.join(F.broadcast(counts), ["true_name", "pred_name"], "left")
             .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    row_total = F.sum("n").over(Window.partitionBy("true_id"))
    return cells.select("true_id", "true_name", "pred_id", "pred_name", "n",
                        F.when(row_total > 0, F.col("n") * 100.0 / row_total)
                        .otherwise(F.lit(0.0)).alias("row_pct"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Input: the nine cells of ``confusion_matrix``; every 0/0 is 0.
    """
    per_class = confusion.groupBy("true_id").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("true_id") == F.col("pred_id"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(F.col("pred_id").alias("true_id")).agg(
        F.sum("n").alias("predicted"))

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    stats = (per_class.join(predicted, "true_id")
             .withColumn("precision", ratio(F.col("tp"), F.col("predicted")))
             .withColumn("recall", ratio(F.col("tp"), F.col("support")))
             .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall"))))
    names = F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), F.col("true_id") + 1)
    rows = stats.select(names.alias("row"), "precision", "recall", "f1",
                        F.col("support").cast("long").alias("support"), "tp")
    summary = rows.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                       F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                       F.avg("f1").alias("mf"),
                       F.sum(F.col("precision") * F.col("support")).alias("wp"),
                       F.sum(F.col("recall") * F.col("support")).alias("wr"),
                       F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = ratio(F.col("correct"), F.col("total"))
    tail = summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("total").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("total").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("row"),
                 ratio(F.col("wp"), F.col("total")).alias("precision"),
                 ratio(F.col("wr"), F.col("total")).alias("recall"),
                 ratio(F.col("wf"), F.col("total")).alias("f1"),
                 F.col("total").cast("long").alias("support")))).alias("r")).select("r.*")
    return rows.drop("tp").unionByName(tail)


def _score_groups(labelled: DataFrame) -> DataFrame:
    """Per class and distinct score: positives and negatives at exactly that score."""
    long = labelled.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("class_name"), F.col(col).alias("score"),
                 (F.col("true_label") == name).alias("pos"))
        for name, col in zip(CLASS_NAMES, PROB_COLUMNS)])).alias("x")).select("x.*")
    return long.groupBy("class_name", "score").agg(
        F.count_if("pos").alias("pos_n"), F.count_if(~F.col("pos")).alias("neg_n"))


def _cumulative_scores(labelled: DataFrame, chunk_rows: int) -> DataFrame:
    """Score groups of each class numbered by descending score, with running positives and
    negatives at or above each score. Numbering goes by score ranges that Spark cuts at sampled
    quantiles, so that tasks get equal shares also where most scores lie next to 0 or 1."""
    checkpoint_dir(labelled.sparkSession)
    groups = (_score_groups(labelled).repartitionByRange("class_name", F.col("score").desc())
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    numbered = number_rows(groups, "class_name", [F.col("score").desc()], F.col("_range"),
                           seq_col="point_no").drop("_range")
    chunks = chunked(numbered, "class_name", chunk_rows, seq_col="point_no").checkpoint()
    cum = running_sums(chunks, "class_name", {"cum_pos": F.col("pos_n"), "cum_neg": F.col("neg_n")},
                       seq_col="point_no")
    totals = groups.groupBy("class_name").agg(F.sum("pos_n").alias("P"),
                                              F.sum("neg_n").alias("N"))
    return cum.join(F.broadcast(totals), "class_name")


def roc_curve(labelled: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """One-vs-rest ROC points per class: a (0, 0) start, then one point per distinct score in
    descending order. fpr (tpr) is NULL when the class has no negatives (positives)."""
    cum = _cumulative_scores(labelled, chunk_rows)
    points = cum.select("class_name", F.col("point_no").cast("long"),
                        F.col("score").alias("threshold"),
                        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
                        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"))
    totals = cum.groupBy("class_name").agg(F.first("P").alias("P"), F.first("N").alias("N"))
    starts = totals.select("class_name", F.lit(0).cast("long").alias("point_no"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return starts.unionByName(points)


def roc_auc(labelled: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Trapezoid area under each class's ROC curve (ties get half credit).

    Each score group adds neg * (positives above it + half the positives at it) / (P * N), which
    is the trapezoid between consecutive points, so no ordered pass over the curve is needed
    beyond the running positives.
    """
    cum = _cumulative_scores(labelled, chunk_rows)
    area = cum.groupBy("class_name").agg(
        F.sum(F.col("neg_n") * (F.col("cum_pos") - F.col("pos_n") / 2.0)).alias("s"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select("class_name", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                            F.col("s") / (F.col("P") * F.col("N"))).alias("auc"))


def weighted_log_loss(labelled: DataFrame, weights=(1.0, 1.0, 1.0)) -> DataFrame:
    """Class-weighted cross-entropy sum(w_y * -ln p_y) / sum(w_y) and accuracy.

    A true-class probability of 0 gives an infinite loss."""
    w = (F.when(F.col("true_label") == CLASS_NAMES[0], F.lit(float(weights[0])))
         .when(F.col("true_label") == CLASS_NAMES[1], F.lit(float(weights[1])))
         .when(F.col("true_label") == CLASS_NAMES[2], F.lit(float(weights[2]))))
    p = (F.when(F.col("true_label") == CLASS_NAMES[0], F.col(PROB_COLUMNS[0]))
         .when(F.col("true_label") == CLASS_NAMES[1], F.col(PROB_COLUMNS[1]))
         .when(F.col("true_label") == CLASS_NAMES[2], F.col(PROB_COLUMNS[2])))
    nll = F.when(p > 0, -F.ln(p)).otherwise(F.lit(math.inf))
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum(w * nll), F.sum(w)).alias("loss"),
        F.try_divide(F.count_if(F.col("predicted_label") == F.col("true_label")), F.count(F.lit(1)))
        .alias("accuracy"))


def prediction_summary(unique: DataFrame) -> DataFrame:
    """Per device and predicted class (all three): count, share of the device and mean
    confidence (NULL when the device never predicted the class)."""
    aggs = []
    for name in CLASS_NAMES:
        hit = F.col("predicted_label") == name
        aggs += [F.count_if(hit).alias(f"n_{name}"),
                 F.avg(F.when(hit, F.col("confidence"))).alias(f"c_{name}")]
    per_device = unique.groupBy(DEVICE).agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = per_device.select(DEVICE, "total", F.explode(F.array(*[
        F.struct(F.lit(name).alias("class_name"), F.col(f"n_{name}").alias("n"),
                 F.col(f"c_{name}").alias("mean_confidence")) for name in CLASS_NAMES]))
        .alias("x"))
    return rows.select(DEVICE, "x.class_name", F.col("x.n").cast("long").alias("n"),
                       (F.col("x.n") * 100.0 / F.col("total")).alias("share_pct"),
                       "x.mean_confidence", F.col("total").cast("long"))


def confidence_histogram(unique: DataFrame, bins: int = 30) -> DataFrame:
    """Confidence counts per predicted class in `bins` equal bins shared by all classes.

    The range is one global aggregate (two numbers), used as literals in the bin expression.
    """
    bounds = unique.agg(F.min("confidence").alias("lo"), F.max("confidence").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = unique.sparkSession
    if lo is None:
        return spark.createDataFrame([], "class_name string, bin int, bin_lo double, "
                                         "bin_hi double, n bigint")
    width = (hi - lo) / bins
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("confidence") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    return (unique.groupBy(F.col("predicted_label").alias("class_name"),
                           b.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("class_name", "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"), "n"))
