"""Training-data jobs over the raw labelled flows: label audits, cleaning, feature ranking,
profiling, sampling, splitting, scaling and the windowed training set.

Every job takes (spark, data_dir) and returns a DataFrame. Jobs that produce saved artefacts
(cleaned table, feature list, scaler, windows) write them under ``session.output_dir``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch.functions.labels import CLASS_NAMES
from flowwatch.operators import cleaning, flows, profile, sampling, scaling
from flowwatch.operators.cleaning import CleaningFit
from flowwatch.operators.sequences import sliding_windows
from flowwatch.session import checkpoint_dir, has_files, output_dir, small_methods
from flowwatch.sources.tables import (FEATURE_CATALOG, FLOW_RECORDS, feature_columns,
                                      read_table)

SEED = 42
CAP_PER_FILE_AND_CLASS = 3000 // 3
TOP_K = 50
PROFILE_TOP = 20
WINSOR_TOP = 6
# A window repeats ten rows, so a task that makes windows gets few rows, in chunks that spread evenly.
WINDOW_CHUNK_ROWS = 2_000
WINDOW_TASK_ROWS = 50_000


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_RECORDS)


def _positions(flows_df: DataFrame) -> dict:
    return {f: i for i, f in enumerate(flows_df.columns)}


@dataclass
class Cleaned:
    """A cleaned flow table with what produced it."""
    mapped: DataFrame
    fit: CleaningFit
    wide: DataFrame
    positions: dict


def cleaned_flows(spark: SparkSession, flows_df: DataFrame, saved_fit: str | None = None) -> Cleaned:
    """Mapped flows, the cleaning fit and the cleaned wide table (checkpointed, since every
    downstream step reads it several times). Cleaning is fitted only when no saved fit is named."""
    mapped = flows.mapped_flows(flows_df)
    if saved_fit:
        fit = cleaning.fit_from_table(spark.read.parquet(saved_fit))
    else:
        fit = cleaning.fit_cleaning(mapped, feature_columns(flows_df))
    checkpoint_dir(spark)
    with small_methods(spark):
        wide = cleaning.clean(mapped, fit).checkpoint()
    return Cleaned(mapped, fit, wide, _positions(flows_df))


def _ranking(c: Cleaned) -> DataFrame:
    return profile.label_correlation(c.wide, c.fit.kept, c.positions)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose label maps to Normal, DDoS or Botnet, with the stripped label and class."""
    return flows.encode_labels(_flows(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stripped raw label, with its class or 'Other'."""
    return flows.label_audit(_flows(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped rows per class with shares."""
    return flows.class_distribution(flows.mapped_flows(_flows(spark, data_dir)))


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: rows, mapped rows per class, kept or skipped."""
    return flows.file_verdicts(_flows(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 5,000 rows of the 20 first capture files by name."""
    return flows.head_sample(_flows(spark, data_dir))


def feature_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rate of every raw feature over mapped flows and whether it is dropped."""
    f = _flows(spark, data_dir)
    return cleaning.missing_rates(flows.mapped_flows(f), feature_columns(f))


def _dense_features(mapped: DataFrame, features: list[str]) -> list[str]:
    rates = cleaning.missing_rates(mapped, features).filter(~F.col("dropped")).collect()
    kept = {r["feature"] for r in rates}
    return [f for f in features if f in kept]


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every feature that is not too sparse (the fill values)."""
    f = _flows(spark, data_dir)
    mapped = flows.mapped_flows(f)
    return cleaning.feature_medians(mapped, _dense_features(mapped, feature_columns(f)))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians within 1% rank error of every feature that is not too sparse."""
    f = _flows(spark, data_dir)
    mapped = flows.mapped_flows(f)
    return cleaning.approx_feature_medians(mapped, _dense_features(mapped, feature_columns(f)))


def clean_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None, saved_fit: str | None = None) -> DataFrame:
    """Cleaned, deduplicated training flows as (record_id, class_id, feature map).

    Writes the cleaned table and the dropped features with their reason."""
    f = _flows(spark, data_dir)
    c = cleaned_flows(spark, f, saved_fit)
    out = output_dir(spark, "clean_flows", out_dir)
    dropped = ([(x, "sparse") for x in c.fit.dropped_sparse]
               + [(x, "low_variance") for x in c.fit.dropped_low_variance])
    spark.createDataFrame(dropped, "feature string, reason string").write.mode("overwrite") \
        .parquet(f"{out}/dropped_features")
    table = c.wide.select("record_id", F.col("class_id").cast("int"),
                          cleaning.as_feature_map(c.wide, c.fit.kept).alias("features"))
    table.write.mode("overwrite").parquet(f"{out}/clean_flows")
    return spark.read.parquet(f"{out}/clean_flows")


def saved_cleaning_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit cleaning once and save it: missing rate, median and verdict of every raw feature.

    Profiling and scaling jobs take the written table's path as `saved_fit`."""
    f = _flows(spark, data_dir)
    out = output_dir(spark, "saved_cleaning_fit", out_dir)
    fit = cleaning.fit_cleaning(flows.mapped_flows(f), feature_columns(f))
    cleaning.fit_as_table(spark, fit).write.mode("overwrite").parquet(f"{out}/cleaning_fit")
    return spark.read.parquet(f"{out}/cleaning_fit")


def _report(spark: SparkSession, flows_df: DataFrame, c: Cleaned) -> DataFrame:
    counts = c.mapped.groupBy("class_id").count().collect()
    by_class = {r["class_id"]: r["count"] for r in counts}
    total = flows_df.count()
    before = c.wide.agg(F.sum("copies")).first()[0] or 0
    left = c.wide.count()
    return cleaning.cleaning_report(by_class, total, c.fit, before, left, spark)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per class, features dropped per reason, duplicates removed, what is left."""
    f = _flows(spark, data_dir)
    return _report(spark, f, cleaned_flows(spark, f))


def dedup_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of mapped flows equal on class and all raw features, with the first row's id."""
    f = _flows(spark, data_dir)
    return cleaning.dedup_flows(flows.mapped_flows(f), feature_columns(f))


def class_weights(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Balanced class weights over the cleaned flows."""
    return cleaning.class_weights(cleaned_flows(spark, _flows(spark, data_dir), saved_fit).wide)


def label_correlation(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Kept features ranked by |Pearson r| with the class id."""
    return _ranking(cleaned_flows(spark, _flows(spark, data_dir), saved_fit))


def select_top_features(spark: SparkSession, data_dir: str, k: int = TOP_K,
                        out_dir: str | None = None) -> DataFrame:
    """The ordered model feature list (top k by label correlation), written as a table."""
    ranked = _ranking(cleaned_flows(spark, _flows(spark, data_dir)))
    table = ranked.filter(F.col("rank") <= k).select(F.col("rank").alias("position"), "feature")
    out = output_dir(spark, "select_top_features", out_dir)
    table.write.mode("overwrite").parquet(f"{out}/feature_list")
    return spark.read.parquet(f"{out}/feature_list")


def correlation_matrix(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Pearson matrix of the 20 features most correlated with the class."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    return profile.correlation_matrix(c.wide, profile.top_features(_ranking(c), PROFILE_TOP))


def winsorize_by_class(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Per class: 1% and 99% bounds of the six most class-correlated features."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    return profile.winsorize_bounds(c.mapped, profile.top_features(_ranking(c), WINSOR_TOP))


def feature_histogram(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Per class density histograms (60 bins) of the six top features after clipping."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    top = profile.top_features(_ranking(c), WINSOR_TOP)
    bounds = profile.winsorize_bounds(c.mapped, top)
    return profile.feature_histogram(c.mapped, top, bounds)


def stratified_cap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 1,000 random rows per capture file and class."""
    mapped = flows.mapped_flows(_flows(spark, data_dir))
    return sampling.cap_per_group(mapped, ["source_file", "class_id"], CAP_PER_FILE_AND_CLASS,
                                  SEED, ["record_id", "source_file", "file_row"]) \
        .select("record_id", "source_file", "file_row", "class_id")


def _splits(spark: SparkSession, c: Cleaned) -> DataFrame:
    split = sampling.assign_splits(c.wide, SEED)
    return split.checkpoint()


def stratified_split(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Cleaned flows assigned 70/15/15 to train, validation and test within each class."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    return _splits(spark, c).select("record_id", F.col("class_id").cast("int"), "split")


def split_distribution(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Rows per split and class with the class share inside the split."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    counts = _splits(spark, c).groupBy("split", "class_id").agg(F.count(F.lit(1)).alias("n"))
    # At most three splits times three classes: a window over the split is tiny.
    return counts.select("split", F.col("class_id").cast("int"), "n",
                         (F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("split")))
                         .alias("pct"))


def minmax_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               saved_fit: str | None = None) -> DataFrame:
    """Per-feature min and max over the training split, for the model feature list."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    top = profile.top_features(_ranking(c), TOP_K)
    train = _splits(spark, c).filter(F.col("split") == "train")
    scaler = scaling.minmax_fit(train, top)
    out = output_dir(spark, "minmax_fit", out_dir)
    scaler.write.mode("overwrite").parquet(f"{out}/scaler")
    return spark.read.parquet(f"{out}/scaler")


def minmax_transform(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """All splits scaled with the train-fitted bounds (no clipping)."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    top = profile.top_features(_ranking(c), TOP_K)
    split = _splits(spark, c)
    lits = scaling.scaler_literals(scaling.minmax_fit(split.filter(F.col("split") == "train"), top))
    return split.select("record_id", "split", F.col("class_id").cast("int"),
                        scaling.minmax_transform_array(split, lits).alias("features"))


def catalog_scaler(spark: SparkSession, data_dir: str, saved_fit: str | None = None) -> DataFrame:
    """Min-max scaler over the saved catalog features, fitted on the training split of the
    cleaned flows; a catalog feature that cleaning dropped gets min 0 and max 1."""
    c = cleaned_flows(spark, _flows(spark, data_dir), saved_fit)
    catalog = read_table(spark, data_dir, FEATURE_CATALOG).orderBy("position").collect()
    names = [r["feature"] for r in catalog]
    positions = {r["feature"]: r["position"] for r in catalog}
    train = _splits(spark, c).filter(F.col("split") == "train")
    train = train.select(*[x for x in train.columns if x in set(c.fit.kept) or x == "split"])
    return scaling.minmax_fit(train, names, positions)


@dataclass
class TrainingSet:
    features: list[str]
    scaler: DataFrame
    weights: DataFrame
    rows: DataFrame
    windows: DataFrame
    report: DataFrame


def build_training_set(spark: SparkSession, flows_df: DataFrame, seed: int = SEED,
                       cap: int = CAP_PER_FILE_AND_CLASS, k: int = TOP_K,
                       chunk_rows: int = WINDOW_CHUNK_ROWS) -> TrainingSet:
    """Capped sample, cleaning, ranking, split, train-fitted scaling, class weights and the
    windows of each split in seeded random order (labelled by their last row)."""
    checkpoint_dir(spark)
    mapped = flows.mapped_flows(flows_df)
    sample = sampling.cap_per_group(mapped, ["source_file", "class_id"], cap, seed,
                                    ["record_id", "source_file", "file_row"]).checkpoint()
    fit = cleaning.fit_cleaning(sample, feature_columns(flows_df))
    with small_methods(spark):
        wide = cleaning.clean(sample, fit).checkpoint()
    c = Cleaned(sample, fit, wide, _positions(flows_df))
    top = profile.top_features(_ranking(c), k)
    split = sampling.assign_splits(wide, seed).checkpoint()
    train = split.filter(F.col("split") == "train")
    scaler = scaling.minmax_fit(train, top)
    lits = scaling.scaler_literals(scaler)
    rows = split.select("record_id", "split", F.col("class_id").cast("int"),
                        scaling.minmax_transform_array(split, lits).alias("features"))
    weights = cleaning.class_weights(train)
    ordered = sampling.random_sequence(rows, "split", seed, "record_id", chunk_rows,
                                       repartition=False)
    tasks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(split.count() / WINDOW_TASK_ROWS))
    windows = sliding_windows(ordered, "split", "features", chunk_rows,
                              carry=["class_id", "record_id"], tasks=tasks)
    windows = windows.withColumnRenamed("seq", "window_id")
    report = _report(spark, flows_df, c)
    return TrainingSet(top, scaler, weights, rows, windows, report)


def write_training_set(spark: SparkSession, ts: TrainingSet, out: str) -> None:
    ts.windows.write.mode("overwrite").partitionBy("split").parquet(f"{out}/windows")
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(ts.features)],
                          "position int, feature string").write.mode("overwrite") \
        .parquet(f"{out}/feature_list")
    ts.scaler.write.mode("overwrite").parquet(f"{out}/scaler")
    ts.weights.write.mode("overwrite").parquet(f"{out}/class_weights")
    ts.report.write.mode("overwrite").parquet(f"{out}/cleaning_report")


def summarize_windows(windows: DataFrame, n_features: int) -> DataFrame:
    cells = F.flatten("window")
    agg = windows.groupBy("split").agg(F.count(F.lit(1)).alias("windows"),
                                       F.min(F.array_min(cells)).alias("min_value"),
                                       F.max(F.array_max(cells)).alias("max_value"))
    return agg


def prepare_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw flows to windowed splits; writes windows by split, feature list, scaler, class
    weights and the cleaning report, and returns one summary row per split."""
    ts = build_training_set(spark, _flows(spark, data_dir))
    out = output_dir(spark, "prepare_training_set", out_dir)
    write_training_set(spark, ts, out)
    written = spark.read.parquet(f"{out}/windows")
    rows = ts.rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    summary = summarize_windows(written, len(ts.features))
    return (rows.join(summary, "split", "left")
            .select("split", "rows",
                    F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                    F.lit(len(ts.features)).cast("int").alias("features"),
                    "min_value", "max_value"))


def verify_windows(spark: SparkSession, windows: DataFrame, n_features: int) -> DataFrame:
    """Presence, window count, step and feature counts, value range and first problem per split."""
    steps = F.size("window")
    per = windows.groupBy("split").agg(
        F.count(F.lit(1)).alias("windows"),
        F.array_sort(F.collect_set(steps)).alias("window_len"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.array_distinct(F.transform("window", lambda s: F.size(s))))))).alias("width"),
        F.min(F.array_min(F.flatten("window"))).alias("min_value"),
        F.max(F.array_max(F.flatten("window"))).alias("max_value"))
    expected = spark.createDataFrame([(s,) for s in sampling.SPLITS], "split string")
    present = F.coalesce(F.col("windows"), F.lit(0)) > 0
    outside = (F.col("split") == "train") & ((F.col("min_value") < 0) | (F.col("max_value") > 1))
    problem = (F.when(~present, F.lit("missing"))
               .when(F.col("window_len") != F.array(F.lit(10)), F.lit("window length"))
               .when(F.col("width") != F.array(F.lit(n_features)), F.lit("width"))
               .when(outside, F.lit("value range")))
    sizes = lambda c: F.coalesce(F.col(c), F.array()).cast("array<int>").alias(c)
    return expected.join(per, "split", "left").select(
        "split", present.alias("present"), F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        sizes("window_len"), sizes("width"), "min_value", "max_value", problem.isNull().alias("ok"), problem.alias("problem"))


def check_stored_training_set(spark: SparkSession, stored: str) -> DataFrame:
    """Check a training set that ``prepare_training_set`` stored, reading it only."""
    lacking = [t for t in ("windows", "feature_list", "scaler") if not has_files(spark, f"{stored}/{t}/*")]
    if lacking:
        raise FileNotFoundError(f"the training set in {stored} lacks {', '.join(lacking)}")
    windows = spark.read.parquet(f"{stored}/windows")
    return verify_windows(spark, windows, spark.read.parquet(f"{stored}/feature_list").count())


def verify_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and writes the training set, then checks the written windows per split."""
    ts = build_training_set(spark, _flows(spark, data_dir))
    out = output_dir(spark, "verify_dataset", out_dir)
    write_training_set(spark, ts, out)
    return check_stored_training_set(spark, out).drop("problem")


def _test_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = build_training_set(spark, _flows(spark, data_dir))
    test = ts.windows.filter(F.col("split") == "test")
    return test.select(F.col("class_id").cast("int"), "record_id",
                       F.element_at("window", -1).alias("features"))


def class_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example flows per class: the last step of every test window, with the window label."""
    return _test_pools(spark, data_dir).select("class_id", "features")


def resample_with_jitter(spark: SparkSession, data_dir: str, n: int = 100,
                         sigma: float = 0.01) -> DataFrame:
    """n jittered draws with replacement per class from the test pools."""
    return sampling.resample_with_jitter(_test_pools(spark, data_dir), n, sigma, SEED)


def balanced_example_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five jittered example rows per class as named feature columns, rounded to 4 places."""
    ts = build_training_set(spark, _flows(spark, data_dir))
    test = ts.windows.filter(F.col("split") == "test").select(
        F.col("class_id").cast("int"), "record_id", F.element_at("window", -1).alias("features"))
    draws = sampling.resample_with_jitter(test, 5, 0.005, SEED)
    names = F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), F.col("class_id") + 1)
    return draws.select(names.alias("label"), *[
        F.round(F.element_at("features", i + 1), 4).alias(f) for i, f in enumerate(ts.features)])


def epoch_minibatches(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Training windows reshuffled into batches of 512 for one epoch."""
    ts = build_training_set(spark, _flows(spark, data_dir))
    # Only the ids are needed, more than once; the windows behind them are made once.
    train = ts.windows.filter(F.col("split") == "train").select("window_id").checkpoint()
    return sampling.epoch_batches(train, epoch, SEED, 512, "window_id")
