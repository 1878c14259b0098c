"""Cleaning mapped raw flows into the training feature table.

Order: drop sparse features (missing rate above 0.30), fill missing cells with the exact feature
median, drop near-constant features (sample variance below 1e-9 after filling), then drop rows
that repeat an earlier row's class and features. Fitted values (kept features, medians) are
small -- one number per feature column -- and are read back to the driver as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch.functions.labels import CLASS_NAMES
from flowwatch.functions.numeric import finite_or_null
from flowwatch.operators.medians import exact_medians
from flowwatch.operators.moments import covariances, missing_counts
from flowwatch.operators.quantiles import approx_quantiles
from flowwatch.sources.tables import feature_columns

SPARSE_ABOVE = 0.30
LOW_VARIANCE_BELOW = 1e-9


def missing_rates(mapped: DataFrame, features: list[str] | None = None,
                  sparse_above: float = SPARSE_ABOVE) -> DataFrame:
    """Per feature: missing cells (NULL, NaN, +-inf), rows, rate and whether it is dropped.
    One aggregation pass over all features."""
    features = features or feature_columns(mapped)
    rows, missing = missing_counts(mapped, features)
    table = [(f, m, rows, m / rows if rows else None, bool(rows) and m / rows > sparse_above) for f, m in zip(features, missing)]
    return mapped.sparkSession.createDataFrame(table, "feature string, missing long, rows long, missing_rate double, dropped boolean")


def _long_values(df: DataFrame, features: list[str]) -> DataFrame:
    return (df.select(*[finite_or_null(F.col(f)).alias(f) for f in features])
            .unpivot([], features, "feature", "value"))


def feature_medians(mapped: DataFrame, features: list[str]) -> DataFrame:
    """Exact median of the non-missing values of each feature, with their count."""
    return mapped.sparkSession.createDataFrame(
        [(f, *found) for f, found in exact_medians(mapped, features).items()], "feature string, median double, n long")


def approx_feature_medians(mapped: DataFrame, features: list[str],
                           rank_error: float = 0.01) -> DataFrame:
    """Sketch medians whose rank is within rank_error * n of the middle, with exact counts."""
    return approx_quantiles(_long_values(mapped, features), ["feature"], "value", [0.5],
                            rank_error, names=["median"]).select("feature", "median", "n")


@dataclass
class CleaningFit:
    """What cleaning learned from the data: feature lists, fill values, dropped features."""
    features: list[str]
    kept: list[str]
    dropped_sparse: list[str]
    dropped_low_variance: list[str] = field(default_factory=list)
    medians: dict = field(default_factory=dict)
    missing_rates: dict = field(default_factory=dict)


def fit_cleaning(mapped: DataFrame, features: list[str] | None = None) -> CleaningFit:
    features = features or feature_columns(mapped)
    rates = {r["feature"]: r for r in missing_rates(mapped, features).collect()}
    sparse = [f for f in features if rates[f]["dropped"]]
    dense = [f for f in features if not rates[f]["dropped"]]
    medians = {r["feature"]: r["median"] for r in feature_medians(mapped, dense).collect()}
    cov = covariances(mapped, dense, fill=medians)
    low = [] if cov is None else [f for f, v in zip(dense, cov.diagonal()) if v < LOW_VARIANCE_BELOW]
    kept = [f for f in dense if f not in low]
    return CleaningFit(features, kept, sparse, low, medians, {f: r["missing_rate"] for f, r in rates.items()})


FIT_SCHEMA = ("position int, feature string, missing_rate double, median double, kept boolean, "
              "reason string")


def fit_as_table(spark: SparkSession, fit: CleaningFit) -> DataFrame:
    """A fit as one row per raw feature, to be written and read by later jobs."""
    reasons = dict.fromkeys(fit.dropped_sparse, "sparse") | dict.fromkeys(fit.dropped_low_variance, "low variance")
    return spark.createDataFrame([(i, f, fit.missing_rates.get(f), fit.medians.get(f), f not in reasons, reasons.get(f))
                                  for i, f in enumerate(fit.features, 1)], FIT_SCHEMA)


def fit_from_table(table: DataFrame) -> CleaningFit:
    """A fit that ``fit_as_table`` wrote; one row per feature, so reading it is bounded."""
    rows = table.orderBy("position").collect()
    pick = lambda want: [r["feature"] for r in rows if want(r)]
    return CleaningFit(pick(lambda r: True), pick(lambda r: r["kept"]), pick(lambda r: r["reason"] == "sparse"),
                       pick(lambda r: r["reason"] == "low variance"),
                       {r["feature"]: r["median"] for r in rows if r["reason"] != "sparse"},
                       {r["feature"]: r["missing_rate"] for r in rows})


def fill_missing(df: DataFrame, features: list[str], medians: dict) -> DataFrame:
    """Replace NULL, NaN and infinite cells with the feature's median."""
    return df.select(*[c for c in df.columns if c not in features],
                     *[finite_or_null(F.col(f)).otherwise(F.lit(medians.get(f))).alias(f) for f in features])


def dedup_first(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per (class_id, features): the one with the smallest (source_file, file_row,
    record_id), and the group size in `copies`.

    Rows are compared by a hash of the features first, so that most comparisons end there. Partial
    aggregation reduces a flood of identical flows on the map side before any shuffle.
    """
    first = F.struct("source_file", "file_row", "record_id")
    agg = df.groupBy(F.xxhash64("class_id", *features).alias("_h"), "class_id", *features).agg(F.min(first).alias("_k"),
                                                 F.count(F.lit(1)).alias("copies"))
    return agg.select("_k.record_id", "_k.source_file", "_k.file_row", "class_id", *features,
                      "copies")


def dedup_flows(mapped: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Duplicates on class and all raw features (NULL = NULL, NaN = NaN); first row kept."""
    features = features or feature_columns(mapped)
    return dedup_first(mapped, features).select("record_id", "copies")


def clean(mapped: DataFrame, fit: CleaningFit) -> DataFrame:
    """Filled, reduced and deduplicated wide feature table (record_id, source_file, file_row,
    class_id, kept features, copies). Kept features that the flows lack take their median."""
    kept = [F.col(f) if f in mapped.columns else F.lit(None).cast("double").alias(f) for f in fit.kept]
    filled = fill_missing(mapped.select("record_id", "source_file", "file_row", "class_id", *kept), fit.kept, fit.medians)
    return dedup_first(filled, fit.kept)


def as_feature_map(wide: DataFrame, features: list[str]) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                             F.array(*[F.col(f).cast("double") for f in features]))


def cleaning_report(mapped_count_by_class: dict, all_rows: int, fit: CleaningFit,
                    rows_before_dedup: int, rows_left: int, spark) -> DataFrame:
    """Audit rows: mapped rows per class, unmapped rows, dropped features per reason,
    duplicates removed, features and rows left. Inputs are counts already computed."""
    items = [(f"loaded_{name}", int(mapped_count_by_class.get(i, 0)))
             for i, name in enumerate(CLASS_NAMES)]
    mapped_total = sum(int(v) for v in mapped_count_by_class.values())
    items += [("unmapped_rows", int(all_rows) - mapped_total),
              ("dropped_sparse", len(fit.dropped_sparse)),
              ("dropped_low_variance", len(fit.dropped_low_variance)),
              ("duplicates_removed", int(rows_before_dedup) - int(rows_left)),
              ("features_left", len(fit.kept)),
              ("rows_left", int(rows_left))]
    return spark.createDataFrame(items, "item string, value bigint")


def class_weights(cleaned: DataFrame) -> DataFrame:
    """Balanced weights N / (K * n_c) over the classes present."""
    counts = cleaned.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per class, so a window over the whole count table is tiny.
    everything = Window.partitionBy()
    return counts.select(F.col("class_id").cast("int"), "n",
                         (F.sum("n").over(everything)
                          / (F.count(F.lit(1)).over(everything) * F.col("n"))).alias("weight"))
