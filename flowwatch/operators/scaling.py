"""Min-max scaling fitted on training rows, and preparation of untrusted uploaded tables:
text-to-number coercion, feature presence per upload, automatic rescaling and clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.functions.numeric import text_to_number

LOW_SLACK, HIGH_SLACK = -0.05, 1.05


def minmax_fit(train: DataFrame, features: Sequence[str], positions: dict | None = None,
               absent_default: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """Per feature: min, max and range over the training rows, one aggregation pass.

    Features missing from `train` get `absent_default` as (min, max)."""
    spark = train.sparkSession
    positions = positions or {f: i + 1 for i, f in enumerate(features)}
    present = [f for f in features if f in set(train.columns)]
    if present:
        wide = train.agg(*[F.min(f).alias(f"mn{i}") for i, f in enumerate(present)],
                         *[F.max(f).alias(f"mx{i}") for i, f in enumerate(present)])
        cells = [F.struct(F.lit(positions[f]).alias("position"), F.lit(f).alias("feature"),
                          F.col(f"mn{i}").cast("double").alias("min"),
                          F.col(f"mx{i}").cast("double").alias("max"))
                 for i, f in enumerate(present)]
        fitted = wide.select(F.explode(F.array(*cells)).alias("x")).select("x.*")
    else:
        fitted = spark.createDataFrame([], "position int, feature string, min double, max double")
    missing = [(positions[f], f, absent_default[0], absent_default[1])
               for f in features if f not in set(train.columns)]
    if missing:
        fitted = fitted.unionByName(spark.createDataFrame(
            missing, "position int, feature string, min double, max double"))
    return fitted.select(F.col("position").cast("int"), "feature", "min", "max",
                         (F.col("max") - F.col("min")).alias("range"))


def scaler_literals(scaler: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, min, range) in position order; one row per model feature, so reading it to the
    driver is bounded by the model width."""
    return [(r["feature"], r["min"], r["range"])
            for r in scaler.orderBy("position").collect()]


def scaled(c: Column, mn: float, rng: float) -> Column:
    """(x - min) / range with a zero range treated as 1; no clipping."""
    return (c - F.lit(mn)) / F.lit(rng if rng not in (0, 0.0, None) else 1.0)


def minmax_transform_array(df: DataFrame, scaler: list[tuple[str, float, float]]) -> Column:
    return F.array(*[scaled(F.col(f).cast("double"), mn, rng) for f, mn, rng in scaler])


def coerce_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Uploaded text cells in model order as numbers; unusable cells and absent columns are 0."""
    present = set(df.columns)
    return F.array(*[text_to_number(F.col(f)) if f in present else F.lit(0.0) for f in features])


def feature_presence(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per upload and catalog feature: present when any row of the upload has a value."""
    features = [f for f in uploads.columns]
    names = [r["feature"] for r in catalog.orderBy("position").collect()]
    present_cols = [f for f in names if f in features]
    agg = uploads.groupBy("upload_id").agg(
        *[(F.count(F.col(f)) > 0).alias(f) for f in present_cols])
    long = agg.unpivot(["upload_id"], present_cols, "feature", "present") if present_cols else None
    absent = [f for f in names if f not in features]
    if absent:
        extra = uploads.select("upload_id").distinct().withColumn(
            "feature", F.explode(F.array(*[F.lit(f) for f in absent]))).withColumn(
            "present", F.lit(False))
        long = extra if long is None else long.unionByName(extra)
    return (long.join(F.broadcast(catalog), "feature")
            .select("upload_id", F.col("position").cast("int"), "feature", "present"))


def auto_scale_clip(vectors: DataFrame, scaler: list[tuple[str, float, float]],
                    group: str = "upload_id") -> DataFrame:
    """Per upload: when any cell is below -0.05 or above 1.05 every cell is min-max scaled;
    then every cell is clipped to [0, 1] (infinities go to the bounds).

    The out-of-range test is a per-upload aggregate joined back on the upload id.
    """
    out_of_range = F.exists("features", lambda x: (x < F.lit(LOW_SLACK)) | (x > F.lit(HIGH_SLACK)))
    flags = vectors.groupBy(group).agg(F.max(out_of_range).alias("rescaled"))
    mins = F.array(*[F.lit(float(mn)) for _, mn, _ in scaler])
    rngs = F.array(*[F.lit(float(r) if r not in (0, 0.0, None) else 1.0) for _, _, r in scaler])
    rescaled = F.transform("features", lambda x, i: (x - F.element_at(mins, i + 1))
                           / F.element_at(rngs, i + 1))
    chosen = F.when(F.col("rescaled"), rescaled).otherwise(F.col("features"))
    clipped = F.transform(chosen, lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
    return (vectors.join(flags, group)
            .withColumn("features", clipped))
