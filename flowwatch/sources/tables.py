"""Reading the project's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLOW_RECORDS = "flow_records"
FLOW_LOG = "flow_log"
DETECTIONS = "detections"
UPLOADED_FLOWS = "uploaded_flows"
CAPTURE_LINES = "capture_lines"
FEATURE_CATALOG = "feature_catalog"
MODEL_PARAMS = "model_params"
THREAT_PROFILES = "threat_profiles"

# Columns of flow_records that identify or place a flow; every other double column is a feature.
FLOW_RECORD_IDENTIFIERS = ("record_id", "source_file", "file_row", "device_id", "timestamp",
                           "src_ip", "dst_ip", "src_port", "dst_port", "protocol")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def feature_columns(df: DataFrame, exclude=FLOW_RECORD_IDENTIFIERS) -> list[str]:
    """Double-typed feature columns of a raw flow table, in column order."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() == "double" and f.name not in exclude]


def catalog_features(spark: SparkSession, data_dir: str) -> list[str]:
    """The saved feature list in model input order.

    The catalog is a fixed-size table of a few dozen names (the model input width), so reading
    it to the driver is bounded by the model, not by the data.
    """
    rows = (read_table(spark, data_dir, FEATURE_CATALOG)
            .orderBy("position").select("feature").collect())
    return [r["feature"] for r in rows]


def catalog_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_CATALOG).select(
        F.col("position").cast("int"), F.col("feature"))
