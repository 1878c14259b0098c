"""Idempotent streaming sinks.

Every micro-batch writes its rows under ``<sink>/batch_id=<n>`` with overwrite, so a batch that
is retried after a failure or replayed after a restart replaces its own output instead of
adding to it; together with the query checkpoint this gives exactly-once tables. Tables that
are updated in place (episodes, per-device counts) are read back keeping the latest version of
each key (merge on read).

A second query follows a sink by its commit list: one small file per batch, named by its number, that
appears once the batch is complete. Writing a batch again adds no file, so followers see it once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch.session import ensure_dir, has_files


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_folder(sink, batch_id))
    _commit(df.sparkSession, sink, int(batch_id))


def _folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={int(batch_id)}"


def commit_list(sink: str) -> str:
    return f"{sink.rstrip('/')}-commits"


def _commit(spark: SparkSession, sink: str, batch_id: int) -> None:
    """Add a batch to the commit list. Its file is written under a hidden name and then renamed, so it
    is never seen half written; where it exists already, it stays."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done, hidden = (hadoop.Path(f"{commit_list(sink)}/{name}") for name in (f"{batch_id:012d}", f"_{uuid.uuid4().hex}"))
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(done):
        out = fs.create(hidden)
        out.write(f"{batch_id}\n".encode())
        out.close()
        fs.rename(hidden, done)


def follow_batches(spark: SparkSession, sink: str, most: int) -> DataFrame:
    """A stream with the number (`value`) of every complete batch of a sink, each exactly once; at most
    `most` in one micro-batch."""
    ensure_dir(spark, commit_list(sink))
    return spark.readStream.option("maxFilesPerTrigger", most).text(commit_list(sink))


def read_batches(spark: SparkSession, sink: str, batches: DataFrame, schema: str) -> DataFrame:
    """The rows of the batches that one micro-batch of ``follow_batches`` names."""
    folders = [_folder(sink, r["value"]) for r in batches.collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows of a sink (with their batch_id), or an empty frame of `schema`."""
    if not has_files(spark, f"{sink.rstrip('/')}/batch_id=*"):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.schema(schema + ", batch_id int").parquet(sink)


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the row written by the latest micro-batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")
