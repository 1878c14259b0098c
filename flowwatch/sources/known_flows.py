"""Digests of a stored flow table in buckets, so that new flows are compared without moving stored ones.

A digest table is bucketed by digest. A join with it moves only the new flows into the same buckets;
of the stored ones only digests are read, in place. A log names the data files whose flows
the digests cover, so that only files written since then are read, also after a crash.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.session import ensure_dir, has_files

# Fewest buckets, and flows per bucket from which a table gets twice as many.
LEAST_BUCKETS, BUCKET_ROWS = 16, 10_000_000


def flow_digest(class_id: Column, values: Column) -> Column:
    """Digest of a flow's class and feature values; equal flows have equal ones, 0.0 and -0.0 being equal."""
    plain = F.transform(values, lambda v: F.when(v == 0, 0.0).otherwise(v))
    return F.md5(F.to_json(F.struct(class_id.cast("int").alias("c"), plain.alias("v"))).cast("binary"))


def stored_digests(flows: DataFrame, digest: Column, folder: str) -> DataFrame:
    """(digest) of all flows of a stored table, kept up to date in a folder.

    `flows` is read from files. If files that the folder covers are gone, as after the table was
    written anew, or if the table has outgrown its buckets, all digests are made again.
    """
    spark = flows.sparkSession
    buckets, rows = LEAST_BUCKETS, flows.count()
    while rows > buckets * BUCKET_ROWS:
        buckets *= 2
    place = f"{folder.rstrip('/')}/{buckets}"
    log, data = f"{place}/files", f"{place}/digests"
    ensure_dir(spark, data)
    location = data.replace("\\", "\\\\").replace("'", "\\'")
    table = f"known_flows_{hashlib.sha256(place.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(table)

    present = set(map(unquote, flows.inputFiles()))
    covered = {r["file"] for r in spark.read.schema("file string").parquet(log).collect()} if has_files(spark, log) else set()
    afresh = not covered or not covered <= present
    if afresh and covered:  # from here on, the old digests count for nothing
        spark.createDataFrame([], "file string").write.mode("overwrite").parquet(log)
    missing = sorted(present if afresh else present - covered)
    if missing:
        added = spark.read.schema(flows.schema).parquet(*missing).select(digest.alias("digest"))
        added.repartition(buckets, "digest").write.insertInto(table, overwrite=afresh)
        spark.createDataFrame([(f,) for f in missing], "file string").coalesce(1).write.mode("append").parquet(log)
    return spark.table(table)
