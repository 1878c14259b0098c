"""Session helpers: a configured SparkSession and the shared folders jobs write into."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock text, adaptive execution (runtime broadcast of small
# join sides, partition coalescing, skew splitting) and Arrow batches for the Python operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark runs one task per core; NumPy inside a task should not start its own thread pool.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}

OUTPUT_DIR_CONF = "spark.flowwatch.outputDir"


def build_session(master: str | None = None, app_name: str = "flowwatch",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``, which must be set.
    Only a session that runs in one process may have none; it gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="flowwatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None, source: str | None = None) -> str:
    """Folder a job writes its tables into.

    Taken from the argument, else ``spark.flowwatch.outputDir``, else a folder under the checkpoint
    folder: the same one for every run over `source`, or a fresh one for this run.
    """
    if out_dir:
        return out_dir.rstrip("/")
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{job}"
    shared = checkpoint_dir(spark)
    if source:
        shared, run = spark.conf.get("spark.checkpoint.dir", None) or shared, hashlib.sha256(source.rstrip("/").encode()).hexdigest()
    else:
        run = uuid.uuid4().hex
    return f"{shared.rstrip('/')}/flowwatch-output/{job}-{run[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the flowwatch package importable by Python workers on every executor.

    Operators that run Python on executors (model scoring, ordered folds, report generation)
    call this once per application; the package is zipped and added with ``addPyFile``, which
    Spark distributes to the executors. Installing the package on the executors works too.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="flowwatch-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "flowwatch"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="flowwatch")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside compute rows of many columns in small methods.

    Spark otherwise puts all columns into one method. The JVM never compiles one of over 8,000 bytes,
    so every row would be interpreted."""
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder on the session's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Everything that matches a path pattern on the session's file system, sorted by name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(f.getPath().toString() for f in found or [])


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches a path pattern on the session's file system."""
    return bool(matching_paths(spark, pattern))
