"""Seeded sampling that does not depend on partitioning: a per-row hash of the seed and a stable
row id decides every draw, so reruns and different cluster sizes give the same rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.labels import CLASS_NAMES
from flowwatch.operators.ordering import chunked, number_rows, value_bucket

TRAIN_PCT = 70
SPLITS = ("train", "validation", "test")
# Rounds of the shuffle; each moves about half of the numbers.
SHUFFLE_ROUNDS = 32


def row_hash(seed: int, *cols: str | Column) -> Column:
    """64-bit hash of a seed and row id columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int = 24) -> Column:
    """Coarse, order-preserving bucket of a 64-bit hash (its top `bits` bits)."""
    return F.shiftright(h, 64 - bits)


def cap_per_group(df: DataFrame, groups: list[str], cap: int, seed: int,
                  id_cols: list[str]) -> DataFrame:
    """Keep min(n, cap) rows of every group, chosen by seeded hash order.

    The filter on a row number lets Spark cut every group to `cap` rows on the map side
    (window group limit) before the shuffle, so a huge group moves only `cap` rows per task.
    """
    h = row_hash(seed, *id_cols)
    w = Window.partitionBy(*groups).orderBy(h, *id_cols)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap).drop("_r")


def assign_splits(df: DataFrame, seed: int = 42, id_col: str = "record_id",
                  key: str = "class_id") -> DataFrame:
    """Per class of n rows, in seeded random order: the first floor(70n/100) rows go to train,
    the next floor((n - train)/2) to validation, the rest to test.

    The random order is numbered with the bucketed sequence, so a dominant class is spread over
    many tasks instead of one window partition.
    """
    h = row_hash(seed, id_col)
    staged = df.withColumn("_h", h)
    numbered = number_rows(staged, key, ["_h", id_col], hash_bucket(F.col("_h")), seq_col="_rank")
    counts = staged.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    train = F.floor(F.col("_n") * TRAIN_PCT / 100)
    val = F.floor((F.col("_n") - train) / 2)
    split = (F.when(F.col("_rank") <= train, F.lit(SPLITS[0]))
             .when(F.col("_rank") <= train + val, F.lit(SPLITS[1]))
             .otherwise(F.lit(SPLITS[2])))
    return numbered.join(F.broadcast(counts), key).withColumn("split", split).drop("_h", "_rank", "_n")


def random_sequence(df: DataFrame, key: str, seed: int, id_col: str, chunk_rows: int,
                    seq_col: str = "seq", repartition: bool = True) -> DataFrame:
    """Number each key's rows 1..n in seeded random order and chunk the sequence."""
    staged = df.withColumn("_h", row_hash(seed, id_col))
    numbered = number_rows(staged, key, ["_h", id_col], hash_bucket(F.col("_h")), seq_col=seq_col)
    return chunked(numbered.drop("_h"), key, chunk_rows, seq_col, repartition=repartition)


def number_windows(windows: DataFrame, id_col: str = "window_id") -> DataFrame:
    """Add `no`, a gapless number from 0 for each row.

    Ids that are gapless already, as those of a stored training set, need no shuffle for it."""
    low, high, n = windows.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1))).first()
    if not n or high - low + 1 == n:
        return windows.withColumn("no", F.col(id_col) - F.lit(low or 0))
    numbered = number_rows(windows.withColumn("_all", F.lit(0)), "_all", [id_col], value_bucket(id_col, 1 << 16), seq_col="no")
    return numbered.withColumn("no", F.col("no") - 1).drop("_all")


def permuted(no: Column, n: int, *seed: int) -> Column:
    """A seeded random permutation of the numbers from 0 to n - 1, computed for each number alone.

    In each round a number swaps with a partner or not; a hash of the pair decides for both
    (swap-or-not shuffle), so no two numbers ever meet."""
    draw = random.Random(repr(seed))
    coin = draw.getrandbits(62)
    keys = F.array(*[F.lit(draw.randrange(max(1, n))).cast("long") for _ in range(SHUFFLE_ROUNDS)])

    def swap(x: Column, key: Column) -> Column:
        partner = F.pmod(key - x, F.lit(max(1, n)))
        return F.when(row_hash(coin, key, F.greatest(x, partner)) > 0, partner).otherwise(x)

    return F.aggregate(keys, no.cast("long"), swap)


def with_batches(numbered: DataFrame, n: int, epoch: int, seed: int = 42, batch_size: int = 512) -> DataFrame:
    """Add each row's batch in one epoch: its place in a seeded permutation, cut at `batch_size`.

    Input: the n rows of ``number_windows``. Nothing is shuffled or sorted."""
    return numbered.withColumn("batch", F.floor(permuted(F.col("no"), n, seed, epoch) / batch_size))


def epoch_batches(windows: DataFrame, epoch: int, seed: int = 42, batch_size: int = 512,
                  id_col: str = "window_id") -> DataFrame:
    """A seeded permutation of the windows for one epoch, cut into batches of `batch_size`."""
    numbered = number_windows(windows.select(id_col), id_col)
    return with_batches(numbered, windows.count(), epoch, seed, batch_size).select(
        F.lit(int(epoch)).cast("int").alias("epoch"), "batch", F.col(id_col).alias("window_id"))


def _normal(seed: int, *cols) -> Column:
    """Standard normal draw from hashes of (seed, cols) via Box-Muller."""
    scale = float(1 << 53)
    u1 = (F.shiftrightunsigned(row_hash(seed, *cols, F.lit(1)), 11).cast("double") + 1.0) / (scale + 1.0)
    u2 = F.shiftrightunsigned(row_hash(seed, *cols, F.lit(2)), 11).cast("double") / scale
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def resample_with_jitter(pools: DataFrame, n: int, sigma: float = 0.01, seed: int = 42,
                         id_col: str = "record_id", chunk_rows: int = 1_000_000) -> DataFrame:
    """n draws per class with replacement from `pools` (class_id, id_col, features), each
    feature jittered by N(0, sigma) and clipped to [0, 1].

    Pool rows are numbered per class; draw i picks index hash(seed, class, i) mod pool size,
    which is an equi-join, so no pool is collected anywhere.
    """
    numbered = random_sequence(pools, "class_id", seed, id_col, chunk_rows, seq_col="_idx",
                               repartition=False)
    sizes = numbered.groupBy("class_id").agg(F.max("_idx").alias("_size"))
    classes = F.explode(F.array(*[F.lit(i).cast("int") for i in range(len(CLASS_NAMES))]))
    draws = (pools.sparkSession.range(1, int(n) + 1).select(F.col("id").alias("draw"), classes.alias("class_id"))
             .join(F.broadcast(sizes), "class_id")
             .withColumn("_idx", F.pmod(row_hash(seed, "class_id", "draw"), F.col("_size")) + 1))
    picked = draws.join(numbered.select("class_id", "_idx", "features"), ["class_id", "_idx"])
    jitter = F.transform("features", lambda x, j: F.least(F.greatest(
        x + F.lit(float(sigma)) * _normal(seed, F.col("class_id"), F.col("draw"), j),
        F.lit(0.0)), F.lit(1.0)))
    return picked.select(F.col("class_id").cast("int"), "draw", jitter.alias("features"))
