"""Ordered, per-key scans that stay parallel when one key holds a large share of the rows.

Spark rows have no position, and a window partitioned only by a device puts the whole device into
one task. The jobs here therefore work on a *chunked sequence*:

1. ``number_rows`` gives every row a dense 1-based ``seq`` within its key by a total order. Rows
   are first counted per (key, fine bucket) -- e.g. one second of event time -- the bucket counts
   are turned into offsets with a window over the (small) count table, and each row's position
   is its bucket offset plus its row number inside the bucket. No task ever holds more than one
   bucket of one key.
2. ``chunked`` cuts each key's sequence into chunks of ``chunk_rows`` consecutive rows and
   hash-partitions by (key, chunk). Windows over (key, chunk) then reuse that partitioning.
3. Values that cross a chunk edge -- the previous row, running totals, folds -- are carried with
   a per-chunk table that has one row per chunk, joined back on (key, chunk).

Results never depend on the bucket width or chunk size; tests run with tiny chunks to prove it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ = "seq"
CHUNK = "_chunk"
DEFAULT_CHUNK_ROWS = 1_000_000
DEFAULT_BUCKET_SECONDS = 1


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def time_bucket(col: str, seconds: float = DEFAULT_BUCKET_SECONDS) -> Column:
    """Fine bucket of a timestamp column: whole multiples of `seconds` since the epoch."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(int(seconds * 1_000_000)))


def value_bucket(col: str, width: float) -> Column:
    """Fine bucket of a numeric ordering column."""
    return F.floor(F.col(col) / F.lit(width))


def number_rows(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                bucket: Column, seq_col: str = SEQ, descending_buckets: bool = False) -> DataFrame:
    """Add a dense 1-based position of each row within its key.

    `order` must be a total order within the key and `bucket` must be monotone in it (ascending,
    or descending when `descending_buckets`), so that every bucket holds a contiguous run of
    positions.
    """
    keys = _keys(key)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (b.join(offsets, [*keys, "_bucket"])
            .withColumn(seq_col, F.col("_offset") + F.row_number().over(inside))
            .drop("_bucket", "_offset"))


def chunked(df: DataFrame, key: str | Sequence[str], chunk_rows: int = DEFAULT_CHUNK_ROWS,
            seq_col: str = SEQ, repartition: bool = True) -> DataFrame:
    """Cut each key's sequence into chunks of `chunk_rows` rows, partitioned by (key, chunk)
    unless the next step shuffles by (key, chunk) anyway."""
    keys = _keys(key)
    out = df.withColumn(CHUNK, F.floor((F.col(seq_col) - 1) / F.lit(chunk_rows)))
    return out.repartition(*keys, CHUNK) if repartition else out


def chunk_window(key: str | Sequence[str], seq_col: str = SEQ) -> Window:
    return Window.partitionBy(*_keys(key), CHUNK).orderBy(seq_col)


def previous_values(df: DataFrame, key: str | Sequence[str], cols: dict[str, str],
                    chunk_rows: int, seq_col: str = SEQ) -> DataFrame:
    """Add, for each `out: col` pair, the value of `col` on the key's previous row (NULL on the
    first row). The first row of a chunk takes it from the last row of the chunk before."""
    keys = _keys(key)
    last = (df.groupBy(*keys, CHUNK)
            .agg(*[F.max_by(F.col(c), F.col(seq_col)).alias(f"_carry_{o}") for o, c in cols.items()])
            .withColumn(CHUNK, F.col(CHUNK) + 1))
    w = chunk_window(keys, seq_col)
    first_of_chunk = F.col(seq_col) == F.col(CHUNK) * F.lit(chunk_rows) + 1
    out = df.join(last, [*keys, CHUNK], "left")
    for o, c in cols.items():
        out = out.withColumn(o, F.when(first_of_chunk, F.col(f"_carry_{o}"))
                             .otherwise(F.lag(F.col(c)).over(w)))
    return out.drop(*[f"_carry_{o}" for o in cols])


def running_sums(df: DataFrame, key: str | Sequence[str], sums: dict[str, Column],
                 seq_col: str = SEQ) -> DataFrame:
    """Add inclusive running sums (in sequence order within the key) of the given expressions."""
    keys = _keys(key)
    staged = df
    for o, e in sums.items():
        staged = staged.withColumn(f"_v_{o}", e)
    totals = staged.groupBy(*keys, CHUNK).agg(*[F.sum(f"_v_{o}").alias(f"_t_{o}") for o in sums])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, CHUNK, *[
        F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_c_{o}") for o in sums])
    upto = chunk_window(keys, seq_col).rowsBetween(Window.unboundedPreceding, 0)
    out = staged.join(carry, [*keys, CHUNK])
    for o in sums:
        out = out.withColumn(o, F.col(f"_c_{o}") + F.sum(f"_v_{o}").over(upto))
    return out.drop(*[f"_v_{o}" for o in sums], *[f"_c_{o}" for o in sums])


def key_totals(df: DataFrame, key: str | Sequence[str], seq_col: str = SEQ) -> DataFrame:
    """Rows per key (the largest position), one row per key."""
    keys = _keys(key)
    return df.groupBy(*keys).agg(F.max(seq_col).alias("_key_rows"))


def earliest_delivery(df: DataFrame, id_col: str, keep: Sequence[str],
                      arrival: str = "received_at") -> DataFrame:
    """One row per id: the earliest delivered (smallest arrival time, then the kept columns in
    order as tie-breakers, NULLs first). Copies are aggregated before the shuffle, so an id
    delivered many times is no heavier than others."""
    rest = [c for c in keep if c != id_col]
    order = F.struct(F.col(arrival), *[F.col(c) for c in rest])
    return (df.groupBy(id_col).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("_r"))
            .select(id_col, *[F.col(f"_r.{c}").alias(c) for c in rest]))
