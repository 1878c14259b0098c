"""Sliding 10-flow windows over each key's ordered rows.

Windows are built after the chunked sequence is in place: the last rows of every chunk are
copied into the next chunk (a halo of size - 1 rows), so each chunk builds all of its windows
locally with a 10-row frame and only flat rows cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.numeric import zero_if_missing
from flowwatch.operators.ordering import CHUNK, SEQ

WINDOW = 10


def aligned_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Features in model order as one array<double>: NULL or NaN cells and columns absent from
    the input become 0; extra columns are ignored; values are not scaled."""
    present = set(df.columns)
    return F.array(*[zero_if_missing(F.col(f).cast("double")) if f in present else F.lit(0.0)
                     for f in features])


def sliding_windows(chunked_rows: DataFrame, key: str | Sequence[str], vector: str,
                    chunk_rows: int, size: int = WINDOW, seq_col: str = SEQ,
                    carry: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One row per full window: the key, the position of its last row (`seq_col`), the window
    (`size` vectors, oldest first) and the `carry` columns of its last row.

    `tasks` is how many tasks make windows. Rows are small beside their windows, so that Spark may
    otherwise give many chunks to one task.

    Input: rows with `seq_col` and the chunk column (see ``ordering.chunked``)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys, CHUNK).orderBy(seq_col).rowsBetween(-(size - 1), 0)
    rows = with_halo(chunked_rows, keys, [seq_col, vector, *carry], chunk_rows, size, seq_col)
    if tasks:
        rows = rows.repartition(tasks, *keys, CHUNK)
    win = rows.withColumn("window", F.collect_list(vector).over(w))
    return (win.filter(~F.col("_halo") & (F.size("window") == size))
            .select(*keys, seq_col, "window", *carry))


def with_halo(chunked_rows: DataFrame, keys: list[str], cols: Sequence[str], chunk_rows: int,
              size: int = WINDOW, seq_col: str = SEQ) -> DataFrame:
    """Each chunk's rows and, marked `_halo`, the size - 1 rows before them."""
    if chunk_rows < size:
        raise ValueError("chunk_rows must be at least the window size")
    base = chunked_rows.select(*keys, CHUNK, *cols)
    in_chunk = F.col(seq_col) - 1 - F.col(CHUNK) * F.lit(chunk_rows)
    halo = base.filter(in_chunk >= F.lit(chunk_rows - (size - 1))).withColumn(CHUNK, F.col(CHUNK) + 1)
    return base.withColumn("_halo", F.lit(False)).unionByName(halo.withColumn("_halo", F.lit(True)))
